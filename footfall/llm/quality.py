"""Quality rules: fixed limits, and outliers among documents of one language and source.

A few statistics of every text form a vector. For each language and source, the
minimum-covariance-determinant estimate gives centre and spread of the most compact
three quarters of the vectors, so that junk does not widen its own tolerance. Documents
too far from the centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import by_content, read_documents, stored, without

SPACE = r"[\x09-\x0D ]+"
BLANKS = " \t\n\x0b\f\r"
VECTOR = ("word_length", "symbols", "capitals", "line_repeats", "word_repeats")
# Words assumed beside a text's own, so that short texts do not stray by chance.
ASSUMED = 50
# Documents that a language and source needs for an estimate of its own.
OWN_ESTIMATE = 200
# Part of the vectors that the estimate rests on, and steps towards the most compact part.
CORE = 0.75
STEPS = 4
# Least spread of each statistic: most texts repeat nothing at all.
LEAST_SPREAD = 0.04
# Squared distance beyond which a document is rejected; of normally distributed vectors,
# fewer than one in a million lie so far out.
CUTOFF = 40.0


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang``, ``source``) with counts of each whole text."""
    text = F.coalesce("text", F.lit(""))
    worded = docs.select("doc_id", "lang", "source", text.alias("text")).withColumn(
        "words", F.split(F.btrim("text", F.lit(BLANKS)), SPACE)
    )
    # Texts of fewer than five words have no window.
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - 4),
        lambda i: F.xxhash64(*(F.element_at("words", i + k) for k in range(5))),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = worded.select(
        "doc_id", "lang", "source",
        F.when(F.element_at("words", 1) == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[A-Z]+", ""))).alias("n_capitals"),
        lines.alias("lines"),
        F.when(F.size("words") >= 5, windows).alias("windows"),
    ).withColumns({
        "n_lines": F.size("lines"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        # Windows in order of their hash; only texts that repeat one are looked at further.
        "ranked": F.when(
            F.size("windows") > F.size(F.array_distinct("windows")),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    })
    same = lambda k, other: F.coalesce(F.get("ranked", k)["h"] == F.get("ranked", other)["h"], F.lit(False))
    repeated = F.filter(F.sequence(F.lit(0), F.size("ranked") - 1), lambda k: same(k, k - 1) | same(k, k + 1))
    covered = F.flatten(F.transform(repeated, lambda k: F.sequence(F.get("ranked", k)["i"], F.get("ranked", k)["i"] + 4)))
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals",
        F.when(F.col("ranked").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"),
    )


def _vector() -> dict[str, Column]:
    """The statistics brought to comparable, roughly symmetric scales."""
    words, chars = F.col("n_words") + ASSUMED, F.col("word_chars") + 6 * ASSUMED
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "line_repeats": F.col("n_dup_lines") / (F.col("n_lines") + 5),
        "word_repeats": F.col("n_repeat_words") / words,
    }


def _spread(rows: DataFrame) -> DataFrame:
    """Centre of each group's vectors, and the triangular root of their covariance."""
    pairs = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]
    moments = rows.groupBy("group").agg(
        *(F.avg(v).alias(f"m{i}") for i, v in enumerate(VECTOR)),
        *(F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i, j in pairs),
    )
    for i, j in sorted(pairs, key=lambda p: (p[1], p[0])):
        rest = F.col(f"c{i}{j}") + (LEAST_SPREAD**2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
        moments = moments.withColumn(f"r{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"r{j}{j}"))
    return moments.select("group", *(f"m{i}" for i in range(len(VECTOR))), *(f"r{i}{j}" for i, j in pairs))


def _distance(rows: DataFrame, spread: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, their squared Mahalanobis distance in their group."""
    # A row for each group. Sent to all tasks, so that a large group is not read by one.
    out = rows.join(F.broadcast(spread), "group", "left")
    for i, name in enumerate(VECTOR):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"r{i}{k}") * F.col(f"y{k}")
        out = out.withColumn(f"y{i}", rest / F.col(f"r{i}{i}"))
    total = sum((F.col(f"y{i}") ** 2 for i in range(1, len(VECTOR))), F.col("y0") ** 2)
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def _core(rows: DataFrame) -> DataFrame:
    """The nearest part of each group by ``distance``."""
    limit = rows.groupBy("group").agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
    return rows.join(F.broadcast(limit), "group").filter("distance <= limit")


def judge(docs: DataFrame) -> DataFrame:
    """The verdict on each of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ten words, or over a fifth of them in
    repeated windows of five), ``distance`` and ``kept``, a row for every row. A null or
    empty text has no words and fails. Null languages and sources are groups like any
    other; a group with few documents is judged among all of its language, or among all
    documents if these are few too.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stored(text_statistics(docs).withColumn("base_failed", failed).withColumns(_vector()))
    usable = counted.filter("not base_failed")
    own = usable.groupBy("lang", "source").agg(F.count("*").alias("n"))
    wide = own.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("n_lang"), F.min("n").alias("least"))
    of_source = F.to_json(F.struct(F.lit(2).alias("of"), "lang", "source"))
    of_lang = F.to_json(F.struct(F.lit(1).alias("of"), "lang"))
    large, common = F.col("n") >= OWN_ESTIMATE, F.col("n_lang") >= OWN_ESTIMATE
    rare = wide.agg(F.coalesce(F.min("n_lang") < OWN_ESTIMATE, F.lit(False)).alias("rare"))
    groups = own.join(wide, F.col("lang").eqNullSafe(F.col("l"))).crossJoin(F.broadcast(rare)).select(
        F.col("lang").alias("l"), F.col("source").alias("s"),
        F.when(large, of_source).when(common, of_lang).otherwise("all").alias("group"),
        # The estimates that its documents count for: its own, and wider ones that a small group needs.
        F.array_compact(F.array(
            F.when(large, of_source), F.when(common & (F.col("least") < OWN_ESTIMATE), of_lang), F.when(F.col("rare"), "all"),
        )).alias("fits"),
    )
    grouped = counted.join(
        groups, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left"
    ).drop("l", "s")
    grouped = stored(grouped)
    vectors = grouped.filter("not base_failed").select(F.explode("fits").alias("group"), *VECTOR)
    # Start from the vectors nearest to the medians, then move to ever more compact cores.
    middle = vectors.groupBy("group").agg(*(F.percentile_approx(v, 0.5, 10_000).alias(f"q{i}") for i, v in enumerate(VECTOR)))
    near = sum((F.abs(F.col(v) - F.col(f"q{i}")) for i, v in enumerate(VECTOR)), F.lit(0.0))
    core = _core(vectors.join(F.broadcast(middle), "group").withColumn("distance", near).select("group", *VECTOR, "distance"))
    spread = stored(_spread(core))
    for _ in range(STEPS):
        spread = stored(_spread(_core(_distance(vectors, spread))))
    return _distance(grouped, spread).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"), "distance",
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on all documents of ``root``."""
    return judge(read_documents(spark, root))


def drop_poor(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject, all columns kept."""
    return without(docs, judge(by_content(docs)).filter("not kept"))
