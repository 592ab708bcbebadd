"""Personal data in texts: fixed forms, and identifiers found by the words around them.

E-mail addresses, IP addresses, card and phone numbers have forms that a pattern
recognises. They also show which words introduce such data. Those words and everything
that stands behind them form a graph of contexts and identifiers, on which confidence
spreads from the recognised identifiers to contexts and back. Contexts that end up
trusted then yield identifiers whose form no pattern knows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import by_content, content_key, read_documents, stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match never begins inside a run of digits, so none needs to be tried there.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# What may be an identifier: at least six letters, digits and joining marks, four of them digits.
_TOKEN = re.compile(r"[^\s,;:=<>\"'()\[\]{}|]+")
_EDGE = ".!?*$%&#"

# Rounds of spreading, and the confidence that makes a context or an identifier trusted.
ROUNDS = 6
CONFIDENT = 0.8


def _luhn(digits: str) -> bool:
    own = list(map(int, reversed(digits)))
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all data with a fixed form, by kind and start."""
    out, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            out.append((0, start, end))
        at = text.find("@", max(end, at + 1))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                out.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append((3, *m.span()))
    return out


def contexts(text: str, start: int, end: int) -> list[str]:
    """The words around a position, in lower case and with 0 for every digit: the two before
    it, and a single word before or after it that punctuation marks as a label (``tel:``, ``(mobile)``)."""
    before = _DIGIT.sub("0", text[max(0, start - 60) : start].lower()).split()[-2:]
    after = _DIGIT.sub("0", text[end : end + 60].lower()).split()[:1]
    out = [" ".join(before) + " _"] if before else []
    if len(before) == 2 and before[1][-1] in ":=#":
        out.append(before[1] + " _")
    if after and after[0][0] == "(" and after[0].rstrip(".,;")[-1] == ")":
        out.append("_ " + after[0].rstrip(".,;"))
    return out


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, list[str], str]]:
    """``(kind or -1, start, end, contexts, value)`` of recognised and possible identifiers."""
    for kind, start, end in known:
        yield kind, start, end, contexts(text, start, end), text[start:end]
    taken = sorted((s, e) for _, s, e in known)
    i, at = 0, 0
    while first := _DIGIT.search(text, at):
        # The token around the digit.
        start = max(text.rfind(" ", at, first.start()), text.rfind("\n", at, first.start()), at - 1) + 1
        found = next((m for m in _TOKEN.finditer(text, start) if m.end() > first.start()), None)
        if not found:
            break
        at = found.end()
        own = found[0].strip(_EDGE)
        begin = found.start() + found[0].find(own)
        while i < len(taken) and taken[i][1] <= begin:
            i += 1
        overlaps = i < len(taken) and taken[i][0] < begin + len(own)
        if not overlaps and 6 <= len(own) <= 64 and len(_DIGIT.findall(own)) >= 4:
            yield -1, begin, begin + len(own), contexts(text, begin, begin + len(own)), own


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def trusted_contexts(seen: DataFrame) -> DataFrame:
    """Contexts that introduce personal data, with the kind they introduce most.

    ``seen`` has ``kind`` (-1: unknown), ``context`` and ``value``. A context is worth the
    mean confidence of its identifiers, one worthless identifier being assumed beside them;
    an unknown identifier is worth as much as its best context, and once it is trusted it
    counts like a recognised one, so that it can make further contexts trusted.
    """
    edges = seen.groupBy("context", "value").agg(F.max("kind").alias("kind"))
    # With so few identifiers that even recognised ones would not do, a context never becomes trusted.
    enough = edges.groupBy("context").agg(F.count("*").alias("n")).filter(F.col("n") / (F.col("n") + 1) >= CONFIDENT)
    edges = stored(edges.join(enough.select("context"), "context"))
    rated = edges.withColumn("trust", F.when(F.col("kind") >= 0, 1.0).otherwise(0.0))
    for step in range(ROUNDS):
        worth = stored(rated.groupBy("context").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("worth"),
            F.mode(F.when(F.col("kind") >= 0, F.col("kind")), True).alias("introduces"),
        ))
        if step < ROUNDS - 1:
            best = (
                edges.filter("kind < 0").join(worth.filter("introduces is not null"), "context")
                .groupBy("value").agg(F.max(F.struct("worth", "introduces")).alias("best"))
            )
            trust = F.when(F.col("best.worth") >= CONFIDENT, 1.0).otherwise(F.coalesce("best.worth", F.lit(0.0)))
            rated = edges.join(best, "value", "left").select(
                "context",
                F.when(F.col("kind") >= 0, F.col("kind")).otherwise(F.coalesce("best.introduces", F.lit(-1))).alias("kind"),
                F.when(F.col("kind") >= 0, 1.0).otherwise(trust).alias("trust"),
            )
    return worth.filter((F.col("worth") >= CONFIDENT) & F.col("introduces").isNotNull()).select("context", "introduces")


def find_spans(docs: DataFrame) -> DataFrame:
    """Personal data of each of ``docs`` (``doc_id``, ``text``), a row for every row.

    Returns ``doc_id``, the numbers of fixed forms (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` (digest of their spans), ``spans`` (all spans as
    ``kind:start:end`` in code points, joined by commas) and ``found`` (the spans as
    structs, kinds numbered as in ``KINDS``). A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                base = fixed_forms(text or "")
                counts = [sum(k == kind for k, _, _ in base) for kind in range(4)]
                rows.append((
                    *counts, hashlib.sha256(_written(base).encode()).hexdigest(),
                    [dict(zip(("kind", "start", "end", "contexts", "value"), c, strict=True)) for c in candidates(text or "", base)],
                ))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 pa.array(columns[4], pa.string()), pa.array(columns[5], seen_type)],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "seen"],
            )

    fields = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("contexts", pa.list_(pa.string())), ("value", pa.string())]
    seen_type = pa.list_(pa.struct(fields))
    scanned = docs.select("doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "seen array<struct<kind: int, start: int, end: int, contexts: array<string>, value: string>>",
    )
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()))
    seen = scanned.select("row", F.inline("seen")).withColumn("context", F.explode("contexts")).drop("contexts")
    more = (
        seen.filter("kind < 0")
        .join(trusted_contexts(seen), "context")
        .groupBy("row", "start", "end")
        .agg(F.min("introduces").alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )
    base = F.expr("transform(filter(seen, s -> s.kind >= 0), s -> struct(s.kind as kind, s.start as start, s.end as end))")
    spans = F.array_sort(F.concat(base, F.coalesce("more", F.expr("filter(array(struct(0 as kind, 0 as start, 0 as end)), s -> false)"))))
    names = F.array(*map(F.lit, KINDS))
    return (
        scanned.join(more, "row", "left")
        .withColumn("found", spans)
        .select(
            "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
            F.array_join(F.transform("found", lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",").alias("spans"),
            "found",
        )
    )


def find_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents of ``root``."""
    return find_spans(read_documents(spark, root)).drop("found")


def masked(text: str, spans: str) -> str:
    """``text`` with each span (``kind:start:end``, joined by commas) replaced by its kind in
    angle brackets; spans that overlap are replaced as one, by the kind of the first."""
    out, end, parts = [], 0, [s.split(":") for s in spans.split(",")]
    for kind, a, b in sorted(((k, int(a), int(b)) for k, a, b in parts), key=lambda p: p[1:]):
        if a >= end:
            out += [text[end:a], f"<{kind.upper()}>"]
        end = max(end, b)
    return "".join(out) + text[end:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data masked in ``text``; ``n_chars`` follows it if there is one."""
    found = find_spans(by_content(docs)).filter("spans != ''")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("spans").alias("found_spans")).dropDuplicates(["found_id"])

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([masked(t, s) if s else t for t, s in zip(texts, spans, strict=True)], dtype=object)

    text = F.when(found["found_spans"].isNull(), docs["text"]).otherwise(mask(docs["text"], found["found_spans"]))
    clean = docs.join(found, content_key(docs) == found["found_id"], "left").select(
        *(text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns)
    )
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
