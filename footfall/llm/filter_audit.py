"""What each of several filters removes, in whatever order they run.

A document is described by the filters it fails. In a given order it is removed by the
failed filter that comes first, so the steps at which all kinds of documents leave are a
min-plus product: of a matrix that says which kind fails which filter, and one that says
at which step of each order a filter stands. Documents are counted by kind once; counts of
every order then follow from those few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.llm.tables import read_documents, stored

FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LATER_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def failed_rules(text: bytes) -> int:
    """The rules that a text fails on its own, one bit for each of A to D: under 200 words;
    under half of its words distinct; over 3% capitals; symbols."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    points = len(text.translate(None, _LATER_BYTES))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 3 * points) << 2
        | (len(text) != len(text.translate(None, _SYMBOLS))) << 3
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language, a null one as an empty string) and ``mask`` for
    each of ``docs`` (``doc_id``, ``text``, ``lang``): the rules that it fails, and bit 4 (E)
    where a smaller ``doc_id`` has the same text. A null text is empty. A null ``doc_id``
    is neither a copy nor an original."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(failed_rules, texts), pa.int32()),
                 pa.array(map(xxh3_128_digest, texts), pa.binary())],
                names=["doc_id", "part", "rules", "digest"],
            )

    texts = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    judged = stored(texts.mapInArrow(run, "doc_id long, part string, rules int, digest binary"))
    # One row for each text, joined on the document too, so that many copies stay spread out.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(firsts, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("rules") + F.when(copy, 16).otherwise(0)).alias("mask")
    )


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The min-plus product of ``masks`` (kinds of documents by filters, true where failed)
    and ``positions`` (orders by filters, steps from 1): the step at which each kind leaves
    in each order, one more than there are filters if never."""
    never = positions.shape[1] + 1
    return np.where(masks[:, None, :], positions[None, :, :], never).min(axis=2)


def audit_orders(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """Counts at each step of all orders of ``filters``, for one part. ``counts`` has the
    documents of each ``mask``: all of them (``n``), good ones and toxic ones."""
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    positions = np.argsort(orders, axis=1) + 1
    masks = (counts["mask"].to_numpy()[:, None] >> np.arange(size) & 1).astype(bool)
    steps = removal_steps(masks, positions)
    kinds, rows = steps.shape
    at = np.arange(rows) * (size + 2) + steps

    def scattered(weight: pd.Series) -> np.ndarray:
        """The weight that leaves at each step of each order."""
        total = np.zeros(rows * (size + 2), dtype=np.int64)
        np.add.at(total, at, weight.to_numpy(dtype=np.int64)[:, None])
        return total.reshape(rows, size + 2)[:, 1 : size + 1]

    removed, n = scattered(counts["n"]), counts["n"].to_numpy(dtype=np.int64)
    failing = n @ masks
    alone = n @ (masks & (masks.sum(axis=1, keepdims=True) == 1))
    shapley = np.zeros(size, dtype=np.int64)
    np.add.at(shapley, orders, removed)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1, dtype=np.int32), rows),
        "kept": (n.sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (failing[orders] - removed).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": scattered(counts["good"]).ravel(),
        "toxic_lost": scattered(counts["toxic"]).ravel(),
        "shapley": shapley[orders].ravel(),
    })


def audit(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of every order, for each ``part`` of ``failed``
    (``doc_id``, ``part``, ``mask`` with bit i for ``filters[i]``).

    ``labels`` (``doc_id``, ``quality``, ``toxic``) tells which removals cost good documents
    and which caught toxic ones; a document labelled more than once counts if one label says
    so, an unlabelled one never. An empty table has no parts and gives no rows.
    """
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = (
        failed.join(known, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )

    def of_part(key: tuple[str], kinds: pd.DataFrame) -> pd.DataFrame:
        return audit_orders(kinds, filters).assign(part=key[0])

    # At most one row for each set of failed filters in a part.
    return counts.groupBy("part").applyInPandas(
        of_part,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents of ``root``."""
    return audit(failed_filters(read_documents(spark, root)), spark.read.parquet(f"{root}/labels.parquet"))
