"""Near-duplicate documents by min-max hashing.

Every hash function gives two values of a document's shingle set, its minimum and
its maximum, so a signature takes half the hash evaluations. Bands of a signature
put similar documents into common buckets. Inside a bucket, documents are first compared
with its most typical ones on their full shingle sets: a bucket of thousands of copies
closes with that. Documents that are still apart are compared where they share one of
their rarest shingles and enough others can follow it, as every similar pair does;
documents that merely have a long passage in common don't. Pairs whose signatures agree
in far too few values are left out before any full set is fetched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from footfall.llm.tables import by_content, read_documents, release_finished, stored, whole_texts, without
from footfall.llm.words import combined, hashed_words, mixed

# 30 bands of 5 values from 75 hash functions: a pair of similarity 0.8 shares a band
# with probability 0.99999, one of 0.3 with 0.07.
BANDS, ROWS = 30, 5
_FUNCTIONS = BANDS * ROWS // 2
_RANDOM = np.random.default_rng(20240229)
_A = _RANDOM.integers(0, 2**63, _FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_B = _RANDOM.integers(0, 2**63, _FUNCTIONS, dtype=np.uint64)
LAST = 2**63 - 1
# Bytes kept of each shingle's hash in full sets. Two sets of thousands of shingles count
# one too many in common once in some ten thousand pairs at most.
KEPT = 5
# Standard deviations by which signatures may agree less than the wanted similarity: one
# linked pair in some millions agrees less.
TOLERANCE = 5
# Documents of a bucket that all others in it are compared with, one after the other.
PIVOTS = 2


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending: runs of ``width`` words, or all
    words of a shorter text as one; a text without words has none."""
    words, ends = hashed_words(texts)
    runs = combined(words, width)
    for a, b in pairwise(ends.tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        else:
            yield combined(words[a:b], b - a) if b > a else runs[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima and then the maxima of a non-empty shingle set under all hash functions."""
    low = np.full(_FUNCTIONS, 2**64 - 1, dtype=np.uint64)
    high = np.zeros(_FUNCTIONS, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        values = _A[:, None] * shingles[None, at : at + 4096] + _B[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate((low, high))


def band_keys(values: np.ndarray) -> np.ndarray:
    """The bucket of a signature in each band."""
    rows = values.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        keys = mixed(keys * np.uint64(31) + row)
    return keys.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Of each document the size and digest of its shingle set, its buckets, and the last
    byte of each value of its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys, sketches = [], [], [], []
            for own in shingle_sets(batch.column("text"), width):
                sizes.append(len(own))
                nodes.append(_digest(own) if len(own) else None)
                values = signature(own) if len(own) else None
                keys.append(None if values is None else band_keys(values))
                sketches.append(None if values is None else values.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "node", "bands", "sketch"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node binary, bands array<long>, sketch binary")


@F.pandas_udf(IntegerType())
def _agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many values two signatures share."""
    same = np.frombuffer(b"".join(a), np.uint8) == np.frombuffer(b"".join(b), np.uint8)
    return pd.Series(same.reshape(len(a), 2 * _FUNCTIONS).sum(axis=1, dtype=np.int32))


def packed(shingles: np.ndarray) -> bytes:
    """A shingle set as ``KEPT`` bytes of each hash."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // KEPT, 8), dtype=np.uint8)
    whole[:, :KEPT] = np.frombuffer(data, np.uint8).reshape(-1, KEPT)
    return whole.view(np.int64).ravel()


@F.pandas_udf(LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many shingles two packed sets share."""
    counts, last, own = [], None, None
    for x, y in zip(a, b, strict=True):
        if y is not last:
            last, own = y, _unpacked(y)
        both = np.sort(np.concatenate((_unpacked(x), own)), kind="stable")
        counts.append(int((both[1:] == both[:-1]).sum()))
    return pd.Series(counts, dtype="int64")


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The packed shingles of one document (``doc_id``, ``text``) for each of ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows that repeat the doc_id may have other texts.
            own = [
                (node, packed(s))
                for node, s in zip(batch.column("node").to_pylist(), shingle_sets(batch.column("text"), width), strict=True)
                if _digest(s) == node
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in own], pa.binary()), pa.array([s for _, s in own], pa.binary())],
                names=["node", "shingles"],
            )

    return docs.join(nodes, "doc_id").select("node", "text").mapInArrow(run, "node binary, shingles binary")


def _shingles(sets: DataFrame) -> DataFrame:
    """A row for each shingle of the packed ``sets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                own = [_unpacked(s.as_py()) for s in part.column("shingles")]
                owner = np.repeat(np.arange(len(own)), [len(s) for s in own])
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(owner)), pa.array(np.concatenate(own))], names=["node", "shingle"]
                )

    return sets.select("node", "shingles").mapInArrow(run, "node binary, shingle long")


def _sharing_rare(open_: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``open_`` (``node``, ``size``, ``label``) with different labels that can be similar.

    Each node's shingles are put in order, the rarest first. From the first one that a similar
    pair shares, both nodes have at least as many left as the pair must have in common."""
    same = Window.partitionBy("shingle")
    shared = (
        _shingles(sets.join(open_.select("node"), "node", "left_semi"))
        .withColumn("n", F.count("*").over(same))
        .filter("n > 1")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("known"))
        .withColumn("left", F.size("known"))
    )
    first = F.slice("known", F.lit(1), F.greatest(F.lit(0), F.expr(f"left - int(ceil({percent} * size / 100)) + 1")))
    leading = stored(
        open_.join(shared, "node")
        .select("node", "size", "label", "left", F.posexplode(first).alias("at", "one"))
        .select("node", "size", "label", F.col("one.shingle").alias("shingle"), (F.col("left") - F.col("at")).alias("left"))
    )
    # Nodes of a shingle's main label need no comparison with each other.
    groups = (
        leading.groupBy("shingle")
        .agg(F.min("size").alias("least"), F.min("label").alias("low"), F.max("label").alias("high"), F.mode("label").alias("main"))
        .filter("low != high")
        .select("shingle", "least", "main")
    )
    enough = f"{100 + percent} * {{}} >= {percent} * (size + {{}})"
    able = leading.join(groups, "shingle").filter(enough.format("left", "least"))
    other = able.select(
        "shingle", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("label").alias("b_label"), F.col("left").alias("b_left")
    )
    return (
        able.filter("label != main")
        .join(other, "shingle")
        .filter("label != b_label and (b_label = main or node < b)")
        .filter(enough.format("least(left, b_left)", "b_size"))
    )


def _contracted(labels: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``labels`` (``node``, ``label``) and links between labels (``a``, ``b``) after one step of merging.

    Every linked label becomes the smallest beside it, or what that one becomes. Links whose
    ends still differ are returned, so that no connection is lost before later steps."""
    # Both directions from one row, so that links are found once.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(found.select(F.inline(ways)).distinct())
    near = links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("label"), F.least("a", "b").alias("near"))
    further = near.select(F.col("label").alias("of"), F.col("near").alias("root"))
    roots = stored(near.join(further, F.col("near") == F.col("of")).select("label", "root"))
    ends = [roots.select(F.col("label").alias(end), F.col("root").alias(f"new_{end}")) for end in "ab"]
    left = links.filter("a < b").join(ends[0], "a").join(ends[1], "b").filter("new_a != new_b")
    merged = labels.join(roots, "label", "left").select("node", F.coalesce("root", "label").alias("label"))
    return stored(merged), left.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))


def link_similar(
    docs: DataFrame, *, width: int = 4, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach) and ``kept`` (true for
    that document). A null or empty text, or one without words, has no shingles and
    stays alone. Rows that repeat a ``doc_id`` each get a row; a null ``doc_id`` never
    names a group of documents that have one.
    """
    docs = whole_texts(docs)
    signed = stored(_signatures(docs, width))
    # Documents with equal sets are one node, named by its smallest doc_id.
    nodes = stored(
        signed.filter("node is not null")
        .groupBy("node")
        .agg(
            F.min(F.coalesce("doc_id", F.lit(LAST))).alias("id"),
            F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )
    member = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    # The more company a node has in all its buckets, the more typical it is.
    company = F.sum("n").over(Window.partitionBy("node"))
    member = stored(member.join(shared, "bucket").select("node", "size", "bucket", company.alias("company")))
    close = member.select("node").distinct().join(nodes.select("node", "id"), "node")
    # Laid out by node once, so that the comparisons below do not shuffle it again.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = stored(
        _full_sets(
            docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST))),
            close.withColumnRenamed("id", "doc_id"),
            width,
        ).repartition(parts, "node")
    )
    start = nodes.select("node", F.struct("id", "node").alias("label"))
    labels = stored(start.join(close.select("node"), "node", "left_semi"))
    sketches = nodes.select("node", "sketch")
    share, step, links = percent / 100, 0, None
    agreeing = 2 * _FUNCTIONS * share - TOLERANCE * (2 * _FUNCTIONS * share * (1 - share)) ** 0.5
    while True:
        live = member.join(labels, "node")
        # A pivot is a node that is not linked yet, or names those it is linked with.
        pivot = F.when(F.col("label.node") == F.col("node"), F.struct("company", "node"))
        open_ = (
            live.groupBy("bucket")
            .agg(F.min("label").alias("first"), F.max("label").alias("last"), F.max(pivot).alias("pivot"))
            .filter("first != last")
            .select("bucket", F.col("pivot.node").alias("pivot"))
        )
        live = stored(
            live.join(open_, "bucket").select(*member.columns, "label", F.col("node").eqNullSafe(F.col("pivot")).alias("pivot"))
        )
        if live.isEmpty():
            break
        if step < PIVOTS:
            pivots = live.filter("pivot").select(
                "bucket", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("label").alias("b_label")
            )
            pairs = live.filter("not pivot").join(pivots, "bucket").filter("label != b_label")
        else:
            pairs = _sharing_rare(stored(live.select("node", "size", "label").distinct()), sets, percent)
        pairs = (
            pairs.filter(f"100 * least(size, b_size) >= {percent} * greatest(size, b_size)")
            .select(F.col("node").alias("a"), "b", "label", "b_label", (F.col("size") + F.col("b_size")).alias("both"))
            .dropDuplicates(["a", "b"])
            .join(sketches.withColumnRenamed("node", "a"), "a")
            .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("b_sketch")), "b")
            .filter(_agreeing("sketch", "b_sketch") >= agreeing)
            .drop("sketch", "b_sketch")
        )
        found = (
            pairs.join(sets.withColumnRenamed("node", "a"), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_shingles")), "b")
            .select("label", "b_label", "both", _common("shingles", "b_shingles").alias("common"))
            .filter(f"100 * common >= {percent} * (both - common)")
            .select(F.col("label").alias("a"), F.col("b_label").alias("b"))
        )
        labels, links = _contracted(labels, found if links is None else found.union(links))
        release_finished(docs.sparkSession)
        if step == PIVOTS:
            break
        member = live.filter("not pivot").select(*member.columns)
        step += 1
    while links is not None and not links.isEmpty():
        labels, links = _contracted(labels, links)
    whole = start.join(labels.select("node", F.col("label").alias("least")), "node", "left").select(
        "node", F.coalesce("least.id", "label.id").alias("id")
    )
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.nullif("id", F.lit(LAST)))
    return (
        signed.select("doc_id", "n_shingles", "node")
        .join(whole, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents of ``root`` by shingles of four words and similarity 0.8."""
    return link_similar(read_documents(spark, root))


def drop_copies(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    Rows alike in ``doc_id`` and text are one document."""
    return without(docs, link_similar(by_content(docs), width=width, percent=percent).filter("not kept"))
