"""Nearest neighbours from balanced posting lists.

Vectors are kept in lists around centroids. The lists are balanced: centroids are the
means of equal halves of a sample, halved again and again. A vector near a border is
written to several lists. Centroids are few, so every task finds the ones near a vector
in an in-memory graph; how much farther a centroid is than the nearest decides whether
its list is read. Lists are scanned with exact distances, long ones in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import stored

# Vectors that centroids are fitted on, and the most lists there are.
SAMPLE = 40_000
MOST_LISTS = 4096
LIST_SIZE = 128
# Lists a vector is written to and a query reads, each at most so many times as far as
# the nearest centroid. A query reads all of a few lists, and one in twelve of many: of
# half a million vectors that hardly cluster, a fixed number would miss too many neighbours.
COPIES, COPY_RATIO = 4, 1.15
PROBES, PROBE_SHARE, PROBE_RATIO = 96, 12, 1.6
# Vectors and queries that one task compares at once.
PART = 4096


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` (a power of two) parts of equal size, split along the direction
    between two means."""
    parts = [sample]
    while len(parts) < lists:
        halves = []
        for part in parts:
            a, b = part[0], part[-1]
            for _ in range(6):
                side = part @ (a - b)
                order = np.argsort(side, kind="stable")
                half = len(part) // 2
                a, b = part[order[half:]].mean(axis=0), part[order[:half]].mean(axis=0)
            halves += [part[order[:half]], part[order[half:]]]
        parts = halves
    return np.array([p.mean(axis=0) for p in parts])


class CentroidGraph:
    """Centroids linked to their nearest, searched from a few of them outwards."""

    def __init__(self, centroids: np.ndarray, links: int = 24, entries: int = 32):
        self.points = centroids
        near = [np.argsort(((centroids - c) ** 2).sum(axis=1), kind="stable")[1 : links + 1] for c in centroids]
        self.links = np.array(near, dtype=np.int64).reshape(len(centroids), -1)
        self.entries = np.unique(np.linspace(0, len(centroids) - 1, entries).astype(np.int64))

    def search(self, queries: np.ndarray, want: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``want`` nearest centroids found for each query, nearest first, with distances."""
        n, k = len(queries), len(self.points)
        want = min(want, k)
        width = min(k, max(want, 48))
        rows = np.arange(n)[:, None]
        distance = np.full((n, k), np.inf)
        opened = np.zeros((n, k), dtype=bool)

        def visit(ids: np.ndarray) -> None:
            distance[rows, ids] = np.sqrt(((self.points[ids] - queries[:, None, :]) ** 2).sum(axis=2))

        visit(np.broadcast_to(self.entries, (n, len(self.entries))))
        while self.links.shape[1]:
            best = np.argpartition(distance, width - 1, axis=1)[:, :width]
            ready = np.where(opened[rows, best], np.inf, distance[rows, best])
            pick = np.take_along_axis(best, np.argsort(ready, axis=1)[:, : max(4, width // 24)], axis=1)
            if np.isinf(np.sort(ready, axis=1)[:, 0]).all():
                break
            opened[rows, pick] = True
            visit(self.links[pick].reshape(n, -1))
        order = np.argsort(distance, axis=1, kind="stable")[:, :want]
        return order, np.take_along_axis(distance, order, axis=1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part: an id, and a vector that is not
    null, empty or zero, has only finite numbers, and as many as most vectors have."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        "vec_id is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)"
    )
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.filter(F.size("vector") == F.lit(length or 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, *, list_size: int = LIST_SIZE, exact: bool = False
) -> DataFrame:
    """The ``neighbours`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``vector``, as :func:`usable` gives them. A query is never its
    own neighbour; rows that repeat a ``vec_id`` count once, by the nearest. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal distances go to the
    smaller ``vec_id``. With fewer candidates there are fewer rows, without any none.
    ``list_size`` is the number of vectors wanted in a list, as long as there are no more
    than ``MOST_LISTS``. With ``exact``, every query reads every list, and nothing is missed.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if not n:
        return vectors.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    sample = _matrix(chosen.column(0).combine_chunks())
    lists = 1 << max(0, min(MOST_LISTS, n // list_size, len(sample) // 4).bit_length() - 1)
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(sample, lists)))

    def listed(most: int, ratio: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    ids, far = graph.value.search(_matrix(part.column("vector")), most)
                    row, column = np.nonzero((far <= far[:, :1] * ratio) | np.isinf(ratio))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row, column]), *(part.column(c).take(pa.array(row)) for c in ("vec_id", "vector"))],
                        names=["list", "vec_id", "vector"],
                    )

        return run

    schema = "list long, vec_id long, vector array<double>"
    postings = stored(vectors.mapInArrow(listed(COPIES, COPY_RATIO), schema))
    reading = (lists, np.inf) if exact else (max(PROBES, lists // PROBE_SHARE), PROBE_RATIO)
    asked = stored(queries.mapInArrow(listed(*reading), schema))
    # Long lists and lists asked for often are compared in parts, each with each.
    sizes = (
        postings.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("parts"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("asked_parts")), "list")
    )
    part = lambda of: F.pmod(F.xxhash64("vec_id"), F.col(of))
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    left = postings.join(sizes, "list").select(
        "list", part("parts").alias("part"), every("asked_parts").alias("asked_part"), "vec_id", "vector"
    )
    right = asked.join(sizes, "list").select(
        "list", every("parts").alias("part"), part("asked_parts").alias("asked_part"), "vec_id", "vector"
    )

    def compare(own: pa.Table, of: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if own.num_rows and of.num_rows:
            own = own.sort_by("vec_id")
            ids = np.asarray(own.column("vec_id"))
            points = _matrix(own.column("vector").combine_chunks())
            targets = _matrix(of.column("vector").combine_chunks())
            for query, target in zip(of.column("vec_id").to_pylist(), targets, strict=True):
                far = np.sqrt(((points - target) ** 2).sum(axis=1))
                far[ids == query] = np.inf
                # A vector written twice in one list would take two places.
                best = np.argsort(far, kind="stable")
                best = best[: neighbours + 1] if len(ids) == len(np.unique(ids)) else best[np.sort(np.unique(ids[best], return_index=True)[1])]
                best = best[np.isfinite(far[best])][:neighbours]
                out.append(np.array([np.full(len(best), query), ids[best], far[best].view(np.int64)]))
        rows = np.concatenate(out, axis=1) if out else np.zeros((3, 0), dtype=np.int64)
        return pa.table({"query_id": rows[0], "vec_id": rows[1], "score": rows[2].view(np.float64)})

    key = ["list", "part", "asked_part"]
    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(
        compare, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten neighbours among all ``embeddings`` of ``root`` for every hundredth vector."""
    vectors = usable(spark.read.parquet(f"{root}/embeddings.parquet"))
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
