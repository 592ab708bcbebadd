"""Whitening of embeddings: rotated and scaled so that their covariance is the identity.

The covariance is gathered by all tasks, one small matrix each. Its eigenvectors come from
a fast single-precision solver and are then refined by matrix multiplications in extended
precision, which double the right digits in every step. Eigenvalues too close to be told
apart by that are solved once more among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
# Components below this part of the largest eigenvalue have no spread of their own.
NO_SPREAD = 1e-13
# Refinement steps at most; four are enough unless eigenvalues nearly coincide.
STEPS = 12
# Grid that embeddings are put on, and where its origin lies.
GRID, ORIGIN = 64, 1_000_000
# Rows that a task adds up at once.
BLOCK = 65_536


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)


def moments(vectors: DataFrame, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of ``vectors`` (a single array column without nulls), their mean, and their
    covariance with divisor n. ``centre``, a point near the mean, is subtracted first, so
    that vectors far from the origin lose no digits."""
    size = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row adds up the vectors themselves, its last entry counts them.
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = _matrix(batch.column(0).slice(at, BLOCK), size) - centre
                part = np.column_stack((part, np.ones(len(part))))
                total += part.T @ part
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "value"])

    total = np.zeros((size + 1) ** 2)
    # One row for each cell of a matrix, however many vectors there are.
    cells = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    for cell, value in cells.collect():
        total[cell] = value
    total = total.reshape(size + 1, size + 1)
    n = int(total[-1, -1])
    shift = total[-1, :-1] / max(n, 1)
    return n, centre + shift, total[:-1, :-1] / max(n, 1) - np.outer(shift, shift)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    scale = np.abs(matrix).max() or 1.0
    exact = (matrix / scale).astype(np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    identity = np.eye(len(matrix), dtype=np.longdouble)
    enough = 4 * len(matrix) * np.finfo(np.longdouble).eps
    for _ in range(STEPS):
        vectors = vectors[:, np.argsort((vectors * (exact @ vectors)).sum(axis=0), kind="stable")]
        off = identity - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        values = np.diag(turned) / (1 - np.diag(off))
        wrong = turned - np.diag(np.diag(turned))
        if max(np.abs(off).max(), np.abs(wrong).max()) < enough:
            break
        # Eigenvalues closer than this cannot be told apart yet.
        near = 2 * (np.linalg.norm(wrong.astype(float)) + np.linalg.norm(off.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        step = np.where(apart, (turned + values[None, :] * off) / np.where(apart, gaps, 1), 0)
        # Its symmetric part is known to be half of what is missing to right angles; taken from
        # there, it has no rounding errors that small gaps have enlarged.
        step = (step - step.T + off) / 2
        vectors = vectors + vectors @ step
        for a, b in _clusters(values, near):
            own = vectors[:, a:b]
            middle = values[a:b].mean()
            inner = own.T @ (exact @ own - middle * own)
            vectors[:, a:b] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1]
    vectors = vectors / np.sqrt((vectors**2).sum(axis=0))
    values = (vectors * (exact @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def _clusters(values: np.ndarray, near: float) -> Iterator[tuple[int, int]]:
    """Runs of two or more of the rising ``values`` that lie within ``near`` of the next."""
    ends = [*(np.flatnonzero(np.diff(values) > near) + 1).tolist(), len(values)]
    for a, b in zip([0, *ends], ends, strict=False):
        if b - a > 1:
            yield a, b


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``axes`` has a unit eigenvector in each column."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    spread: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Part of the whole variance along each axis."""
        return self.spread / (np.trace(self.covariance) or 1.0)

    def apply(self, vectors: Column | str) -> Column:
        """The whitened form of an array column: a value for each axis, null where the
        fitted vectors have no spread along it."""
        mean, axes = self.mean, self.axes
        flat = ~(self.spread > NO_SPREAD * max(self.spread.max(initial=0.0), 0.0))
        scale = np.sqrt(np.where(flat, 1.0, self.spread))

        @F.arrow_udf("array<double>")
        def whitened(column: pa.Array) -> pa.Array:
            out = (_matrix(column, len(mean)) - mean) @ axes / scale
            values = pa.array(out.ravel(), mask=np.tile(flat, len(out)))
            return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * len(scale), pa.int32()), values)

        return whitened(vectors)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit a whitening on all ``vectors``: a single column of arrays of one length, free of
    nulls. Keeps at most ``components`` axes; without vectors there are none."""
    one = vectors.first()
    if one is None:
        none = np.zeros(0)
        return Whitening(0, none, np.zeros((0, 0)), none, np.zeros((0, 0)))
    mean = moments(vectors, np.array(one[0], dtype=np.float64))[1]
    n, mean, covariance = moments(vectors, mean)
    spread, axes = refined_eigenvectors(covariance)
    return Whitening(n, mean, covariance, spread[:components], axes[:, :components])


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``table`` without rows whose vector is null or empty, or holds null or non-finite entries."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return table.where(F.coalesce((F.size(column) > 0) & finite, F.lit(False)))


def identity_error(fitted: Whitening, whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity, at most in any
    entry. Axes without spread are left out."""
    kept = F.filter("whitened", lambda c: c.isNotNull()).alias("whitened")
    size = int((fitted.spread > NO_SPREAD * fitted.spread.max(initial=0.0)).sum())
    if not size:
        return 0.0
    covariance = moments(whitened.select(kept), np.zeros(size))[2]
    return float(np.abs(covariance - np.eye(size)).max())


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All usable embeddings of ``root``, put on a grid and whitened: one row for each
    vector and axis.

    ``deviation`` is the sum over dimensions of the squared ``n`` times entry minus the
    dimension's sum, exact; null if it exceeds a long. A null ``vec_id`` stays null, and
    repeated rows each count and are each returned.
    """
    table = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
    on_grid = F.transform("embedding", lambda c: F.floor(GRID * c.cast("double")) + ORIGIN)
    table = table.select("vec_id", on_grid.alias("x"))
    fitted = fit(table.select("x"))
    whitened = table.withColumn("whitened", fitted.apply("x"))
    # Sums of whole numbers, exact in a double up to 2^53 around the origin.
    sums = [round(float(s)) + fitted.n * ORIGIN for s in (fitted.mean - ORIGIN) * fitted.n]
    sums = F.array(*(F.lit(s).cast("long") for s in sums)) if sums else F.array().cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(fitted.n).cast("long"), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    explained = F.array(*map(F.lit, fitted.explained.tolist())) if fitted.n else F.array().cast("array<double>")
    return whitened.select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id", (F.col("axis") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, "axis").alias("explained"), F.lit(identity_error(fitted, whitened)).alias("identity_error"),
    )
