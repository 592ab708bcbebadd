"""Whitening against direct computation, and eigenvalues that lie close together."""

import numpy as np
import pytest

from footfall.llm.whitening import fit, identity_error, refined_eigenvectors, usable_vectors, whiten_embeddings


def symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn, (turn * values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [np.arange(1.0, 25), np.array([5.0, 5, 5, 2, 2, 1]), np.array([1.0, 1 + 1e-9, 1 + 2e-9, 3]), np.array([1e6, 1.0, 1e-3]),
     np.ones(4), np.array([2.0, 0, 0])],
)
def test_refined_eigenvectors(values):
    _, matrix = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    size = np.abs(values).max()
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=4e-15 * size * len(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15 * len(values)
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15 * size * len(values)


def test_refinement_gains_digits():
    turn, matrix = symmetric(np.arange(1.0, 33))
    _, vectors = refined_eigenvectors(matrix)
    exact = turn[:, ::-1]
    assert np.abs(np.abs((vectors * exact).sum(axis=0)) - 1).max() < 1e-14
    assert np.abs(vectors * np.sign((vectors * exact).sum(axis=0)) - exact).max() < 1e-13


def test_whitened_vectors_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + 1e6
    table = spark.createDataFrame([(p,) for p in points.tolist()], "v array<double>").repartition(3)
    fitted = fit(table, components=3)
    whitened = table.select("v", fitted.apply("v").alias("whitened"))
    rows = whitened.collect()
    centred = np.array([r.v for r in rows]) - points.mean(axis=0)
    spread, axes = np.linalg.eigh(centred.T @ centred / len(points))
    want = centred @ axes[:, :0:-1] / np.sqrt(spread[:0:-1])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert identity_error(fitted, whitened.select("whitened")) < 1e-8


def test_odd_vectors(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [0.5, 2.0], 1), (None, [0.25, 2.0], 1), (3, None, 1), (4, [1.0, None], 1),
            (5, [inf, 0.0], 1), (6, [nan, 0.0], 1), (7, [], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert usable_vectors(spark.read.parquet(f"{tmp_path}/embeddings.parquet")).count() == 4
    found = whiten_embeddings(spark, str(tmp_path)).collect()
    # The second entry never varies, so only the first axis has values.
    assert len(found) == 8 and all((r.whitened is None) == (r.component == 2) for r in found)
    x = np.array([64, 64, 32, 16])
    want = sorted((4 * x - x.sum()) ** 2)
    assert sorted(r.deviation for r in found if r.component == 1) == want
    assert all(r.n == 4 and r.identity_error < 1e-12 for r in found)
    assert {r.explained for r in found} == {1.0, 0.0}


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whiten_embeddings(spark, str(tmp_path)).count() == 0
