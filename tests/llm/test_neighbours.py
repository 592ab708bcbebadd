"""Neighbour search against all distances."""

from __future__ import annotations

import numpy as np

from footfall.llm import neighbours


def frame(spark, rows):
    return neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>, list int"))


def test_recall_order_and_scores(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[500:900] = points[500]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    vectors = frame(spark, rows)
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((points.astype(float) - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10]
        own = own.sort_values("rank")
        hits += len(set(best) & set(own.vec_id))
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, far[own.vec_id])
        if 500 <= query < 900:
            assert own.vec_id.tolist() == best.tolist()
    assert hits >= 0.9 * len(found)


def test_recall_with_thousands_of_lists(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20_000, 24)).astype(np.float32)
    vectors = frame(spark, [(i, p.tolist(), 0) for i, p in enumerate(points)])
    asked = list(range(0, len(points), 400))
    queries = vectors.filter("vec_id % 400 = 0")
    best = {}
    for query in asked:
        far = ((points.astype(float) - points[query]) ** 2).sum(axis=1)
        far[query] = np.inf
        best[query] = set(np.argsort(far, kind="stable")[:10].tolist())
    found = neighbours.nearest(vectors, queries, list_size=8).collect()
    assert len(found) == 10 * len(asked)
    assert sum(r.vec_id in best[r.query_id] for r in found) >= 0.9 * len(found)


def test_exact_search_misses_nothing(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(2000, 24)).astype(np.float32)
    vectors = frame(spark, [(i, p.tolist(), 0) for i, p in enumerate(points)])
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 200 = 0"), list_size=8, exact=True).collect()
    for query in range(0, 2000, 200):
        far = ((points.astype(float) - points[query]) ** 2).sum(axis=1)
        far[query] = np.inf
        assert {r.vec_id for r in found if r.query_id == query} == set(np.argsort(far, kind="stable")[:10].tolist())


def test_odd_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [0.0, 0.0], 1), (3, [nan, 1.0], 1), (4, None, 1),
            (5, [1.0, None], 1), (None, [1.0, 2.0], 1), (6, [], 1), (7, [1.0, 2.0, 3.0], 1), (8, [1.0, 3.0], 1)]
    vectors = frame(spark, rows)
    found = neighbours.nearest(vectors, vectors.filter("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1, 1.0), (2, 8, 3.0)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
