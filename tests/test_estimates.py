"""Estimated counts, percentiles and heavy hitters stay within their bounds
against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from footfall import jobs, sql
from tests.oracle import run_sql

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, SCALE)


def _visits_sql(body: str) -> str:
    return "WITH " + sql.load("backfill_visits").split("WITH ", 1)[1].split("SELECT store_id, dt, mac", 1)[0].rstrip() + ",\n" + body


def _dates(df: pd.DataFrame, *cols: str) -> pd.DataFrame:
    for c in cols:
        df[c] = pd.to_datetime(df[c])
    return df


def _within(est: pd.Series, exact: pd.Series) -> pd.Series:
    return (est - exact).abs() <= 0.05 * exact + 2


def test_daily_unique_estimate(spark, root):
    got = _dates(jobs.approx_daily_unique(spark, root).toPandas(), "dt")
    exact = run_sql(root, _visits_sql(
        "x AS (SELECT store_id, dt, count(DISTINCT mac) AS exact FROM visits GROUP BY ALL) SELECT * FROM x"))
    exact = _dates(exact, "dt")
    m = exact.merge(got, on=["store_id", "dt"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert (m["devices"] >= 0).all()
    assert _within(m["devices"], m["exact"]).mean() >= 0.99


def test_monthly_unique_estimate(spark, root):
    got = _dates(jobs.approx_monthly_unique(spark, root).toPandas(), "month")
    exact = run_sql(root, _visits_sql(
        "x AS (SELECT store_id, CAST(date_trunc('month', dt) AS DATE) AS month, count(DISTINCT mac) AS exact "
        "FROM visits GROUP BY ALL) SELECT * FROM x"))
    exact = _dates(exact, "month")
    m = exact.merge(got, on=["store_id", "month"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert _within(m["devices"], m["exact"]).mean() >= 0.99


def test_rolling_28_day_estimate(spark, root):
    got = _dates(jobs.approx_rolling_28day_unique(spark, root).toPandas(), "dt")
    exact = run_sql(root, _visits_sql(
        "d AS (SELECT DISTINCT store_id, dt FROM visits WHERE mac IS NOT NULL), "
        "x AS (SELECT d.store_id, d.dt, count(DISTINCT v.mac) AS exact FROM d JOIN visits v "
        "ON v.store_id = d.store_id AND v.mac IS NOT NULL AND v.dt BETWEEN d.dt - INTERVAL 27 DAY AND d.dt "
        "GROUP BY ALL) SELECT * FROM x"))
    exact = _dates(exact, "dt")
    m = exact.merge(got, on=["store_id", "dt"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert _within(m["devices"], m["exact"]).mean() >= 0.99


def test_total_crossover_estimate(spark, root):
    got = jobs.approx_total_crossover(spark, root).toPandas()
    exact = run_sql(root, sql.load("total_crossover"))
    m = exact.merge(got, on="store_id", how="outer")
    assert len(m) == len(exact) == len(got)
    assert _within(m["num_devices_y"], m["num_devices_x"]).all()


def test_dwell_percentiles_are_ranked_values(spark, root):
    got = _dates(jobs.approx_dwell_percentiles(spark, root).toPandas(), "dt")
    lengths = run_sql(root, _visits_sql(
        "x AS (SELECT store_id, dt, CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT) AS m "
        "FROM visits) SELECT * FROM x"))
    lengths = _dates(lengths, "dt")
    groups = {k: sorted(g["m"].tolist()) for k, g in lengths.groupby(["store_id", "dt"])}
    assert len(groups) == len(got)
    for rec in got.itertuples(index=False):
        vals = groups[(rec.store_id, rec.dt)]
        n = len(vals)
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, rec.p50), (0.9, rec.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (rec, q)
            assert min(abs(r - target) for r in ranks) <= tol, (rec, q)
        assert rec.p50 <= rec.p90


def test_top_devices_bounds(spark, root):
    k = 20
    got = jobs.approx_top_devices(spark, root, k).toPandas()
    counts = run_sql(root, "SELECT mac, count(*) AS n FROM sightings "
                           "WHERE NOT suffix(src_path, 'metadata') AND mac IS NOT NULL GROUP BY mac")
    total = counts["n"].sum()
    true = dict(zip(counts["mac"], counts["n"]))
    assert len(got) <= k
    kth = sorted(true.values(), reverse=True)[k - 1]
    for rec in got.itertuples(index=False):
        assert abs(rec.rows - true[rec.mac]) <= 0.001 * total
        assert true[rec.mac] >= kth - 0.002 * total
    heavy = {m for m, n in true.items() if n > total / k}
    assert heavy <= set(got["mac"])
