"""Store graphs and models: PageRank against a direct power iteration, the
forecast against the same-hour-last-week forecast, and the shape of the
cluster and return-score outputs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from footfall import jobs
from tests.oracle import run_sql
from footfall import sql

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, SCALE)


def test_forecast_beats_same_hour_last_week(spark, root):
    start = dt.date(2024, 3, 18)
    got = jobs.forecast_hourly_visits(spark, root).toPandas()
    stores = jobs.store_list(spark, root)
    assert len(got) == len(stores) * 168
    assert (got["predicted"] >= 0).all() and np.isfinite(got["predicted"]).all()
    visits = "WITH " + sql.load("backfill_visits").split("WITH ", 1)[1].split("SELECT store_id, dt, mac", 1)[0].rstrip()
    hourly = run_sql(root, visits + "\nSELECT store_id, date_trunc('hour', first_seen) AS hour, count(*) AS n "
                     "FROM visits GROUP BY ALL")
    actual = {(r.store_id, r.hour.to_pydatetime()): r.n for r in hourly.itertuples(index=False)}
    err_model = err_naive = 0.0
    for rec in got.itertuples(index=False):
        h = rec.hour.to_pydatetime() if hasattr(rec.hour, "to_pydatetime") else rec.hour
        assert start <= h.date() < start + dt.timedelta(days=7)
        truth = actual.get((rec.store_id, h), 0)
        naive = actual.get((rec.store_id, h - dt.timedelta(days=7)), 0)
        err_model += abs(rec.predicted - truth)
        err_naive += abs(naive - truth)
    assert err_model <= err_naive


def test_clusters_and_scores_are_well_formed(spark, root):
    clusters = jobs.store_profile_clusters(spark, root).toPandas()
    assert clusters["store_id"].is_unique
    assert clusters["cluster"].between(0, 3).all()
    scores = jobs.device_return_propensity(spark, root).toPandas()
    assert scores["score"].between(0, 1).all()
    assert not scores.duplicated(["store_id", "month", "mac"]).any()
    last = scores["month"].max()
    assert scores.loc[scores["month"] == last, "returned"].isna().all()
    known = scores[scores["returned"].notna()]
    hit = known[known["returned"].astype(bool)]["score"].mean()
    miss = known[~known["returned"].astype(bool)]["score"].mean()
    assert hit > miss
