"""Relations that outputs of different jobs must satisfy with each other."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from footfall import jobs


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_hourly_arrivals_sum_to_the_day_and_repeat_bounds(spark, root):
    hourly = jobs.daily_unique_per_hour(spark, root)
    per_store = {s: n for s, n in rows(hourly.groupBy("store_id").sum("visits"), "store_id", "sum(visits)")}
    metrics = {(s, d): n for s, d, n in rows(jobs.daily_metrics_all_days(spark, root), "store_id", "dt", "visits")}
    for store, n in per_store.items():
        assert metrics[(store, dt.date(2024, 2, 14))] == n
    unique = dict(rows(jobs.weekly_total_unique(spark, root), "store_id", "visits"))
    repeat = dict(rows(jobs.weekly_total_repeat_customers(spark, root), "store_id", "repeat_customers"))
    week_x = dict(rows(jobs.weekly_crossover(spark, root), "store_id", "num_devices"))
    total_x = dict(rows(jobs.total_crossover(spark, root), "store_id", "num_devices"))
    for s in unique:
        assert repeat[s] <= unique[s] + 1
        assert week_x[s] <= unique[s] and week_x[s] <= total_x[s]


def test_reach_figures_agree(spark, root):
    per_day = jobs.daily_metrics_all_days(spark, root)
    daily = {(s, d): n for s, d, n in rows(per_day, "store_id", "dt", "unique_devices")}
    rolling = {(s, d): n for s, d, n in rows(jobs.rolling_7day_unique(spark, root), "store_id", "dt", "devices")}
    for key, n in rolling.items():
        assert n >= daily[key]
    saturday = dt.date(2024, 2, 17)
    weekly = dict(rows(jobs.weekly_total_unique(spark, root, run_date=saturday + dt.timedelta(days=1)), "store_id", "visits"))
    for (s, d), n in rolling.items():
        if d == saturday and s in weekly:
            assert n == weekly[s]
    split = rows(jobs.new_vs_returning_daily(spark, root), "store_id", "dt", "new_devices", "returning_devices")
    for s, d, new, back in split:
        assert new + back == daily[(s, d)]


def test_distributions_sum_to_their_totals(spark, root):
    visits = dict(rows(jobs.visits(spark, root).groupBy("store_id").count(), "store_id", "count"))
    bands = dict(rows(jobs.dwell_time_histogram(spark, root).groupBy("store_id").sum("visits"), "store_id", "sum(visits)"))
    assert bands == visits
    monthly = {
        (s, dt.date(y, m, 1)): u
        for s, y, m, u in rows(jobs.monthly_metrics_by_year(spark, root), "store_id", "year", "month", "unique_devices")
    }
    freq = jobs.visit_frequency_distribution(spark, root).groupBy("store_id", "month").sum("devices")
    for s, m, n in rows(freq, "store_id", "month", "sum(devices)"):
        assert monthly[(s, m)] == n
    reach = sum(n for _, n in rows(jobs.device_store_reach(spark, root), "stores", "devices"))
    assert reach == jobs.visits(spark, root).where("mac is not null").select("mac").distinct().count()


def test_pairwise_and_campaign_laws(spark, root):
    matrix = {(a, b): n for a, b, n in rows(jobs.crossover_matrix(spark, root), "store_a", "store_b", "shared_devices")}
    total_x = dict(rows(jobs.total_crossover(spark, root), "store_id", "num_devices"))
    for (a, b), n in matrix.items():
        assert a != b and matrix[(b, a)] == n and n <= total_x[a]
    target = set(rows(jobs.campaign_target(spark, root), "hour", "visits"))
    compare = set(rows(jobs.campaign_compare(spark, root), "hour", "visits"))
    assert target and target <= compare
    busiest = {(s, d): n for s, d, n in rows(jobs.busiest_hour_per_day(spark, root), "store_id", "dt", "visits")}
    hourly = jobs.daily_unique_per_hour(spark, root).groupBy("store_id").max("visits")
    for s, n in rows(hourly, "store_id", "max(visits)"):
        assert busiest[(s, dt.date(2024, 2, 14))] == n
