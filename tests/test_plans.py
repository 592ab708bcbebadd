"""Physical plans: period filters prune partitions of the stored visits,
column selection reaches the scan, no Python evaluation runs inside a plan,
and the work does not grow with the number of stores in the list."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from footfall import jobs
from footfall.operators import metrics
from footfall.operators.periods import in_week_before, on_day
from footfall.sources.warehouse import read_visits, session_warehouse, write_visits

PURE_JOBS = [
    "daily_unique_per_hour",
    "weekly_crossover",
    "total_crossover",
    "monthly_total_repeat",
    "rolling_7day_unique",
    "peak_occupancy_per_day",
    "occupancy_by_15min",
    "sessionize_sightings",
    "top_devices_per_store",
    "crossover_matrix",
    "approx_monthly_unique",
    "sighting_quality_report",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, root):
    wh = session_warehouse(spark, "plan_test")
    write_visits(spark, wh, jobs.visits(spark, root), None)
    return wh


def test_day_filter_prunes_stored_partitions(spark, stored):
    df = read_visits(spark, stored).where(on_day(dt.date(2024, 2, 14)))
    text = plan_text(df)
    assert re.search(r"PartitionFilters: \[[^\]]*dt", text), text
    week = read_visits(spark, stored).where(in_week_before(dt.date(2024, 2, 18)))
    assert re.search(r"PartitionFilters: \[[^\]]*dt", plan_text(week))


def test_scan_reads_only_needed_columns(spark, root):
    text = plan_text(jobs.daily_unique_per_hour(spark, root))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "received_at" not in schema and "power" not in schema


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_evaluation_and_one_raw_scan(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    text = plan_text(df)
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    # The initial adaptive plan lists each scan once.
    assert len(re.findall(r"FileScan parquet \[[^\]]*src_path", text)) == 1


def test_crossover_scans_do_not_grow_with_the_store_list(spark, root):
    v = jobs.visits(spark, root)
    few = plan_text(metrics.crossover(v, ["alder_01", "birch_02"]))
    many_stores = [r[0] for r in v.select("store_id").distinct().collect()]
    many = plan_text(metrics.crossover(v, many_stores))
    count = lambda t: len(re.findall(r"FileScan parquet", t))
    assert count(few) == count(many) == 1


@pytest.mark.parametrize(
    "name",
    [
        "daily_unique_per_hour",
        "daily_avg_duration",
        "time_of_day_histogram",
        "occupancy_by_15min",
        "peak_occupancy_per_day",
        "sessionize_sightings",
        "late_arrivals_by_day",
        "busiest_hour_per_day",
    ],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, root, name):
    from tests.oracle import spark_rows

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = getattr(jobs, name)(spark, root)
        in_utc = spark_rows(df, df.columns)
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        df = getattr(jobs, name)(spark, root)
        assert spark_rows(df, df.columns) == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
