"""Jobs that share a kept warehouse: what each run filed stays apart, and metrics from
stored visits and summaries equal those from all sightings."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.operators import metrics
from footfall.plans import filing, reach, reports
from footfall.sources.tables import VISITS
from footfall.sources.warehouse import Warehouse, read_visits, session_warehouse, stored_days, write_visits
from footfall.streaming import intake
from footfall.streaming.intake import take_in_scan_files
from tests.oracle import spark_rows

DAY, NEXT = dt.date(2024, 2, 14), dt.date(2024, 2, 15)
AT = dt.datetime(2024, 2, 14, 10)


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def kept(spark, root):
    wh = session_warehouse(spark, "kept_test")
    write_visits(spark, wh, jobs.visits(spark, root), F.lit(True))
    return wh


def test_each_run_returns_what_it_filed_and_the_latest_counts(spark, tmp_path):
    wh = Warehouse(root=str(tmp_path))
    rows = lambda *values: spark.createDataFrame(
        [(s, r, b, v, DAY) for s, r, b, v in values], reports.LONG_SCHEMA
    )
    names = ["unique_per_hour", "daily_total_unique"]
    first = reports.file_reports(
        spark, wh, rows(("a", names[0], "10", 3.0), ("a", names[1], None, 3.0), ("b", names[1], None, 1.0)), ["a", "b"], names, DAY
    )
    second = reports.file_reports(spark, wh, rows(("a", names[1], None, 0.0)), ["a"], names, DAY)
    assert first.count() == 3 and second.count() == 1
    # Store "a" has no hours any more; store "b" was not reported again.
    latest = filing.read_latest(spark, reports.report_cabinet(wh)).select("store_id", "report", "value").collect()
    assert sorted(map(tuple, latest)) == [("a", names[1], 0.0), ("b", names[1], 1.0)]


def test_exports_of_requests_and_of_one_campaign_share_a_layout(spark, root, tmp_path):
    wh = Warehouse(root=str(tmp_path))
    answered = jobs.run_campaign_requests(spark, root, wh=wh)
    assert answered.count() > 0
    one = jobs.export_campaign(spark, root, wh=wh)
    assert spark_rows(one, one.columns) == spark_rows(jobs.export_campaign(spark, root), one.columns)
    every = reports.read_exports(spark, wh)
    assert every.where("hour is null or visits is null or time is null").isEmpty()
    assert every.count() == answered.count() + one.count()


@pytest.mark.parametrize(
    "name",
    ["daily_unique_per_hour", "weekly_total_unique", "weekly_crossover", "total_crossover", "monthly_avg_duration", "campaign_target",
     "weekly_report", "monthly_report"],
)
def test_stored_visits_give_the_same_metrics(spark, root, kept, name):
    job = getattr(jobs, name)
    stored, direct = job(spark, root, wh=kept), job(spark, root)
    assert spark_rows(stored, stored.columns) == spark_rows(direct, direct.columns)


def test_a_metric_reads_only_its_days(spark, root, kept):
    files = jobs.daily_total_unique(spark, root, wh=kept).inputFiles()
    assert files and all(re.search("dt=2024-02-14|stores.parquet", f) for f in files)


def made_up_visits(spark, *rows):
    return spark.createDataFrame([(store, day, mac, AT, AT, -50) for store, day, mac in rows], VISITS)


def test_device_summary_follows_the_visits(spark, tmp_path):
    wh = Warehouse(root=str(tmp_path))
    stores = ["a", "b", "c"]

    def same():
        summary = reach.stored_device_stores(spark, wh)
        got = {r.store_id: r.num_devices for r in metrics.crossover_of(summary, stores).collect()}
        assert got == {r.store_id: r.num_devices for r in metrics.crossover(read_visits(spark, wh), stores).collect()}
        return got, summary.inputFiles()

    assert same()[0] == {"a": 0, "b": 0, "c": 0}
    write_visits(spark, wh, made_up_visits(spark, ("a", DAY, "m1"), ("b", DAY, "m1"), ("a", DAY, "m2"), ("a", DAY, None)), None)
    assert same()[0] == {"a": 1, "b": 1, "c": 0}
    # A new day is merged into the summary.
    write_visits(spark, wh, made_up_visits(spark, ("c", NEXT, "m2"), ("c", NEXT, None)), None)
    found, files = same()
    assert found == {"a": 2, "b": 1, "c": 1}
    # Nothing new, nothing written.
    assert same()[1] == files
    # A day that lost visits is not remembered.
    write_visits(spark, wh, made_up_visits(spark, ("a", DAY, "m2")), F.col("dt") == F.lit(DAY))
    assert same()[0] == {"a": 1, "b": 0, "c": 1}


def test_weekly_report_has_one_device_aggregate(spark, root):
    long = reports.weekly_long(jobs.visits(spark, root), ["alder_01", "birch_02"], dt.date(2024, 2, 18))
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[store_id#\d+, mac#\d+\]", plan)) == 1


def test_only_new_scanner_files_are_taken_in(spark, tmp_path):
    # Made-up uploads; the second one extends a visit of the first.
    wh, folder = Warehouse(root=f"{tmp_path}/wh"), f"{tmp_path}/raw"

    def upload(store, name, *rows):
        os.makedirs(f"{folder}/{store}/2024-02-14", exist_ok=True)
        with open(f"{folder}/{store}/2024-02-14/{name}", "w", newline="") as f:
            f.write("mac,first_seen,last_seen,power\n" + "".join(r + "\n" for r in rows))

    def run():
        found = take_in_scan_files(spark, wh, folder).collect()
        return {r.store_id: tuple(r)[1:] for r in found}

    upload("a b", "scan_1.csv", "m1,2024-02-14 10:00:00,2024-02-14 10:05:00,-50", '"",2024-02-14 10:00:00,2024-02-14 10:05:00,-50', ",bad,x,1")
    upload("a b", "scan_1.csv.metadata", "m9,2024-02-14 10:00:00,2024-02-14 10:05:00,-50")
    assert run() == {"a b": (3, 1, 2, 0)}
    before = set(read_visits(spark, wh).inputFiles())
    upload("a b", "scan_2.csv", "m1,2024-02-14 10:00:00,2024-02-14 10:05:00,-50")
    upload("c", "scan_2.csv", "m1,2024-02-14 11:00:00,2024-02-14 10:05:00,", "m1,2024-02-14 11:00:00,2024-02-14 11:05:00,")
    assert run() == {"a b": (1, 0, 0, 0), "c": (2, 0, 1, 0)}
    assert before < set(read_visits(spark, wh).inputFiles())
    upload("a b", "scan_3.csv", "m1,2024-02-14 09:00:00,2024-02-14 09:05:00,-40")
    assert run() == {"a b": (1, 0, 0, 1)}
    assert run() == {}
    assert spark_rows(read_visits(spark, wh), VISITS.fieldNames()) == spark_rows(
        jobs.consolidate_scan_files(spark, folder), VISITS.fieldNames()
    )


def test_only_reports_of_changed_days_are_filed_again(spark, root, tmp_path):
    wh = Warehouse(root=str(tmp_path))
    stores, changed = ["a", "b"], dt.date(2024, 2, 13)
    visits = made_up_visits(spark, ("a", changed, "m1"), ("a", DAY, "m1"), ("b", DAY, "m1"), ("b", changed, "m3"))
    write_visits(spark, wh, visits, None)
    for run_date in (changed, DAY, NEXT):
        day = run_date - dt.timedelta(days=1)
        long = reports.daily_long(read_visits(spark, wh), stores, day)
        reports.file_reports(spark, wh, long, stores, reports.DAILY_REPORTS, day)
    reports.weekly_report(spark, wh, read_visits(spark, wh), stores, dt.date(2024, 2, 18))
    reports.weekly_report(spark, wh, read_visits(spark, wh), stores, dt.date(2024, 2, 11))
    reports.monthly_report(spark, wh, read_visits(spark, wh), stores, 2, None, dt.date(2024, 3, 1))
    assert jobs.refresh_reports(spark, wh).isEmpty()

    write_visits(spark, wh, made_up_visits(spark, ("a", changed, "m1"), ("a", changed, "m3")), None, merged=True)
    again = jobs.refresh_reports(spark, wh)
    assert {(r.job, r.run_date) for r in again.select("job", "run_date").distinct().collect()} == {
        ("daily", DAY), ("weekly", dt.date(2024, 2, 18)), ("monthly", dt.date(2024, 3, 1))
    }
    # All filed reports are now those of the stored visits; only all-history crossover stays.
    stored = read_visits(spark, wh)
    want = reports.daily_long(stored, stores, changed).unionByName(reports.daily_long(stored, stores, DAY))
    want = want.unionByName(reports.weekly_long(stored, stores, dt.date(2024, 2, 18)))
    want = want.unionByName(reports.monthly_long(stored, stores, 2, None, dt.date(2024, 3, 1)))
    latest = filing.read_latest(spark, reports.report_cabinet(wh)).select(*reports.LONG_COLUMNS)
    known = (F.col("report") != "total_crossover") & (F.col("report_date") > F.lit(dt.date(2024, 2, 12)))
    assert spark_rows(latest.where(known), reports.LONG_COLUMNS) == spark_rows(want.where(known), reports.LONG_COLUMNS)
    assert latest.where("report = 'total_crossover'").count() == 4
    assert jobs.refresh_reports(spark, wh).isEmpty()


def test_touched_days_are_found_without_grouping_devices(spark, tmp_path, monkeypatch):
    # One made-up upload.
    os.makedirs(f"{tmp_path}/raw/a/2024-02-14")
    with open(f"{tmp_path}/raw/a/2024-02-14/scan.csv", "w") as f:
        f.write("mac,first_seen,last_seen,power\nm1,2024-02-14 10:00:00,2024-02-14 10:05:00,-50\n")
    plans = []

    def looked_up(spark, wh, touched):
        plans.append(touched._jdf.queryExecution().optimizedPlan().toString())
        return stored_days(spark, wh, touched)

    monkeypatch.setattr(intake, "stored_days", looked_up)
    take_in_scan_files(spark, Warehouse(root=f"{tmp_path}/wh"), f"{tmp_path}/raw")
    grouped = [line for plan in plans for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("mac" in line for line in grouped)
