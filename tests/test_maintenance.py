"""Jobs that change stored tables: reruns are harmless, resumed runs finish,
and late rows are merged by rewriting only the partitions they change."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.operators.visits import consolidate
from footfall.plans import maintenance, reports
from footfall.sources import warehouse
from footfall.sources.tables import VISITS, read_table
from footfall.sources.warehouse import Warehouse, changed_days, new_run, read_visits, session_warehouse, write_visits
from tests.oracle import spark_rows

VISIT_COLS = ["store_id", "dt", "mac", "first_seen", "last_seen", "power"]


def test_resume_twice_does_nothing_the_second_time(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    wh = session_warehouse(spark, "resume_test")
    read_table(spark, root, "partition_log").write.parquet(wh.partition_log_path)
    parsed = jobs.parsed(spark, root)
    first = maintenance.resume_consolidation(spark, wh, parsed, maintenance.read_log(spark, wh))
    assert first.count() > 0
    again = maintenance.resume_consolidation(spark, wh, parsed, maintenance.read_log(spark, wh))
    assert again.count() == 0
    # What was written is exactly the pending store-days' visits.
    pending = {(r.store_id, r.dt) for r in first.collect()}
    stored = {(r.store_id, r.dt) for r in read_visits(spark, wh).select("store_id", "dt").distinct().collect()}
    assert stored == pending


def test_merge_leaves_the_table_equal_to_all_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    wh = session_warehouse(spark, "merge_test")
    parsed = jobs.parsed(spark, root)
    cut = F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz")
    write_visits(spark, wh, consolidate(parsed.where(F.col("received_at") < cut)), F.lit(True))
    before_files = set(read_visits(spark, wh).inputFiles())
    changes = maintenance.merge_late(spark, wh, parsed.where(F.col("received_at") >= cut))
    changed_days = {(r.store_id, r.dt) for r in changes.select("store_id", "dt").distinct().collect()}
    assert changed_days
    assert spark_rows(read_visits(spark, wh), VISIT_COLS) == spark_rows(consolidate(parsed), VISIT_COLS)
    # Partitions without a changed visit keep their original files.
    after_files = set(read_visits(spark, wh).inputFiles())
    kept = before_files & after_files
    for f in before_files - kept:
        parts = dict(seg.split("=", 1) for seg in f.split("/") if "=" in seg)
        assert (parts["store_id"], dt.date.fromisoformat(parts["dt"])) in changed_days


def test_daily_report_rerun_is_idempotent(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    wh = session_warehouse(spark, "daily_rerun_test")
    stores = jobs.store_list(spark, root)
    first = reports.daily_report(spark, wh, jobs.parsed(spark, root), stores, dt.date(2024, 2, 15))
    rows1 = spark_rows(first, first.columns)
    second = reports.daily_report(spark, wh, jobs.parsed(spark, root), stores, dt.date(2024, 2, 15))
    assert spark_rows(second, second.columns) == rows1
    assert read_visits(spark, wh).count() == read_visits(spark, wh).distinct().count()


def test_rewriting_a_day_empties_store_days_that_lost_their_rows(spark):
    # Made-up visits of two stores on one day, then the same day with one store only.
    wh = session_warehouse(spark, "empty_day_test")
    day = dt.date(2024, 2, 14)
    t = dt.datetime(2024, 2, 14, 10, 0, 0)
    both = spark.createDataFrame([("a", day, "m1", t, t, -50), ("b", day, "m2", t, t, -60)], VISITS)
    other_day = spark.createDataFrame([("b", dt.date(2024, 2, 13), "m3", t, t, -60)], VISITS)
    write_visits(spark, wh, other_day, None)
    write_visits(spark, wh, both, F.col("dt") == F.lit(day))
    only_a = spark.createDataFrame([("a", day, "m9", t, t, -40)], VISITS)
    write_visits(spark, wh, only_a, F.col("dt") == F.lit(day))
    got = sorted((r.store_id, r.dt, r.mac) for r in read_visits(spark, wh).collect())
    assert got == [("a", day, "m9"), ("b", dt.date(2024, 2, 13), "m3")]


def test_a_range_with_a_new_day_empties_lost_store_days_and_registers_only_its_own(spark):
    # Made-up visits; one store id has a character that folder names escape.
    wh = session_warehouse(spark, "range_test")
    first, second = dt.date(2024, 2, 14), dt.date(2024, 2, 15)
    t = dt.datetime(2024, 2, 14, 10, 0, 0)
    both = (F.col("dt") >= F.lit(first)) & (F.col("dt") <= F.lit(second))
    rows = [("a:b", first, "m1", t, t, -50), ("b", first, "m2", t, t, -60), (None, first, "m3", t, t, -60)]
    write_visits(spark, wh, spark.createDataFrame(rows, VISITS), both)
    assert read_visits(spark, wh).count() == 3
    # A folder that no write published stays unseen.
    other = spark.createDataFrame([("c", dt.date(2024, 2, 1), "m7", t, t, -40)], VISITS)
    other.write.mode("append").partitionBy("store_id", "dt").parquet(f"{wh.visits_path}/run=1")
    again = [("b", first, "m9", t, t, -40), ("c", second, "m8", t, t, -40)]
    write_visits(spark, wh, spark.createDataFrame(again, VISITS), both)
    assert sorted((r.store_id, r.mac) for r in read_visits(spark, wh).collect()) == [("b", "m9"), ("c", "m8")]


def test_resuming_twice_leaves_nothing_to_do(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    wh = session_warehouse(spark, "resume_twice_test")
    assert jobs.resume_consolidation(spark, root, wh=wh).count() > 0
    assert jobs.resume_consolidation(spark, root, wh=wh).count() == 0


def test_bounded_backfill_equals_the_range_of_the_full_one(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    lo, hi = dt.date(2024, 2, 10), dt.date(2024, 2, 20)
    part = jobs.backfill_visits(spark, root, lo, hi)
    full = consolidate(jobs.parsed(spark, root)).where(F.col("dt").between(F.lit(lo), F.lit(hi)))
    assert spark_rows(part, VISIT_COLS) == spark_rows(full, VISIT_COLS)


# Made-up visits of store "a" on one day, for the tests below.
DAY = dt.date(2024, 2, 14)
AT = dt.datetime(2024, 2, 14, 10, 0, 0)


def made_up_visits(spark, *macs, store="a", day=DAY):
    return spark.createDataFrame([(store, day, m, AT, AT, -50) for m in macs], VISITS)


def macs(spark, wh):
    return sorted(r.mac for r in read_visits(spark, wh).collect())


def test_two_warehouses_keep_their_own_visits(spark, tmp_path):
    one, two = Warehouse(root=f"{tmp_path}/one"), Warehouse(root=f"{tmp_path}/two")
    write_visits(spark, one, made_up_visits(spark, "m1"), None)
    write_visits(spark, two, made_up_visits(spark, "m2", "m3"), None)
    assert macs(spark, one) == ["m1"] and macs(spark, two) == ["m2", "m3"]


def test_a_write_that_stops_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    wh = Warehouse(root=f"{tmp_path}/wh")
    write_visits(spark, wh, made_up_visits(spark, "m1"), None)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(warehouse, "_written_days", stop)
        with pytest.raises(RuntimeError):
            write_visits(spark, wh, made_up_visits(spark, "m2"), F.lit(True))
    assert macs(spark, wh) == ["m1"]
    write_visits(spark, wh, made_up_visits(spark, "m2"), F.lit(True))
    assert macs(spark, wh) == ["m2"]


def test_a_catalog_that_lost_the_table_finds_what_is_published(spark, tmp_path):
    wh = Warehouse(root=f"{tmp_path}/wh")
    # Characters that folder names and addresses escape, twice over.
    odd = "a:b %3A é+c'd"
    write_visits(spark, wh, made_up_visits(spark, "m1", store=odd).union(made_up_visits(spark, "m2")), None)
    write_visits(spark, wh, made_up_visits(spark, "m3", store=odd), F.lit(True))
    spark.sql(f"DROP TABLE {wh.visits_table}")
    assert [(r.store_id, r.mac) for r in read_visits(spark, wh).collect()] == [(odd, "m3")]


def test_changed_days_are_those_published_since(spark, tmp_path):
    wh = Warehouse(root=f"{tmp_path}/wh")
    other = DAY + dt.timedelta(days=1)
    write_visits(spark, wh, made_up_visits(spark, "m1").union(made_up_visits(spark, "m1", day=other)), None)
    since = new_run()
    assert changed_days(spark, wh, since).isEmpty()
    write_visits(spark, wh, made_up_visits(spark, "m2", day=other), None)
    write_visits(spark, wh, spark.createDataFrame([], VISITS), F.col("dt") == F.lit(DAY))
    assert {r.dt for r in changed_days(spark, wh, since).collect()} == {DAY, other}
    assert macs(spark, wh) == ["m2"]
