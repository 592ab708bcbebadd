"""Streaming jobs: files landing over time, a stop and restart in between,
late and repeated rows; the final tables equal the batch answers.
All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from footfall.functions import hour_start
from footfall.operators.ingest import parse_sightings
from footfall.operators.visits import consolidate
from footfall.sources.tables import SIGHTINGS
from footfall.sources.warehouse import Warehouse
from footfall.streaming import occupancy as presence
from footfall.streaming import quality
from footfall.streaming import visits as stream_visits
from footfall.streaming.quality import quality_counts
from tests.oracle import spark_rows

T = dt.datetime


def made_up_rows(n: int, seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(5))
        start = T(day.year, day.month, day.day, rnd.randrange(24), rnd.randrange(60), rnd.randrange(60))
        end = start + dt.timedelta(minutes=rnd.randrange(-3, 120))
        mac = rnd.choice(["02:00:00:00:00:00", "aa:bb", "AA:BB", "", None, f"m{rnd.randrange(30)}"])
        first = rnd.choice(["", " ", "\t"]) + start.strftime("%Y-%m-%d %H:%M:%S")
        last = end.strftime("%Y-%m-%d %H:%M:%S") + rnd.choice(["", "\r", " "])
        if rnd.random() < 0.05:
            first = rnd.choice(["not a time", "2024-02-30 10:00:00", None])
        path = f"raw/s{rnd.randrange(3)}/{day}/scan.csv" + (".metadata" if rnd.random() < 0.05 else "")
        received = start + dt.timedelta(days=rnd.choice([0, 0, 0, 2, 9]))
        power = None if rnd.random() < 0.1 else -rnd.randrange(40, 90)
        rows.append((f"s{rnd.randrange(3)}", mac, first, last, power, path, received))
    return rows + rows[:20]  # repeated deliveries


@pytest.fixture()
def landing(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    rows = made_up_rows(600, 3)
    chunks = [rows[i::4] for i in range(4)]

    def land(i: int) -> None:
        spark.createDataFrame(chunks[i], SIGHTINGS).coalesce(1).write.parquet(f"{folder}/part{i}")

    return folder, rows, land


def test_stream_survives_restart_and_equals_batch(spark, landing):
    folder, rows, land = landing
    wh = Warehouse(root=tempfile.mkdtemp(prefix="wh-"), name="ff_stream_test")
    pattern = f"{folder}/part*"
    land(0)
    land(1)
    stream_visits.run_visit_stream(spark, wh, pattern)
    presence.run_presence_stream(spark, wh, pattern)
    quality.run_quality_stream(spark, wh, pattern)
    # Stopped; more files arrive (including rows days late); the streams resume.
    land(2)
    land(3)
    stream_visits.run_visit_stream(spark, wh, pattern)
    presence.run_presence_stream(spark, wh, pattern)
    quality.run_quality_stream(spark, wh, pattern)
    # A third run with nothing new changes nothing.
    stream_visits.run_visit_stream(spark, wh, pattern)

    raw = spark.createDataFrame(rows, SIGHTINGS)
    cols = ["store_id", "dt", "mac", "first_seen", "last_seen", "power"]
    assert spark_rows(stream_visits.stored_visits(spark, wh), cols) == spark_rows(
        consolidate(parse_sightings(raw)), cols
    )
    hourly = consolidate(parse_sightings(raw)).groupBy(
        "store_id", hour_start("first_seen").alias("hour")
    ).count().withColumnRenamed("count", "visits")
    hcols = ["store_id", "hour", "visits"]
    assert spark_rows(stream_visits.stored_hourly(spark, wh), hcols) == spark_rows(hourly, hcols)

    qcols = ["store_id", "received_date", "rows", "sidecar", "bad_time", "null_mac"]
    assert spark_rows(quality.stored_quality_counts(spark, wh), qcols) == spark_rows(quality_counts(raw), qcols)

    batch_ranges = presence.merge_ranges(presence.minute_ranges(parse_sightings(raw)))
    mcols = ["store_id", "minute", "devices"]
    assert spark_rows(presence.stored_minute_counts(spark, wh), mcols) == spark_rows(
        presence.minute_counts(batch_ranges), mcols
    )
    assert os.path.isdir(wh.stream_checkpoint)


@pytest.mark.parametrize(
    "run", [stream_visits.run_visit_stream, presence.run_presence_stream, quality.run_quality_stream]
)
def test_catching_up_on_many_files_takes_one_batch(spark, landing, tmp_path, run):
    # Each batch rewrites the days it touches: one batch a file would rewrite them for every file.
    folder, _, land = landing
    for i in range(3):
        land(i)
    at_once, one_by_one = Warehouse(root=f"{tmp_path}/a"), Warehouse(root=f"{tmp_path}/b")
    run(spark, at_once, f"{folder}/part*")
    run(spark, one_by_one, f"{folder}/part*", files_per_batch=1)
    batches = lambda wh: [name for _, _, names in os.walk(wh.stream_checkpoint) for name in names if name.isdigit()]
    assert set(batches(at_once)) == {"0"}
    assert set(batches(one_by_one)) == {"0", "1", "2"}


def test_hourly_counts_are_written_once_for_many_files(spark, landing, tmp_path):
    folder, _, land = landing
    for i in range(3):
        land(i)
    wh = Warehouse(root=str(tmp_path))
    handler = stream_visits.run_visit_stream(spark, wh, f"{folder}/part*")
    assert sorted(os.listdir(f"{handler.stages}/hours")) == ["batch=0", "batch=0_finished"]
    assert stream_visits.stored_hourly(spark, wh).agg({"visits": "sum"}).first()[0] == stream_visits.stored_visits(spark, wh).count()


def test_a_batch_that_runs_again_after_a_lost_partition_loses_no_visit(spark):
    # Made-up sightings of one store-day in two batches; the second runs twice, and in between
    # its partition is emptied as by a crash in the middle of a replacement.
    import datetime as dt

    from pyspark.sql import functions as F

    from footfall.sources.tables import VISITS
    from footfall.sources.warehouse import session_warehouse, write_visits
    from footfall.streaming.visits import VisitMaintainer, stored_visits

    wh = session_warehouse(spark, "replay_test")
    columns = "store_id string, mac string, first_seen string, last_seen string, power int, src_path string, received_at timestamp_ntz"
    at = dt.datetime(2024, 2, 14, 12)
    batch = lambda mac: spark.createDataFrame(
        [("a", mac, "2024-02-14 10:00:00", "2024-02-14 10:05:00", -50, "raw/a/2024-02-14/scan_1000_1.csv", at)], columns
    )
    run = VisitMaintainer(wh)
    run(batch("m1"), 0)
    run(batch("m2"), 1)
    write_visits(spark, wh, spark.createDataFrame([], VISITS), F.lit(True))
    assert stored_visits(spark, wh).count() == 0
    run(batch("m2"), 1)
    assert sorted(r.mac for r in stored_visits(spark, wh).collect()) == ["m1", "m2"]
