"""Streaming live occupancy: devices present per store and clock minute.

The stream keeps, per store, day and device, the minutes its sightings cover
as a short list of disjoint minute ranges (sightings crossing midnight are
split per day). Each micro-batch merges its ranges into those of the days
it touches and rewrites only those day partitions; merging is idempotent,
so replays change nothing. Minute counts are then a sweep over the
ranges: +1 where a range starts, -1 after it ends, summed per minute, with a
running total per store-day. Only minutes with devices present are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import minute_start
from footfall.operators.ingest import parse_sightings
from footfall.operators.occupancy import edges, gap_sessions
from footfall.sources.warehouse import Warehouse, read_written
from footfall.streaming.visits import read_days, sighting_stream, staged_once

RANGES_SCHEMA = "store_id string, dt date, mac string, start timestamp_ntz, end timestamp_ntz"
ONE_MINUTE = "INTERVAL 1 MINUTE"


def minute_ranges(parsed: DataFrame) -> DataFrame:
    """Per sighting with an address and an end not before its start, the
    minutes it covers, one range per day: ``store_id, dt, mac, start, end``
    (minute starts, both included)."""
    s = parsed.where(F.col("mac").isNotNull() & (F.col("last_seen") >= F.col("first_seen")))
    s = s.select("store_id", "mac", minute_start("first_seen").alias("a"), minute_start("last_seen").alias("b"))
    days = s.withColumn("dt", F.explode(F.sequence(F.to_date("a"), F.to_date("b"))))
    day_start = F.to_timestamp_ntz(F.col("dt").cast("string"))
    day_last = day_start + F.expr("INTERVAL 23 HOURS 59 MINUTES")
    return days.select(
        "store_id",
        "dt",
        "mac",
        F.greatest("a", day_start).alias("start"),
        F.least("b", day_last).alias("end"),
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Union of each device's minute ranges per store-day, as disjoint ranges
    (ranges that overlap or touch merge)."""
    # One row per start minute at most, so that an address seen everywhere stays small.
    ranges = ranges.groupBy("store_id", "dt", "mac", "start").agg(F.max("end").alias("end"))
    labelled = gap_sessions(ranges, ["store_id", "dt", "mac"], F.expr(ONE_MINUTE))
    return labelled.groupBy("store_id", "dt", "mac", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("session")


def minute_counts(ranges: DataFrame) -> DataFrame:
    """Devices present per store and minute from disjoint per-device ranges:
    ``store_id, minute, devices`` for minutes with at least one device."""
    step = F.expr(ONE_MINUTE)
    ends = edges(ranges, ["store_id", "dt"], F.col("start"), F.col("end") + step, "m")
    per_minute = ends.groupBy("store_id", "dt", "m").agg(F.sum("delta").alias("delta"))
    order = Window.partitionBy("store_id", "dt").orderBy("m")
    level = per_minute.select(
        "store_id",
        "m",
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("devices"),
        F.lead("m").over(order).alias("next_m"),
    )
    runs = level.where((F.col("devices") > 0) & F.col("next_m").isNotNull())
    minutes = F.explode(F.sequence(F.col("m"), F.col("next_m") - step, step))
    return runs.select("store_id", minutes.alias("minute"), F.col("devices").cast("bigint"))


def _ranges_path(wh: Warehouse) -> str:
    return f"{wh.root}/presence_ranges"


class RangeMaintainer:
    """``foreachBatch`` handler merging each micro-batch's minute ranges into
    the stored ranges of the days it touches.

    The range table is partitioned by day only: uploads arrive from every
    store continuously, so a batch touches most stores of its days anyway, and
    one file per day replaces one tiny file per store and day. Merging the
    untouched stores' ranges of a touched day with nothing leaves them as they
    were.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = _ranges_path(self.wh)
        fresh = minute_ranges(parse_sightings(batch)).persist()
        try:
            days = sorted(r[0] for r in fresh.select("dt").distinct().collect())
            if not days:
                return
            merged = lambda: merge_ranges(
                read_days(spark, path, RANGES_SCHEMA, days).select(*fresh.columns).unionByName(fresh)
            )
            stage = f"{self.wh.stream_checkpoint}/presence/stages/batch={batch_id}"
            (
                staged_once(spark, merged, stage, RANGES_SCHEMA)
                .hint("rebalance", "dt")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dt")
                .parquet(path)
            )
        finally:
            fresh.unpersist()


def run_presence_stream(spark: SparkSession, wh: Warehouse, path: str, files_per_batch: int | None = None) -> None:
    """Process every sighting file available under ``path`` and stop; a later
    call resumes from the checkpoint."""
    query = (
        sighting_stream(spark, path, files_per_batch)
        .writeStream.foreachBatch(RangeMaintainer(wh))
        .option("checkpointLocation", f"{wh.stream_checkpoint}/presence")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_minute_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Devices present per store and minute from the stored ranges."""
    return minute_counts(read_written(spark, _ranges_path(wh), RANGES_SCHEMA))
