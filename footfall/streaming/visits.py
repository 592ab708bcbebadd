"""Streaming consolidation: keep the visit table current as sighting files arrive.

Each micro-batch is merged into the stored visits of the store-days it
touches: stored and new visits are combined key by key (earliest start,
latest end, smallest power), so a sighting arriving days late still widens
its visit, and replaying a batch after a failure changes nothing. Only the
touched store-day partitions are rewritten, together with their hourly
arrival counts. Bad rows are quarantined per batch.

Progress lives in the query's checkpoint folder on shared storage; combined
with the idempotent merge, a restart resumes with no visit lost or doubled.
No watermark is used: no sighting is ever too late.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import hour_start
from footfall.operators.ingest import bad_rows, classify_sightings, good_rows
from footfall.operators.visits import VISIT_COLUMNS, consolidate, merge_visits
from footfall.sources.tables import SIGHTINGS, VISITS
from footfall.sources.warehouse import Warehouse, read_visits, read_written, stored_days, write_visits

HOURLY_SCHEMA = "store_id string, dt date, hour timestamp_ntz, visits bigint"


def sighting_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sightings as a stream of Parquet files landing under ``path`` (a
    folder or a glob), read with the declared schema.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` at most. Each
    batch rewrites what is stored for the days it touches, so small batches make catching up
    on many files cost their number times the size of the stored table."""
    reader = spark.readStream.schema(SIGHTINGS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)


def read_days(spark: SparkSession, path: str, schema, days: list[_dt.date]) -> DataFrame:
    """Rows of the ``dt=`` partitions of ``days`` in a day-partitioned Parquet
    folder. Only those day folders are listed (a brace pattern); empty when
    none exists yet."""
    if not days:
        return spark.createDataFrame([], schema)
    names = ",".join(d.isoformat() for d in sorted(set(days)))
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/dt={{{names}}}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def staged_once(spark: SparkSession, rows: Callable[[], DataFrame], path: str, schema) -> DataFrame:
    """What ``rows`` gives, written to ``path`` and read back. A batch that runs again after
    a crash reads the finished copy: the partitions that it was merged from may be half
    replaced by then."""
    try:
        spark.read.parquet(f"{path}_finished")
    except AnalysisException:
        rows().write.mode("overwrite").parquet(path)
        spark.range(1).write.mode("overwrite").parquet(f"{path}_finished")
    return spark.read.schema(schema).parquet(path)


class VisitMaintainer:
    """``foreachBatch`` handler that merges each micro-batch into the visit
    table and the hourly arrival table of a :class:`Warehouse`."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        # Beside the stream's progress, so that both are lost or kept together: batch
        # numbers start again with a new checkpoint.
        self.stages = f"{wh.stream_checkpoint}/visits/stages"

    @property
    def hourly_path(self) -> str:
        return f"{self.wh.root}/hourly_arrivals"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        wh = self.wh
        rows = classify_sightings(batch).persist()
        try:
            bad_rows(rows).write.mode("overwrite").parquet(f"{wh.quarantine_path}/batch={batch_id}")
            fresh = consolidate(good_rows(rows)).persist()
            if not fresh.isEmpty():
                self._merge(spark, fresh, batch_id)
            fresh.unpersist()
        finally:
            rows.unpersist()

    def _merge(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> None:
        wh = self.wh
        # Staged first: a batch that runs again must not merge with what it wrote itself.
        merged = lambda: merge_visits(stored_days(spark, wh, fresh), fresh).select(*VISIT_COLUMNS)
        staged = staged_once(spark, merged, f"{self.stages}/batch={batch_id}", VISITS)
        write_visits(spark, wh, staged, None, merged=True)
        fresh_hourly = staged.groupBy("store_id", "dt", hour_start("first_seen").alias("hour")).agg(
            F.count(F.lit(1)).alias("visits")
        )
        # The hourly table holds at most 24 rows per store-day, so it is
        # partitioned by day only: the touched days are rewritten with their
        # untouched stores' rows carried over.
        days = [r[0] for r in staged.select("dt").distinct().collect()]

        def hours() -> DataFrame:
            kept = read_days(spark, self.hourly_path, HOURLY_SCHEMA, days)
            kept = kept.join(staged.select("store_id", "dt").distinct(), ["store_id", "dt"], "left_anti")
            return kept.select("store_id", "dt", "hour", "visits").unionByName(fresh_hourly)

        hour_stage = f"{self.stages}/hours/batch={batch_id}"
        (
            staged_once(spark, hours, hour_stage, HOURLY_SCHEMA)
            .hint("rebalance", "dt")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt")
            .parquet(self.hourly_path)
        )


def run_visit_stream(spark: SparkSession, wh: Warehouse, path: str, files_per_batch: int | None = None):
    """Process every sighting file available under ``path`` and stop
    (``availableNow``); a later call resumes from the checkpoint."""
    handler = VisitMaintainer(wh)
    query = (
        sighting_stream(spark, path, files_per_batch)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{wh.stream_checkpoint}/visits")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler


def stored_visits(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All visits the stream has written."""
    return read_visits(spark, wh)


def stored_hourly(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Hourly arrivals per store the stream has written: ``store_id, hour, visits``."""
    path = VisitMaintainer(wh).hourly_path
    return read_written(spark, path, HOURLY_SCHEMA).select("store_id", "hour", "visits")
