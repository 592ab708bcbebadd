"""Streaming data-quality counts per store and arrival date.

A stateful streaming aggregation keyed by store and the date a row was
received: its state holds one small row per store and date, and each trigger
writes the complete (small) result table, replacing the previous one, so a
replayed trigger leaves the same table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import parse_wallclock
from footfall.sources.tables import is_sidecar
from footfall.sources.warehouse import Warehouse
from footfall.streaming.visits import sighting_stream

COUNTS_SCHEMA = (
    "store_id string, received_date date, rows bigint, sidecar bigint, bad_time bigint, null_mac bigint"
)


def quality_counts(sightings: DataFrame) -> DataFrame:
    """Rows, side-car rows, unparseable rows and rows without a device per store
    and arrival date (batch or stream)."""
    sidecar = is_sidecar("src_path")
    bad = parse_wallclock("first_seen").isNull() | parse_wallclock("last_seen").isNull()
    no_mac = F.col("mac").isNull() | (F.col("mac") == "")
    return sightings.groupBy("store_id", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(sidecar).alias("sidecar"),
        F.count_if(~sidecar & bad).alias("bad_time"),
        F.count_if(~sidecar & no_mac).alias("null_mac"),
    )


def _quality_path(wh: Warehouse) -> str:
    return f"{wh.root}/stream_quality_counts"


def run_quality_stream(spark: SparkSession, wh: Warehouse, path: str, files_per_batch: int | None = None) -> None:
    """Count every sighting file available under ``path`` and stop; a later
    call resumes from the checkpointed state."""
    target = _quality_path(wh)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        quality_counts(sighting_stream(spark, path, files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{wh.stream_checkpoint}/quality")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_quality_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The latest result of the quality stream."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(_quality_path(wh))
