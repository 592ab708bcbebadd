"""Taking in scanner files as they arrive.

Stores upload CSV files at any time. Each run reads the files that no earlier run has
read, merges their sightings into the stored visits, and reports what they brought. Which
files were read is kept in the stream's checkpoint. A run that stopped half-way is
finished by the next one: what it merged was staged first, so no visit is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ingest import bad_rows, classify_sightings, good_rows
from footfall.operators.visits import consolidate, merge_visits, same_day
from footfall.sources.tables import VISITS, raw_scans
from footfall.sources.warehouse import Warehouse, read_written, stored_days, write_visits
from footfall.streaming.visits import staged_once

BROUGHT = "store_id string, rows bigint, bad_rows bigint, new_visits bigint, changed_visits bigint"


def take_in_scan_files(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame:
    """Bring the stored visits up to date with the new scanner files below ``path``.

    Returns for each store with new rows ``rows`` (side-car files aside), ``bad_rows`` (put
    into quarantine with the reason), ``new_visits`` and ``changed_visits``. Only
    store-days with such a visit are written. Without new files there are no rows.
    """
    progress = f"{wh.stream_checkpoint}/scan_files"
    finished: list[str] = []

    def take(batch: DataFrame, batch_id: int) -> None:
        rows = classify_sightings(batch).persist()
        try:
            own = f"{progress}/stages/batch={batch_id}"
            bad_rows(rows).write.mode("overwrite").parquet(f"{wh.quarantine_path}/scan_files/batch={batch_id}")
            fresh = consolidate(good_rows(rows))
            # The sightings name the same store-days as their visits, without grouping devices.
            touched = same_day(good_rows(rows)).select("store_id", "dt").distinct()
            merged = staged_once(
                spark, lambda: merge_visits(stored_days(spark, wh, touched), fresh), f"{own}/visits",
                VISITS.simpleString()[7:-1].replace(":", " ") + ", change string",
            )
            changes = merged.where(F.col("change").isNotNull())
            changed = changes.select("store_id", "dt").distinct()
            write_visits(spark, wh, merged.join(changed, ["store_id", "dt"], "left_semi"), None, merged=True)
            counts = rows.groupBy("store_id").agg(F.count("*").alias("rows"), F.count("reason").alias("bad_rows"))
            visits = changes.groupBy("store_id").agg(
                F.count_if(F.col("change") == "insert").alias("new_visits"),
                F.count_if(F.col("change") == "update").alias("changed_visits"),
            )
            brought = counts.join(visits, "store_id", "left").fillna(0, ["new_visits", "changed_visits"])
            brought.coalesce(1).write.mode("overwrite").parquet(f"{own}/brought")
            finished.append(f"{own}/brought")
        finally:
            rows.unpersist()

    (
        raw_scans(spark.readStream, path)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    found = spark.createDataFrame([], BROUGHT)
    for folder in finished:  # one, unless a stopped run was finished too
        found = found.unionByName(read_written(spark, folder, BROUGHT))
    return found.groupBy("store_id").agg(*(F.sum(c).alias(c) for c in found.columns[1:]))
