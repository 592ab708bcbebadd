"""Keeping the visit table right after the fact: resuming a stopped
consolidation and merging sightings that arrived late.

Both rewrite only the store-day partitions that need it. Anything computed
from the visit table is staged to the warehouse before the partitions it was
read from are replaced, so a lazy plan never re-reads a table it has already
changed and never reads and overwrites the same files in one job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.traffic import daily_counts
from footfall.operators.visits import VISIT_COLUMNS, consolidate, merge_visits
from footfall.sources.tables import PARTITION_LOG
from footfall.sources.warehouse import Warehouse, read_written, stored_days, write_visits

LOG_COLUMNS = PARTITION_LOG.fieldNames()


def _stage(df: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Write ``df`` to a staging folder of its own below the warehouse and
    return a reader of what was written. Each call gets a new folder, so a
    frame returned earlier keeps reading its own rows."""
    path = f"{wh.root}/_staged/{name}_{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def log_entries(store_days: DataFrame, run_id: int) -> DataFrame:
    """'written' then 'registered' entries of a run for ``store_days``
    (``store_id, dt``), built as a distributed frame. ``entry_id`` is a hash
    of the entry's store, day, state and run."""
    states = store_days.select(
        "store_id", "dt", F.explode(F.array(F.lit("written"), F.lit("registered"))).alias("state")
    )
    entries = states.withColumns(
        {"logged_at": F.localtimestamp(), "run_id": F.lit(int(run_id)).cast("bigint")}
    )
    entry_id = F.xxhash64("store_id", "dt", "state", "run_id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return entries.withColumn("entry_id", entry_id).select(*LOG_COLUMNS)


def resume_consolidation(
    spark: SparkSession, wh: Warehouse, parsed: DataFrame, log: DataFrame
) -> DataFrame:
    """Consolidate and save only the store-days the log does not show as
    registered, register them, and append their entries to the warehouse log.
    Returns the pending store-days with their visit counts.

    ``log`` is the partition log as it stands (a 'written' entry alone does
    not count as done). Registered partitions are never touched.
    """
    registered = log.where(F.col("state") == "registered").select("store_id", "dt").distinct()
    pending_visits = consolidate(parsed).join(registered, ["store_id", "dt"], "left_anti")
    staged = _stage(pending_visits.select(*VISIT_COLUMNS), wh, "pending")
    pending = _stage(daily_counts(staged), wh, "pending_days")
    write_visits(spark, wh, staged, None)
    last_run = log.agg(F.max("run_id")).first()[0]
    log_entries(pending.select("store_id", "dt"), (last_run or 0) + 1).write.mode("append").parquet(
        wh.partition_log_path
    )
    return pending.select("store_id", "dt", "visits")


def has_log(spark: SparkSession, wh: Warehouse) -> bool:
    """Whether the warehouse keeps a partition log already."""
    return not read_log(spark, wh).isEmpty()


def read_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The warehouse's partition log."""
    return read_written(spark, wh.partition_log_path, PARTITION_LOG)


def merge_late(spark: SparkSession, wh: Warehouse, late_parsed: DataFrame) -> DataFrame:
    """Upsert late parsed sightings into the stored visits.

    Only store-days that late sightings touch are read; their stored visits
    and the late sightings are consolidated together (earliest start, latest
    end, smallest power, so adding rows can only widen a visit). Visits that
    are new or changed are returned with ``change`` = 'insert' or 'update',
    and only the partitions holding such a visit are rewritten and published.
    """
    late = _stage(consolidate(late_parsed), wh, "late")
    merged = _stage(merge_visits(stored_days(spark, wh, late), late), wh, "merged")
    changes = merged.where(F.col("change").isNotNull())
    changed = changes.select("store_id", "dt").distinct()
    write_visits(spark, wh, merged.join(changed, ["store_id", "dt"], "left_semi"), None, merged=True)
    return changes
