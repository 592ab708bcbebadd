"""Where jobs keep their outputs, and how they publish visits.

A :class:`Warehouse` is a folder on shared storage plus a catalog name prefix.
It holds the visit table (Parquet, partitioned by ``store_id`` and ``dt`` and
registered in the session catalog), parsed and quarantined sightings, the
filed reports, campaign exports and the partition log.

Visits are never overwritten. Each write makes a folder of its own, and its store-days
are then published: the catalog is told where they lie now, and that those which lost
their rows are gone. Readers see a store-day as it was or as it is, also when a write
stops half-way. Which run published what is recorded beside the table, so that a new
session finds the table again and jobs can tell what changed since they last looked.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time
import uuid
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.sources.tables import VISITS

# Partitions named in one statement when they are registered.
_ADD_BATCH = 500
# What each run published: ``folder`` holds the store-day's visits, null once it has none;
# ``grew`` tells that no visit it had before is missing.
PUBLISHED = "store_id string, dt date, run bigint, folder string, grew boolean"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Warehouse:
    """Output location of the jobs: ``root`` on shared storage and a table prefix."""

    root: str
    name: str = "footfall"

    @property
    def visits_path(self) -> str:
        return f"{self.root}/visits"

    @property
    def visits_table(self) -> str:
        """The table's catalog name, another for every folder."""
        own = hashlib.blake2b(self.root.rstrip("/").encode(), digest_size=6).hexdigest()
        return f"`{self.name}_visits_{own}`"

    @property
    def published_path(self) -> str:
        return f"{self.root}/visits_published"

    @property
    def parsed_path(self) -> str:
        return f"{self.root}/sightings_parsed"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/sightings_quarantine"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    @property
    def request_reports_path(self) -> str:
        return f"{self.root}/request_reports"

    @property
    def exports_path(self) -> str:
        return f"{self.root}/campaign_exports"

    @property
    def rejected_path(self) -> str:
        return f"{self.root}/campaign_rejected"

    @property
    def partition_log_path(self) -> str:
        return f"{self.root}/partition_log"

    @property
    def stream_checkpoint(self) -> str:
        return f"{self.root}/_stream_checkpoints"


def session_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse for one run of ``job`` below the session's shared folder.

    The base is ``spark.footfall.warehouse`` when set, else the session's SQL
    warehouse folder; both are cluster-wide locations.
    """
    base = spark.conf.get("spark.footfall.warehouse", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    run = f"{job}_{uuid.uuid4().hex[:12]}"
    return Warehouse(root=f"{base.rstrip('/')}/footfall_runs/{run}", name=f"ff_{run}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); set one below
    the warehouse only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        base = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{base.rstrip('/')}/footfall_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def sql_literal(value) -> str:
    """A SQL literal for a partition value (strings quoted and escaped)."""
    if value is None:
        return "NULL"
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def read_written(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """The rows below ``path``, or none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_run() -> int:
    """A number for a run that writes, larger than those of earlier runs."""
    return time.time_ns()


def published_days(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The latest publication of every store-day: ``store_id, dt, run, folder``; ``folder`` is
    null where the store-day has lost its visits."""
    last = F.max(F.struct("run", "folder")).alias("last")
    return read_written(spark, wh.published_path, PUBLISHED).groupBy("store_id", "dt").agg(last).select("store_id", "dt", "last.*")


def publications(spark: SparkSession, wh: Warehouse, since: int = 0) -> DataFrame:
    """What runs later than ``since`` published, in the columns of :data:`PUBLISHED`."""
    return read_written(spark, wh.published_path, PUBLISHED).where(F.col("run") > since)


def changed_days(spark: SparkSession, wh: Warehouse, since: int) -> DataFrame:
    """Store-days published after run ``since``: ``store_id, dt``."""
    return publications(spark, wh, since).select("store_id", "dt").distinct()


def _partition(store_id: str | None, dt: _dt.date | None) -> str:
    return f"PARTITION (store_id = {sql_literal(store_id)}, dt = {sql_literal(dt)})"


def register_partitions(spark: SparkSession, table: str, partitions: DataFrame) -> None:
    """Make the given store-days (``store_id, dt, folder``), and no others, visible in
    ``table``; repeating is harmless. They are named in batches, however many there are."""
    rows = partitions.select("store_id", "dt", "folder").toLocalIterator()
    for chunk in batched(rows, _ADD_BATCH):
        specs = " ".join(f"{_partition(s, d)} LOCATION {sql_literal(folder)}" for s, d, folder in chunk)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def ensure_visits_table(spark: SparkSession, wh: Warehouse) -> str:
    """Create the catalog table of the visits if the catalog does not know it yet, with all
    store-days published so far."""
    if not spark.catalog.tableExists(wh.visits_table.strip("`")):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.visits_table} "
            "(mac STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, power INT, "
            "store_id STRING, dt DATE) USING parquet PARTITIONED BY (store_id, dt) "
            f"LOCATION {sql_literal(wh.visits_path)}"
        )
        register_partitions(spark, wh.visits_table, published_days(spark, wh).where("folder is not null"))
    return wh.visits_table


def read_visits(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored visits, as published."""
    return spark.table(ensure_visits_table(spark, wh)).select(*VISITS.fieldNames())


def _written_days(spark: SparkSession, folder: str) -> dict[tuple[str | None, _dt.date | None], str]:
    """The store-days below ``folder`` and where each lies, known from the names of its files."""
    found = {}
    for file in spark.read.schema(VISITS).parquet(folder).inputFiles():
        place = unquote(file).rsplit("/", 1)[0]
        store, day = (unquote(part.split("=", 1)[1]) for part in place.split("/")[-2:])
        key = (None if store == _NO_VALUE else store, None if day == _NO_VALUE else _dt.date.fromisoformat(day))
        found[key] = place
    return found


def stored_days(spark: SparkSession, wh: Warehouse, touched: DataFrame) -> DataFrame:
    """The stored visits of the store-days of ``touched`` (``store_id, dt``, few distinct
    days). Only the partitions of these days are read."""
    days = [r[0] for r in touched.select("dt").distinct().collect()]
    stored = read_visits(spark, wh).where(F.col("dt").isin(days))
    return stored.join(touched.select("store_id", "dt").distinct(), ["store_id", "dt"], "left_semi")


def write_visits(
    spark: SparkSession, wh: Warehouse, visits: DataFrame, days: Column | None, *, merged: bool = False
) -> DataFrame:
    """Save ``visits`` and publish their store-days, in place of the days that ``days`` (a
    predicate on ``dt``) selects: store-days of these without visits become empty. With
    ``days`` None, only the store-days that ``visits`` holds are replaced. ``merged`` states
    that ``visits`` has every visit that was stored for its store-days before. Returns what
    was published: ``store_id, dt, folder``."""
    table, run = ensure_visits_table(spark, wh), new_run()
    folder = f"{wh.visits_path}/run={run}"
    # Rebalance on the partition keys: few files per store-day, while adaptive
    # execution splits a hot store-day over several tasks instead of one.
    (
        visits.select(*VISITS.fieldNames())
        .hint("rebalance", "store_id", "dt")
        .sortWithinPartitions("store_id", "dt", "mac")
        .write.partitionBy("store_id", "dt")
        .parquet(folder)
    )
    written = _written_days(spark, folder)
    replaced = F.lit(False) if days is None else days
    known = {
        (r.store_id, r.dt): r.replaced
        for r in published_days(spark, wh)
        .where("folder is not null")
        .select("store_id", "dt", F.coalesce(replaced, F.lit(False)).alias("replaced"))
        .toLocalIterator()
    }
    emptied = [key for key, replaced in known.items() if replaced and key not in written]
    record = [(*key, run, place, merged or key not in known) for key, place in written.items()]
    record += [(*key, run, None, False) for key in emptied]
    if record:
        spark.createDataFrame(record, PUBLISHED).coalesce(1).write.mode("append").parquet(wh.published_path)
    published = spark.createDataFrame([(*key, place) for key, place in written.items()], "store_id string, dt date, folder string")
    register_partitions(spark, table, published)
    for key in written.keys() & known.keys():
        spark.sql(f"ALTER TABLE {table} {_partition(*key)} SET LOCATION {sql_literal(written[key])}")
    for chunk in batched(emptied, _ADD_BATCH):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(_partition(*key) for key in chunk)}")
    return published
