"""Filing results as CSV files that people and other tools pick up.

Every run files into a folder of its own, laid out by the keys of what it files, and
records which keys it answered for. So each run's rows can be read alone, the latest
answer for every key can be read together, and a rerun replaces an earlier answer without
touching its files, even by an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.sources.warehouse import new_run, read_written

CSV = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd"}


@dataclass(frozen=True)
class Cabinet:
    """A tree of filed CSV files: rows of ``schema``, in folders named by ``keys``."""

    path: str
    schema: T.StructType
    keys: tuple[str, ...]

    @property
    def record_path(self) -> str:
        """Which run answered for which keys."""
        return f"{self.path}_filed"

    def _record_schema(self) -> T.StructType:
        return T.StructType([self.schema[k] for k in self.keys]).add("run", T.LongType())


def file_rows(cabinet: Cabinet, rows: DataFrame, covered: DataFrame) -> int:
    """File ``rows`` as the answer for the keys of ``covered``, those without rows included.
    Returns the run."""
    run = new_run()
    data = [c for c in cabinet.schema.fieldNames() if c not in cabinet.keys]
    # Rows are few but spread over many small folders, so the write is bound by the number
    # of files. An explicit count keeps adaptive execution from leaving them to one task.
    writers = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    (
        rows.select(*data, *cabinet.keys)
        .repartition(writers, *cabinet.keys)
        .sortWithinPartitions(*cabinet.keys, *data)
        .write.options(**CSV)
        .partitionBy(*cabinet.keys)
        .csv(f"{cabinet.path}/run={run}")
    )
    record = covered.select(*cabinet.keys).distinct().withColumn("run", F.lit(run))
    record.coalesce(1).write.mode("append").parquet(cabinet.record_path)
    return run


def read_run(spark: SparkSession, cabinet: Cabinet, run: int) -> DataFrame:
    """Exactly the rows that one run filed."""
    found = read_written(spark, f"{cabinet.path}/run={run}", cabinet.schema, "csv", **CSV)
    return found.select(*cabinet.schema.fieldNames())


def filed_keys(spark: SparkSession, cabinet: Cabinet) -> DataFrame:
    """All keys ever answered for, with the latest ``run`` that did."""
    record = read_written(spark, cabinet.record_path, cabinet._record_schema())
    return record.groupBy(*cabinet.keys).agg(F.max("run").alias("run"))


def read_latest(spark: SparkSession, cabinet: Cabinet) -> DataFrame:
    """The latest answer for every key."""
    schema = T.StructType([*cabinet.schema.fields, T.StructField("run", T.LongType())])
    rows = read_written(spark, cabinet.path, schema, "csv", **CSV)
    latest = filed_keys(spark, cabinet)
    same = F.lit(True)
    for c in (*cabinet.keys, "run"):
        same = same & rows[c].eqNullSafe(latest[c])
    return rows.join(latest, same, "left_semi").select(*cabinet.schema.fieldNames())
