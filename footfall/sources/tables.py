"""Declared schemas and readers for the input tables.

Every read names its schema, so no job ever infers types from the data.
Inputs are Parquet tables ``<root>/<name>.parquet`` or raw scanner CSV files
laid out as ``raw/<store>/<date>/scan_<hhmm>_<batch>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

SIGHTINGS = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("first_seen", T.StringType()),
        T.StructField("last_seen", T.StringType()),
        T.StructField("power", T.IntegerType()),
        T.StructField("src_path", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("chain", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("listed", T.BooleanType()),
        T.StructField("scanner_count", T.IntegerType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("campaign_start", T.StringType()),
        T.StructField("campaign_end", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("fired_at", T.TimestampNTZType()),
        T.StructField("stores", T.ArrayType(T.StringType())),
    ]
)

PARTITION_LOG = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("run_id", T.LongType()),
    ]
)

VISITS = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("mac", T.StringType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("power", T.IntegerType()),
    ]
)

# Columns of a raw scanner CSV file, in file order.
RAW_SCAN = T.StructType(
    [
        T.StructField("mac", T.StringType()),
        T.StructField("first_seen", T.StringType()),
        T.StructField("last_seen", T.StringType()),
        T.StructField("power", T.IntegerType()),
    ]
)

SCHEMAS = {
    "sightings": SIGHTINGS,
    "stores": STORES,
    "campaigns": CAMPAIGNS,
    "report_requests": REPORT_REQUESTS,
    "partition_log": PARTITION_LOG,
}

# Suffix of side-car files that sit beside scanner files but hold no sightings.
SIDECAR_SUFFIX = "metadata"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


def is_sidecar(path: Column | str) -> Column:
    """True for rows that came from a side-car file (path ending in 'metadata')."""
    col = F.col(path) if isinstance(path, str) else path
    return col.endswith(F.lit(SIDECAR_SUFFIX))


def read_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Raw sightings table, side-car rows included (they are marked by ``src_path``)."""
    return read_table(spark, root, "sightings")


def _decoded(name: Column) -> Column:
    """A path with its %XX escapes read; a plus sign stands for itself there."""
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


def raw_scans(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Raw scanner CSV files below ``path``, as a table or, with ``spark.readStream``, as a
    stream of those that arrive (``raw/<store>/<date>/*.csv``; a store's folder may also be
    named ``store_id=<store>``, escaped as Spark does).

    All text comes back as it was written: padding, quotes and line breaks stay, and a
    missing value differs from an empty one. The store comes from the folder name,
    ``src_path`` is the file, and ``received_at`` is the file's modification time. Side-car
    files are skipped on the scan itself, so their bytes are never parsed.
    """
    df = (
        reader.schema(RAW_SCAN)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # A text that no file has; otherwise "" would be read as missing.
        .option("nullValue", "\0")
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    df = df.select("*", "_metadata").where(~is_sidecar(F.col("_metadata.file_path")))
    file_path = _decoded(F.col("_metadata.file_path"))
    folder = F.regexp_extract(file_path, r"/raw/([^/]+)/[^/]+/[^/]+$", 1)
    named = F.regexp_extract(folder, r"^store_id=(.*)$", 1)
    return df.select(
        F.when(named == "", folder).otherwise(_decoded(named)).alias("store_id"),
        "mac",
        "first_seen",
        "last_seen",
        "power",
        F.regexp_extract(file_path, r"(raw/[^/]+/[^/]+/[^/]+)$", 1).alias("src_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
    )


def read_raw_scans(spark: SparkSession, path: str) -> DataFrame:
    """All raw scanner CSV files below ``path`` (see :func:`raw_scans`)."""
    return raw_scans(spark.read, path)


def listed_stores(stores: DataFrame) -> list[str]:
    """Store ids configured for reporting (``listed`` true), sorted.

    The store list is configuration that the reports are parameterised with,
    so it is brought to the driver.
    """
    rows = stores.where(F.col("listed")).select("store_id").distinct().collect()
    return sorted(r[0] for r in rows)
