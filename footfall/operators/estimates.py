"""Estimated distinct counts, percentiles and heavy hitters.

Distinct-device estimates are built from HyperLogLog sketches kept per store
and day. A day sketch is a few kilobytes whatever the traffic, and sketches
merge, so months and moving windows are unions of day sketches rather than
new scans of the visits. Percentiles use Spark's bounded-memory quantile
summaries per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import month_start, whole_minutes
from footfall.operators.metrics import only_stores

# HyperLogLog precision (2^14 registers): about 0.8% relative standard error.
SKETCH_LG_K = 14


def day_sketches(visits: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of the non-null addresses per store and day,
    with the number of visits that have an address: ``store_id, dt, sketch, devices_seen``."""
    return visits.groupBy("store_id", "dt").agg(
        F.hll_sketch_agg("mac", lg_k).alias("sketch"),
        F.count("mac").alias("devices_seen"),
    )


def daily_unique_estimate(sketches: DataFrame) -> DataFrame:
    """Estimated distinct devices per store-day from day sketches."""
    return sketches.select(
        "store_id", "dt", F.hll_sketch_estimate("sketch").cast("bigint").alias("devices")
    )


def monthly_unique_estimate(sketches: DataFrame) -> DataFrame:
    """Estimated distinct devices per store and month, merging day sketches."""
    merged = sketches.groupBy("store_id", month_start("dt").alias("month")).agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return merged.select(
        "store_id", "month", F.hll_sketch_estimate("sketch").cast("bigint").alias("devices")
    )


def rolling_unique_estimate(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct devices per store over the ``days`` days ending on each
    day with an addressed visit. Each day sketch is offered to the ``days``
    window ends it falls in and the sketches of each window are merged; whether
    the window's last day itself had an addressed visit travels along, so the
    day sketches are read once."""
    ends = sketches.select(
        "store_id",
        "sketch",
        "dt",
        "devices_seen",
        F.explode(F.sequence(F.col("dt"), F.date_add("dt", int(days) - 1))).alias("end"),
    )
    merged = ends.groupBy("store_id", "end").agg(
        F.hll_union_agg("sketch", True).alias("sketch"),
        F.bool_or((F.col("end") == F.col("dt")) & (F.col("devices_seen") > 0)).alias("active"),
    )
    return merged.where(F.col("active")).select(
        "store_id",
        F.col("end").alias("dt"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("devices"),
    )


def crossover_by_degree(visits: DataFrame, stores: list[str]) -> DataFrame:
    """Devices of each listed store seen at another listed store, counted from
    each device's number of stores instead of its set of stores, so a device in
    thousands of stores never builds a large set: ``store_id, num_devices``.

    Two aggregations keyed by device; the count per store is exact.
    """
    spark = visits.sparkSession
    pairs = (
        only_stores(visits, stores)
        .where(F.col("mac").isNotNull())
        .select("store_id", "mac")
        .distinct()
    )
    degree = pairs.groupBy("mac").agg(F.count(F.lit(1)).alias("k"))
    shared = pairs.join(degree.where(F.col("k") > 1), "mac", "left_semi")
    agg = shared.groupBy("store_id").agg(F.count(F.lit(1)).alias("num_devices"))
    names = sorted(set(stores))
    listed = spark.createDataFrame([(s,) for s in names], "store_id string")
    return listed.join(agg, "store_id", "left").fillna({"num_devices": 0}).select(
        "store_id", "num_devices"
    )


def dwell_percentiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of whole-minute visit length per
    store-day: ``store_id, dt, p50, p90``. ``accuracy`` bounds the rank error
    to ``n / accuracy`` while keeping memory per group bounded."""
    q = F.percentile_approx(whole_minutes("first_seen", "last_seen"), [0.5, 0.9], accuracy)
    out = visits.groupBy("store_id", "dt").agg(q.alias("q"))
    return out.select(
        "store_id", "dt", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def top_addresses(sightings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most sighting rows, with their row counts:
    ``mac, rows``. Counting is one aggregation with map-side combining (a hot
    address is summed inside every task first), followed by a distributed
    top-``k``; the counts are exact."""
    counts = sightings.where(F.col("mac").isNotNull()).groupBy("mac").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.orderBy(F.col("rows").desc(), F.col("mac").asc()).limit(int(k))
