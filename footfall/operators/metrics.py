"""Traffic metrics over visits, for all stores in one plan.

Inputs are visit tables already limited to a period. Series metrics count
visits per time bucket; scalar metrics give one row per store of the store
list, stores without visits included (0, or null for a mean).

Counting rules: series and visit counts include the null-mac visit; distinct
device counts and crossover never count a null mac; repeat counts treat the
null mac as one device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import hour_start, monday_of, ten_minute_label, whole_minutes


def store_frame(spark: SparkSession, stores: list[str]) -> DataFrame:
    """One row per store of the list (repeats removed)."""
    names = sorted(set(stores))
    return spark.createDataFrame([(s,) for s in names], "store_id string")


def only_stores(visits: DataFrame, stores: list[str]) -> DataFrame:
    """Visits of the listed stores: a semi-join with the list, which the planner
    broadcasts when it is small enough."""
    return visits.join(store_frame(visits.sparkSession, stores), "store_id", "left_semi").select(*visits.columns)


def _fill(spark: SparkSession, stores: list[str], agg: DataFrame, col: str, default) -> DataFrame:
    out = store_frame(spark, stores).join(agg, "store_id", "left")
    if default is not None:
        out = out.fillna({col: default})
    return out.select("store_id", col)


def hourly_arrivals(visits: DataFrame) -> DataFrame:
    """Visits per store and arrival hour: ``store_id, time, visits``, ascending."""
    out = visits.groupBy("store_id", hour_start("first_seen").alias("time")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    return out.orderBy("store_id", "time")


def daily_arrivals(visits: DataFrame) -> DataFrame:
    """Visits (device-days) per store and day: ``store_id, day, visits``, ascending."""
    out = visits.groupBy("store_id", F.col("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    return out.orderBy("store_id", "day")


def weekly_arrivals(visits: DataFrame) -> DataFrame:
    """Visits per store and Monday-based week: ``store_id, week, visits``, ascending."""
    out = visits.groupBy("store_id", monday_of("dt").alias("week")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    return out.orderBy("store_id", "week")


def time_of_day(visits: DataFrame) -> DataFrame:
    """Visits per ten-minute slot of the day, dates pooled: ``store_id, interval, count``."""
    out = visits.groupBy("store_id", ten_minute_label("first_seen").alias("interval")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return out.orderBy("store_id", "interval")


def device_summary(visits: DataFrame) -> DataFrame:
    """Per store and device (null mac as one device): visit count and total minutes.

    Distinct, repeat and mean-length metrics all derive from this one
    aggregate, so a report computes them with a single shuffle.
    """
    return visits.groupBy("store_id", "mac").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(whole_minutes("first_seen", "last_seen")).alias("minutes"),
    )


def _store_scalars() -> list[Column]:
    return [
        F.count("mac").alias("unique_devices"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
        (F.sum("minutes") / F.sum("n")).alias("duration"),
        F.sum("n").alias("visits"),
    ]


def store_scalars(summary: DataFrame) -> DataFrame:
    """Per store: distinct devices, repeat devices and mean visit length from
    a :func:`device_summary`."""
    return summary.groupBy("store_id").agg(*_store_scalars())


def store_figures(visits: DataFrame, stores: list[str]) -> DataFrame:
    """One wide row per store of the list from a single :func:`device_summary` of ``visits``:
    those of :func:`store_scalars` and ``shared_devices``, the devices also seen at another
    store of the list. A store without visits has zeros and no duration."""
    summary = device_summary(only_stores(visits, stores))
    # At most one row per store and device; a null mac is never counted.
    elsewhere = F.count("mac").over(Window.partitionBy("mac")) > 1
    per_store = summary.withColumn("elsewhere", elsewhere).groupBy("store_id").agg(
        *_store_scalars(), F.count_if("elsewhere").alias("shared_devices")
    )
    filled = store_frame(visits.sparkSession, stores).join(per_store, "store_id", "left")
    return filled.fillna(0, ["unique_devices", "repeat_customers", "visits", "shared_devices"])


def unique_devices(visits: DataFrame, stores: list[str]) -> DataFrame:
    """Exact distinct non-null devices per listed store: ``store_id, visits``."""
    spark = visits.sparkSession
    agg = (
        only_stores(visits, stores)
        .where(F.col("mac").isNotNull())
        .groupBy("store_id")
        .agg(F.count_distinct("mac").alias("visits"))
    )
    return _fill(spark, stores, agg, "visits", 0)


def repeat_devices(visits: DataFrame, stores: list[str]) -> DataFrame:
    """Devices (null mac as one) with more than one visit: ``store_id, repeat_customers``."""
    spark = visits.sparkSession
    per_device = only_stores(visits, stores).groupBy("store_id", "mac").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_device.groupBy("store_id").agg(F.count_if(F.col("n") > 1).alias("repeat_customers"))
    return _fill(spark, stores, agg, "repeat_customers", 0)


def average_minutes(visits: DataFrame, stores: list[str]) -> DataFrame:
    """Mean whole-minute visit length per listed store: ``store_id, duration``."""
    spark = visits.sparkSession
    agg = (
        only_stores(visits, stores)
        .groupBy("store_id")
        .agg(F.avg(whole_minutes("first_seen", "last_seen")).alias("duration"))
    )
    return _fill(spark, stores, agg, "duration", None)


def device_stores(visits: DataFrame) -> DataFrame:
    """The stores that each device was seen in: ``mac, stores``; a null mac is left out.

    One shuffle on ``mac``: each device's set of stores (at most as many as there are, so
    even the placeholder address stays small) is collected with partial aggregation.
    """
    return visits.where(F.col("mac").isNotNull()).groupBy("mac").agg(F.collect_set("store_id").alias("stores"))


def crossover_of(devices: DataFrame, stores: list[str]) -> DataFrame:
    """Devices of each listed store also seen at another listed store: ``store_id,
    num_devices``, from the stores of each device (:func:`device_stores`)."""
    listed = F.array(*map(F.lit, sorted(set(stores)))) if stores else F.array().cast("array<string>")
    at = devices.select(F.array_intersect("stores", listed).alias("at")).where(F.size("at") > 1)
    agg = at.select(F.explode("at").alias("store_id")).groupBy("store_id").agg(F.count("*").alias("num_devices"))
    return _fill(devices.sparkSession, stores, agg, "num_devices", 0)


def crossover(visits: DataFrame, stores: list[str]) -> DataFrame:
    """Distinct devices of each listed store also seen at another listed store:
    ``store_id, num_devices``. A lone store gives 0."""
    return crossover_of(device_stores(only_stores(visits, stores)), stores)


def preview_devices(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest non-null addresses over all visit rows, in byte order
    (a distributed top-n, one row per visit)."""
    return visits.where(F.col("mac").isNotNull()).select("mac").orderBy("mac").limit(int(n))
