"""Traffic profiles over the visit table: peaks, rankings, trends and backfills.

Every function takes a visit table (one row per store, day and device) and
returns a small summary keyed by store and a time bucket. They are built from
grouped aggregations with map-side partial aggregation; windows only run over
per-store-day or per-store-weekday counts, never over raw visits, so no task
sees more than one store's calendar.

Because ``(store_id, dt, mac)`` is the key of the visit table, the number of
distinct non-null devices in any group inside one store-day equals the count
of non-null ``mac`` values; the functions use that instead of a distinct
aggregation (which would cost a second shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import hour_start, iso_weekday, month_start, sunday_of, whole_minutes
from footfall.operators.metrics import only_stores


def daily_counts(visits: DataFrame) -> DataFrame:
    """Visits per store and day (null mac included): ``store_id, dt, visits``."""
    return visits.groupBy("store_id", "dt").agg(F.count(F.lit(1)).alias("visits"))


def busiest_hour(visits: DataFrame) -> DataFrame:
    """For each store-day, the arrival hour with the most visits (earliest on a tie).

    Hourly counts are reduced with a ``min`` over ``(-visits, hour)``, so the
    choice is a plain aggregation rather than a ranked window.
    """
    hourly = visits.groupBy("store_id", "dt", hour_start("first_seen").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    best = hourly.groupBy("store_id", "dt").agg(
        F.min(F.struct((-F.col("visits")).alias("neg"), F.col("hour"))).alias("best")
    )
    return best.select(
        "store_id",
        "dt",
        F.col("best.hour").alias("hour"),
        (-F.col("best.neg")).cast("bigint").alias("visits"),
    )


def top_stores_per_day(visits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stores with the most visits on each day: ``dt, rank, store_id, visits``.

    Ties go to the smaller store id. The window runs over one row per store
    and day, and Spark applies the rank limit before the sort of each day.
    """
    w = Window.partitionBy("dt").orderBy(F.col("visits").desc(), F.col("store_id").asc())
    ranked = daily_counts(visits).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= int(k)).select(
        "dt", F.col("rank").cast("int"), "store_id", "visits"
    )


def week_over_week(visits: DataFrame) -> DataFrame:
    """Each store-day's visits against the same weekday a week earlier.

    ``prior_visits`` is 0 when the earlier day had none; ``change_pct`` is
    null then. The earlier day is read with a range window exactly seven days
    back over the store's daily counts, so the counts are computed once.
    """
    daily = daily_counts(visits).withColumn("day_no", F.datediff("dt", F.lit("1970-01-01")))
    week_ago = Window.partitionBy("store_id").orderBy("day_no").rangeBetween(-7, -7)
    out = daily.withColumn("prior_visits", F.coalesce(F.sum("visits").over(week_ago), F.lit(0)))
    change = F.col("visits") - F.col("prior_visits")
    return out.select(
        "store_id",
        "dt",
        "visits",
        F.col("prior_visits").cast("bigint"),
        change.cast("bigint").alias("change"),
        F.when(F.col("prior_visits") != 0, change / F.col("prior_visits")).alias("change_pct"),
    )


def hourly_profile(visits: DataFrame) -> DataFrame:
    """Mean arrivals per store, ISO weekday (1 = Monday) and hour of day, over
    the days of that weekday on which the store had any visit.

    One aggregation per store, day and hour; the active days of a weekday are
    counted over those rows with a window per store and weekday (at most one
    date per week of history), so the visits are read once.
    """
    per_day_hour = visits.groupBy(
        "store_id", "dt", iso_weekday("dt").alias("weekday"), F.hour("first_seen").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    days = F.size(F.collect_set("dt").over(Window.partitionBy("store_id", "weekday")))
    tagged = per_day_hour.withColumn("active_days", days)
    out = tagged.groupBy("store_id", "weekday", "hour").agg(
        F.sum("n").alias("visits"), F.first("active_days").alias("active_days")
    )
    return out.select(
        "store_id",
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        F.col("visits").cast("bigint"),
        F.col("active_days").cast("bigint"),
        (F.col("visits") / F.col("active_days")).alias("avg_visits"),
    )


def dwell_band(minutes) -> F.Column:
    """Band of a whole-minute visit length: 'negative', '0-4', '5-14', '15-29',
    '30-59', '60-119' or '120+' (bounds inclusive)."""
    m = minutes
    return (
        F.when(m < 0, F.lit("negative"))
        .when(m <= 4, F.lit("0-4"))
        .when(m <= 14, F.lit("5-14"))
        .when(m <= 29, F.lit("15-29"))
        .when(m <= 59, F.lit("30-59"))
        .when(m <= 119, F.lit("60-119"))
        .otherwise(F.lit("120+"))
    )


def dwell_histogram(visits: DataFrame) -> DataFrame:
    """Visits per store and visit-length band: ``store_id, band, visits``."""
    band = dwell_band(whole_minutes("first_seen", "last_seen"))
    return visits.groupBy("store_id", band.alias("band")).agg(F.count(F.lit(1)).alias("visits"))


def daily_metrics(visits: DataFrame) -> DataFrame:
    """Per store-day: visits, distinct non-null devices and mean whole-minute
    length, for every day at once (one aggregation, one shuffle)."""
    return visits.groupBy("store_id", "dt").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("mac").alias("unique_devices"),
        F.avg(whole_minutes("first_seen", "last_seen")).alias("duration"),
    )


def _device_periods(visits: DataFrame, period_cols: list) -> DataFrame:
    """Per store, period and device (null mac as one): visits and total minutes."""
    return visits.groupBy("store_id", *period_cols, "mac").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(whole_minutes("first_seen", "last_seen")).alias("minutes"),
    )


def _period_scalars(per_device: DataFrame, keys: list[str]) -> DataFrame:
    return per_device.groupBy("store_id", *keys).agg(
        F.sum("n").alias("visits"),
        F.count("mac").alias("unique_devices"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
        (F.sum("minutes") / F.sum("n")).alias("duration"),
    )


def monthly_metrics(visits: DataFrame) -> DataFrame:
    """Per store, year and month: visits, distinct devices, repeat devices
    (null mac as one group) and mean whole-minute length."""
    per_device = _device_periods(
        visits, [F.year("dt").alias("year"), F.month("dt").alias("month")]
    )
    out = _period_scalars(per_device, ["year", "month"])
    return out.select(
        "store_id",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("visits").cast("bigint"),
        "unique_devices",
        "repeat_customers",
        "duration",
    )


def weekly_metrics(visits: DataFrame, stores: list[str]) -> DataFrame:
    """Per listed store and Sunday-to-Saturday week: distinct devices, repeat
    devices, mean length and crossover with the other listed stores that week.

    One per-device aggregate serves the first three; crossover groups the
    week's devices by address, as :func:`footfall.operators.metrics.crossover` does.
    """
    v = only_stores(visits, stores).withColumn("week_start", sunday_of("dt"))
    scalars = _period_scalars(_device_periods(v, ["week_start"]), ["week_start"])
    shared = (
        v.where(F.col("mac").isNotNull())
        .groupBy("week_start", "mac")
        .agg(F.collect_set("store_id").alias("at"))
        .where(F.size("at") > 1)
        .select("week_start", F.explode("at").alias("store_id"))
        .groupBy("store_id", "week_start")
        .agg(F.count(F.lit(1)).alias("crossover"))
    )
    out = scalars.join(shared, ["store_id", "week_start"], "left").fillna({"crossover": 0})
    return out.select(
        "store_id",
        "week_start",
        "unique_devices",
        "repeat_customers",
        "duration",
        F.col("crossover").cast("bigint"),
    )


def anomaly_flags(visits: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of daily visits against the same store and weekday.

    ``median`` is the exact median of the store's daily counts on that weekday,
    the spread ``d`` the median absolute deviation; ``score = (x - median) / d``
    (null when ``d`` is 0) and ``flagged`` when ``|score| > threshold`` or
    ``d`` is 0 and ``x`` differs from the median. Both medians are windows per
    store and weekday over one row per store-day.
    """
    w = Window.partitionBy("store_id", "weekday")
    daily = daily_counts(visits).withColumn("weekday", iso_weekday("dt"))
    with_med = daily.withColumn("median", F.median(F.col("visits").cast("double")).over(w))
    out = with_med.withColumn("mad", F.median(F.abs(F.col("visits") - F.col("median"))).over(w))
    score = F.when(F.col("mad") != 0, (F.col("visits") - F.col("median")) / F.col("mad"))
    flagged = (score.isNotNull() & (F.abs(score) > F.lit(threshold))) | (
        (F.col("mad") == 0) & (F.col("visits") != F.col("median"))
    )
    return out.select(
        "store_id",
        "dt",
        "visits",
        "median",
        score.alias("score"),
        flagged.alias("flagged"),
    )


def region_chain_rollup(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly visits and exact distinct devices at store, chain, region and
    estate level in one result (a ``ROLLUP`` without its grand total).

    Visits are first reduced to one row per store, month and device, so the
    rollup's expansion and distinct counting run over that smaller table.
    Visits of store ids missing from ``stores`` are left out (inner join on
    the store key).
    """
    dims = stores.select("store_id", "region", "chain")
    per_device = (
        visits.groupBy("store_id", month_start("dt").alias("month"), "mac")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(dims, "store_id")
    )
    rolled = per_device.rollup("month", "region", "chain", "store_id").agg(
        F.sum("n").alias("visits"),
        F.count_distinct("mac").alias("devices"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("store"))
        .when(F.col("gid") == 1, F.lit("chain"))
        .when(F.col("gid") == 3, F.lit("region"))
        .when(F.col("gid") == 7, F.lit("all"))
    )
    out = rolled.withColumn("level", level).where(F.col("level").isNotNull())
    return out.select(
        "level",
        "month",
        "region",
        "chain",
        "store_id",
        F.col("visits").cast("bigint"),
        "devices",
    )



def dwell_by_arrival_hour(visits: DataFrame) -> DataFrame:
    """Mean whole-minute visit length per store and hour of arrival (0-23),
    over all history: ``store_id, hour, visits, duration``. Shows at which
    times of day the long visits start."""
    out = visits.groupBy("store_id", F.hour("first_seen").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(whole_minutes("first_seen", "last_seen")).alias("duration"),
    )
    return out.select("store_id", F.col("hour").cast("int"), "visits", "duration")
