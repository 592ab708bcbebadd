"""Campaign comparison: a store's hourly arrivals during a campaign against all history.

Requests are validated as data (:func:`audit_requests`) so a whole request
table is checked in one pass, and every valid request is answered by joining
it to one shared hourly aggregate instead of running a query per request.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import hour_start
from footfall.operators.periods import as_date

# The only campaign type that can run; compared exactly (case and spaces matter).
COMPARE_ALL = "compareAll"
# Shape of a campaign date: 'yyyy-MM-dd'.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SERIES_SCHEMA = "series string, time date, hour timestamp_ntz, visits bigint"


def hourly_series(visits: DataFrame) -> DataFrame:
    """Visits per arrival hour with the hour's date: ``time, hour, visits``."""
    out = visits.groupBy(hour_start("first_seen").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    return out.select(F.to_date("hour").alias("time"), "hour", "visits")


def store_hourly(visits: DataFrame) -> DataFrame:
    """Visits per store, day and arrival hour: the aggregate every campaign reads."""
    return visits.groupBy("store_id", "dt", hour_start("first_seen").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits")
    )


def campaign_target(
    visits: DataFrame, store: str, start: str | _dt.date, end: str | _dt.date
) -> DataFrame:
    """Hourly arrivals of ``store`` for visits with ``dt`` from start to end, by hour."""
    v = visits.where(
        (F.col("store_id") == F.lit(store))
        & F.col("dt").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )
    return hourly_series(v).orderBy("hour")


def campaign_compare(visits: DataFrame, store: str) -> DataFrame:
    """Hourly arrivals of ``store`` over all history, by hour."""
    v = visits.where(F.col("store_id") == F.lit(store))
    return hourly_series(v).orderBy("hour")


def campaign_series(
    visits: DataFrame, store: str, campaign_type: str, start, end
) -> DataFrame:
    """Both series of one compareAll campaign, tagged 'target' and 'compare'.

    One hourly aggregation of the store counts every visit (compare) and the
    visits whose day lies in the campaign (target) together; each hour then
    yields a compare row and, when it has campaign visits, a target row.
    Other campaign types give no rows.
    """
    spark = visits.sparkSession
    if campaign_type != COMPARE_ALL:
        return spark.createDataFrame([], SERIES_SCHEMA)
    in_range = F.col("dt").between(F.lit(as_date(start)), F.lit(as_date(end)))
    hourly = (
        visits.where(F.col("store_id") == F.lit(store))
        .groupBy(hour_start("first_seen").alias("hour"))
        .agg(F.count(F.lit(1)).alias("compare"), F.count_if(in_range).alias("target"))
    )
    series = F.array(
        F.struct(F.lit("target").alias("series"), F.col("target").alias("visits")),
        F.struct(F.lit("compare").alias("series"), F.col("compare").alias("visits")),
    )
    out = hourly.select("hour", F.explode(series).alias("s")).where(F.col("s.visits") > 0)
    return out.select(
        F.col("s.series").alias("series"),
        F.to_date("hour").alias("time"),
        "hour",
        F.col("s.visits").cast("bigint").alias("visits"),
    ).orderBy("series", "hour")


def _real_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def audit_requests(campaigns: DataFrame, stores: DataFrame) -> DataFrame:
    """Every campaign request with ``status``: 'ok' or its first failing check,
    in order 'type', 'dates', 'order', 'store'; plus parsed ``start``/``end``.

    The store check is a left join to the store table's distinct ids, so the
    request table and the store table both stay distributed.
    """
    known = stores.select(F.col("store_id").alias("_known")).distinct()
    df = campaigns.join(known, campaigns["store_name"] == known["_known"], "left")
    start = _real_date(F.col("campaign_start"))
    end = _real_date(F.col("campaign_end"))
    df = df.withColumns({"start": start, "end": end})
    status = (
        F.when(
            F.col("campaign_type").isNull() | (F.col("campaign_type") != F.lit(COMPARE_ALL)),
            F.lit("type"),
        )
        .when(F.col("start").isNull() | F.col("end").isNull(), F.lit("dates"))
        .when(F.col("start") > F.col("end"), F.lit("order"))
        .when(F.col("_known").isNull(), F.lit("store"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status).drop("_known")


def _valid(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("status") == "ok").select(
        "campaign_id", F.col("store_name").alias("store_id"), "start", "end"
    )


def _campaign_days(ok: DataFrame) -> DataFrame:
    """One row per valid request and day of its campaign: ``campaign_id, store_id, dt``."""
    return ok.select("campaign_id", "store_id", F.explode(F.sequence("start", "end")).alias("dt"))


def request_series(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Target and compare series for every valid request, tagged by ``campaign_id``.

    ``requests`` are audited requests. The hourly aggregate per store and day
    is computed once for the requested stores. The compare series joins it to
    the requests on the store; the target joins each request's campaign days
    on ``(store_id, dt)``, so its work is proportional to the campaign length
    rather than to the store's history.
    """
    ok = _valid(requests)
    wanted = ok.select("store_id").distinct()
    hourly = store_hourly(visits.join(wanted, "store_id", "left_semi"))
    per_hour = hourly.groupBy("store_id", "hour").agg(F.sum("visits").alias("visits"))
    compare = (
        ok.select("campaign_id", "store_id")
        .join(per_hour, "store_id")
        .select("campaign_id", "hour", "visits", F.lit("compare").alias("series"))
    )
    target = (
        _campaign_days(ok)
        .join(hourly, ["store_id", "dt"])
        .select("campaign_id", "hour", "visits", F.lit("target").alias("series"))
    )
    out = target.unionByName(compare)
    return out.select(
        "campaign_id",
        "series",
        F.to_date("hour").alias("time"),
        "hour",
        F.col("visits").cast("bigint").alias("visits"),
    )


def campaign_lift(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Mean daily visits during each valid campaign against the store's mean over
    its active days in all history: ``campaign_id, store_id, campaign_visits,
    campaign_days, history_visits, history_days, lift``."""
    ok = _valid(requests)
    wanted = ok.select("store_id").distinct()
    daily = (
        visits.join(wanted, "store_id", "left_semi")
        .groupBy("store_id", "dt")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    history = daily.groupBy("store_id").agg(
        F.sum("n").alias("history_visits"), F.count(F.lit(1)).alias("history_days")
    )
    in_campaign = (
        _campaign_days(ok)
        .join(daily, ["store_id", "dt"])
        .groupBy("campaign_id")
        .agg(F.sum("n").alias("campaign_visits"))
    )
    out = ok.join(in_campaign, "campaign_id", "left").join(history, "store_id", "left")
    campaign_days = (F.datediff("end", "start") + 1).cast("int")
    lift = (F.col("campaign_visits") / campaign_days) / (
        F.col("history_visits") / F.col("history_days")
    )
    return out.select(
        "campaign_id",
        "store_id",
        F.coalesce("campaign_visits", F.lit(0)).cast("bigint").alias("campaign_visits"),
        campaign_days.alias("campaign_days"),
        F.coalesce("history_visits", F.lit(0)).cast("bigint").alias("history_visits"),
        F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
        F.when(F.col("history_visits") > 0, F.coalesce(lift, F.lit(0.0))).alias("lift"),
    )
