"""The scheduled reports as Spark jobs: daily, weekly, monthly and campaign.

Each report runs one plan for all stores of its list and returns a long
table ``store_id, report, bucket, value, report_date`` (``bucket`` is null for
single-number reports). Reports are filed as CSV by store, report name and report
date (see :mod:`footfall.plans.filing`); a rerun replaces exactly its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators import metrics
from footfall.operators.campaigns import campaign_series
from footfall.operators.periods import as_date, between, in_month, on_day, week_before
from footfall.operators.visits import consolidate
from footfall.plans.filing import Cabinet, file_rows, read_latest, read_run
from footfall.sources.warehouse import Warehouse, read_visits, write_visits

LONG_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("report_date", T.DateType()),
    ]
)
LONG_COLUMNS = LONG_SCHEMA.fieldNames()


def _series(df: DataFrame, report: str, bucket: Column, value: str) -> DataFrame:
    return df.select(
        "store_id",
        F.lit(report).alias("report"),
        bucket.alias("bucket"),
        F.col(value).cast("double").alias("value"),
    )


def report_rows(wide: DataFrame, ids: list[str], names: dict[str, str]) -> DataFrame:
    """A row for each report of each row of ``wide``, whose columns ``names`` maps to reports:
    ``ids``, ``report``, ``bucket`` (null) and ``value``."""
    values = [F.col(c).cast("double").alias(report) for c, report in names.items()]
    rows = wide.select(*ids, *values).unpivot(ids, list(names.values()), "report", "value")
    return rows.select(*ids, "report", F.lit(None).cast("string").alias("bucket"), "value")


def _scalars(visits: DataFrame, stores: list[str], names: dict[str, str]) -> DataFrame:
    return report_rows(metrics.store_figures(visits, stores), ["store_id"], names)


def _union(parts: list[DataFrame], report_date: _dt.date) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("report_date", F.lit(report_date)).select(*LONG_COLUMNS)


def daily_long(visits: DataFrame, stores: list[str], day) -> DataFrame:
    """Daily report rows for ``day`` from visits (any period; filtered here)."""
    d = as_date(day)
    v = metrics.only_stores(visits.where(on_day(d)), stores)
    hourly = metrics.hourly_arrivals(v)
    parts = [_series(hourly, "unique_per_hour", F.col("time").cast("string"), "visits")]
    parts.append(_scalars(v, stores, {"unique_devices": "daily_total_unique", "duration": "daily_avg_duration"}))
    return _union(parts, d)


def weekly_long(visits: DataFrame, stores: list[str], run_date, ever: DataFrame | None = None) -> DataFrame:
    """Weekly report rows for the seven days before ``run_date``. ``ever``, the stores of
    each device over all history, is taken from ``visits`` unless it is given."""
    r = as_date(run_date)
    week = metrics.only_stores(visits.where(between(*week_before(r))), stores)
    daily = metrics.daily_arrivals(week)
    parts = [_series(daily, "unique_per_day_by_week", F.col("day").cast("string"), "visits")]
    parts.append(
        _scalars(
            week,
            stores,
            {
                "unique_devices": "weekly_total_unique",
                "repeat_customers": "weekly_total_repeat_customers",
                "duration": "weekly_avg_duration",
                "shared_devices": "weekly_crossover",
            },
        )
    )
    total = metrics.crossover_of(metrics.device_stores(visits) if ever is None else ever, stores)
    parts.append(report_rows(total, ["store_id"], {"num_devices": "total_crossover"}))
    return _union(parts, r)


def monthly_long(visits: DataFrame, stores: list[str], month: int, year, run_date) -> DataFrame:
    """Monthly report rows for month ``month`` (of ``year``, or of every year)."""
    r = as_date(run_date)
    v = metrics.only_stores(visits.where(in_month(month, year)), stores)
    weekly = metrics.weekly_arrivals(v)
    parts = [_series(weekly, "monthly_unique_per_week", F.col("week").cast("string"), "visits")]
    names = {
        "unique_devices": "monthly_total_unique",
        "repeat_customers": "monthly_total_repeat",
        "duration": "monthly_avg_duration",
    }
    parts.append(_scalars(v, stores, names))
    return _union(parts, r)


# What is filed: a report's rows, and the trigger that asked for them, if one did.
FILED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("run_date", T.DateType()),
        *LONG_SCHEMA.fields,
    ]
)


def report_cabinet(wh: Warehouse) -> Cabinet:
    """Where reports are filed, by store, report name and report date."""
    return Cabinet(wh.reports_path, FILED_SCHEMA, ("store_id", "report", "report_date"))


def file_reports(
    spark: SparkSession, wh: Warehouse, long: DataFrame, stores: list[str], reports: list[str], report_date: _dt.date
) -> DataFrame:
    """File the ``reports`` of one date for ``stores``, in place of what was filed for them
    before, and return what was filed now."""
    covered = metrics.store_frame(spark, stores).select(
        "store_id", F.explode(F.array(*map(F.lit, reports))).alias("report"), F.lit(report_date).alias("report_date")
    )
    untriggered = {f.name: F.lit(None).cast(f.dataType) for f in FILED_SCHEMA.fields[:3]}
    run = file_rows(report_cabinet(wh), long.withColumns(untriggered), covered)
    return read_run(spark, report_cabinet(wh), run).select(*LONG_COLUMNS)


def asked_reports(tasks: DataFrame) -> DataFrame:
    """The reports that report tasks ask for: ``store_id, report, report_date``."""
    job = F.col("job")
    names = F.when(job == "daily", F.array(*map(F.lit, DAILY_REPORTS))).when(job == "weekly", F.array(*map(F.lit, WEEKLY_REPORTS)))
    return tasks.select(
        "store_id",
        F.explode(names.when(job == "monthly", F.array(*map(F.lit, MONTHLY_REPORTS)))).alias("report"),
        F.when(job == "daily", F.col("period_start")).otherwise(F.col("run_date")).alias("report_date"),
    )


def file_request_reports(spark: SparkSession, wh: Warehouse, rows: DataFrame, asked: DataFrame) -> DataFrame:
    """File the report rows of many triggers at once (each row keeps its ``request_id``) as
    the answer to the reports that were ``asked`` for, and return what was filed."""
    run = file_rows(report_cabinet(wh), rows, asked)
    return read_run(spark, report_cabinet(wh), run)


DAILY_REPORTS = ["unique_per_hour", "daily_total_unique", "daily_avg_duration"]
WEEKLY_REPORTS = [
    "unique_per_day_by_week",
    "weekly_total_unique",
    "weekly_total_repeat_customers",
    "weekly_avg_duration",
    "weekly_crossover",
    "total_crossover",
]
MONTHLY_REPORTS = [
    "monthly_unique_per_week",
    "monthly_total_unique",
    "monthly_total_repeat",
    "monthly_avg_duration",
]


def daily_report(
    spark: SparkSession, wh: Warehouse, parsed: DataFrame, stores: list[str], run_date
) -> DataFrame:
    """Consolidate the day before ``run_date``, save and register its partitions,
    then compute and file the daily reports from the registered table."""
    day = as_date(run_date) - _dt.timedelta(days=1)
    write_visits(spark, wh, consolidate(parsed, on_day(day)), on_day(day))
    visits = read_visits(spark, wh).where(on_day(day))
    long = daily_long(visits, stores, day)
    return file_reports(spark, wh, long, stores, DAILY_REPORTS, day)


def weekly_report(
    spark: SparkSession, wh: Warehouse, visits: DataFrame, stores: list[str], run_date, ever: DataFrame | None = None
) -> DataFrame:
    """Compute and file the weekly reports for the week before ``run_date``."""
    r = as_date(run_date)
    long = weekly_long(visits, stores, r, ever)
    return file_reports(spark, wh, long, stores, WEEKLY_REPORTS, r)


def monthly_report(
    spark: SparkSession,
    wh: Warehouse,
    visits: DataFrame,
    stores: list[str],
    month: int,
    year: int | None,
    run_date,
) -> DataFrame:
    """Compute and file the monthly reports for one month."""
    r = as_date(run_date)
    long = monthly_long(visits, stores, month, year, r)
    return file_reports(spark, wh, long, stores, MONTHLY_REPORTS, r)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("time", T.DateType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("visits", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("series", T.StringType()),
    ]
)
EXPORT_COLUMNS = ["store_id", "campaign", "series", "time", "hour", "visits"]


def export_cabinet(wh: Warehouse) -> Cabinet:
    """Where campaign series are exported, by store, campaign name and series. Requests that
    share a store and a name share a folder and are told apart by ``campaign_id``."""
    return Cabinet(wh.exports_path, EXPORT_SCHEMA, ("store_id", "campaign", "series"))


def export_series(wh: Warehouse, series: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Export the hourly ``series`` of ``campaigns`` (``campaign_id, store_id, campaign``), in
    place of earlier exports for the same stores and names, and return what was exported."""
    both = F.explode(F.array(F.lit("target"), F.lit("compare"))).alias("series")
    run = file_rows(export_cabinet(wh), series, campaigns.select("store_id", "campaign", both))
    return read_run(series.sparkSession, export_cabinet(wh), run)


def read_exports(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The latest export of every store, campaign name and series."""
    return read_latest(spark, export_cabinet(wh))


def campaign_report(
    spark: SparkSession,
    wh: Warehouse,
    visits: DataFrame,
    store: str,
    name: str,
    campaign_type: str,
    start,
    end,
) -> DataFrame:
    """One compareAll campaign: target and compare series, exported as CSV and returned as
    exported. Unknown types give no rows and export nothing."""
    series = campaign_series(visits, store, campaign_type, start, end)
    names = {"store_id": F.lit(store), "campaign": F.lit(name)}
    if campaign_type != "compareAll":
        return series.withColumns(names).select(*EXPORT_COLUMNS)
    campaign = spark.createDataFrame([(None, store, name)], "campaign_id long, store_id string, campaign string")
    own = series.withColumns({**names, "campaign_id": F.lit(None).cast("long")})
    return export_series(wh, own, campaign).select(*EXPORT_COLUMNS)
