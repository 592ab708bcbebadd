"""Scheduled report triggers as data.

A trigger table (job, firing time, store list) is expanded into report tasks,
one per kept trigger and store, and all tasks are answered in one plan: each
kind of report is an aggregate of the visits keyed by store and period, joined
to the tasks that ask for it. Nothing loops over triggers on the driver, so a
backlog of thousands of triggers costs a few joins rather than thousands of
jobs.

Retried triggers (same job and run date) are dropped, keeping the earliest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import hour_start, monday_of, whole_minutes
from footfall.operators.visits import consolidate
from footfall.plans.filing import filed_keys
from footfall.plans.reports import DAILY_REPORTS, LONG_COLUMNS, WEEKLY_REPORTS, report_cabinet, report_rows
from footfall.sources.warehouse import Warehouse, publications

TASK_COLUMNS = ["request_id", "job", "run_date", "store_id", "period_start", "period_end"]


def kept_requests(requests: DataFrame) -> DataFrame:
    """Triggers with their ``run_date``, retries removed: per job and run date
    the earliest ``fired_at`` (then the smallest ``request_id``) is kept."""
    with_date = requests.withColumn("run_date", F.to_date("fired_at"))
    w = Window.partitionBy("job", "run_date").orderBy("fired_at", "request_id")
    return with_date.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def _period(job: Column, run_date: Column) -> tuple[Column, Column]:
    day_before = F.date_sub(run_date, 1)
    start = (
        F.when(job == "daily", day_before)
        .when(job == "weekly", F.date_sub(run_date, 7))
        .when(job == "monthly", F.trunc(day_before, "month"))
    )
    end = (
        F.when(job.isin("daily", "weekly"), day_before)
        .when(job == "monthly", F.last_day(day_before))
    )
    return start, end


def expand_requests(requests: DataFrame) -> DataFrame:
    """One report task per kept trigger and distinct store of its list, with
    the inclusive period it covers: ``request_id, job, run_date, store_id,
    period_start, period_end``. An empty list gives no tasks."""
    kept = kept_requests(requests)
    tasks = kept.select(
        "request_id", "job", "run_date", F.explode(F.array_distinct("stores")).alias("store_id")
    )
    start, end = _period(F.col("job"), F.col("run_date"))
    return tasks.select(*TASK_COLUMNS[:4], start.alias("period_start"), end.alias("period_end"))


IDS = ["request_id", "job", "run_date", "store_id"]


def _series(df: DataFrame, report: str, bucket: str, report_date: str) -> DataFrame:
    """Rows of a report with a value for each ``bucket``."""
    return df.select(
        *IDS, F.lit(report).alias("report"), F.col(bucket).cast("string").alias("bucket"),
        F.col("visits").cast("double").alias("value"), F.col(report_date).alias("report_date"),
    )


def _figures(df: DataFrame, names: dict[str, str], report_date: str) -> DataFrame:
    """Rows of single-number reports from one wide row per task; counts are never null."""
    counts = [c for c in names if c != "duration"]
    wide = df.withColumn("report_date", F.col(report_date)).fillna(0, counts)
    return report_rows(wide, [*IDS, "report_date"], names)


def _task_days(tasks: DataFrame) -> DataFrame:
    """Tasks with one row per day of their period (seven for weekly, one for daily)."""
    return tasks.withColumn("dt", F.explode(F.sequence("period_start", "period_end")))


def _scalars(per_device: DataFrame, keys: list[str]) -> DataFrame:
    return per_device.groupBy(*keys).agg(
        F.count("mac").alias("unique_devices"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
        (F.sum("minutes") / F.sum("n")).alias("duration"),
    )


def _shared_devices(device_sets: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` + store: addresses also present at another store under the
    same ``keys`` (counted by each address's number of stores)."""
    degree = device_sets.groupBy(*keys, "mac").agg(F.count(F.lit(1)).alias("k"))
    shared = device_sets.join(degree.where(F.col("k") > 1), [*keys, "mac"], "left_semi")
    return shared.groupBy(*keys, "store_id").agg(F.count(F.lit(1)).alias("num_devices"))


def daily_rows(tasks: DataFrame, visits: DataFrame) -> DataFrame:
    """Daily report rows for daily tasks (period = the day before the run date)."""
    t = tasks.where(F.col("job") == "daily").withColumn("dt", F.col("period_start"))
    keys = ["store_id", "dt"]
    hourly = visits.groupBy(*keys, hour_start("first_seen").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    per_day = visits.groupBy(*keys).agg(
        F.count("mac").alias("unique_devices"),
        F.avg(whole_minutes("first_seen", "last_seen")).alias("duration"),
    )
    names = {"unique_devices": "daily_total_unique", "duration": "daily_avg_duration"}
    return _series(t.join(hourly, keys), "unique_per_hour", "hour", "dt").unionByName(
        _figures(t.join(per_day, keys, "left"), names, "dt")
    )


def _history_crossover(t: DataFrame, visits: DataFrame) -> DataFrame:
    """All-history crossover of weekly tasks: ``request_id, store_id, num_devices``."""
    # All-history crossover depends only on the store list, so it is computed
    # once per distinct list and shared by every trigger with that list.
    lists = t.groupBy("request_id").agg(F.array_sort(F.collect_set("store_id")).alias("list"))
    list_stores = lists.select("list", F.explode("list").alias("store_id")).distinct()
    presence = visits.where(F.col("mac").isNotNull()).select("store_id", "mac").distinct()
    total_x = _shared_devices(list_stores.join(presence, "store_id"), ["list"])
    return lists.join(total_x, "list").select("request_id", "store_id", "num_devices")


def weekly_rows(tasks: DataFrame, visits: DataFrame, history: bool = True) -> DataFrame:
    """Weekly report rows for weekly tasks: the seven days before the run date,
    crossover within the trigger's own store list. Without ``history``, all-history
    crossover is left out."""
    t = tasks.where(F.col("job") == "weekly")
    days = _task_days(t)
    in_week = days.join(visits, ["store_id", "dt"])
    daily = in_week.groupBy("request_id", "store_id", "dt").agg(F.count(F.lit(1)).alias("visits"))
    per_device = in_week.groupBy("request_id", "store_id", "mac").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(whole_minutes("first_seen", "last_seen")).alias("minutes"),
    )
    scalars = _scalars(per_device, ["request_id", "store_id"])
    week_sets = per_device.where(F.col("mac").isNotNull()).select("request_id", "store_id", "mac")
    week_x = _shared_devices(week_sets, ["request_id"])
    base = t.select("request_id", "job", "run_date", "store_id")
    per_store = (
        base.join(scalars, ["request_id", "store_id"], "left")
        .join(week_x.withColumnRenamed("num_devices", "week_x"), ["request_id", "store_id"], "left")
    )
    names = {
        "unique_devices": "weekly_total_unique",
        "repeat_customers": "weekly_total_repeat_customers",
        "duration": "weekly_avg_duration",
        "week_x": "weekly_crossover",
    }
    if history:
        total_x = _history_crossover(t, visits).withColumnRenamed("num_devices", "total_x")
        per_store = per_store.join(total_x, ["request_id", "store_id"], "left")
        names["total_x"] = "total_crossover"
    series = base.join(daily, ["request_id", "store_id"])
    return _series(series, "unique_per_day_by_week", "dt", "run_date").unionByName(_figures(per_store, names, "run_date"))


def monthly_rows(tasks: DataFrame, visits: DataFrame) -> DataFrame:
    """Monthly report rows for monthly tasks: month number of the day before the
    run date, every year pooled."""
    t = tasks.where(F.col("job") == "monthly").withColumn("m", F.month("period_start"))
    v = visits.withColumn("m", F.month("dt"))
    weekly = v.groupBy("store_id", "m", monday_of("dt").alias("week")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    per_device = v.groupBy("store_id", "m", "mac").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(whole_minutes("first_seen", "last_seen")).alias("minutes"),
    )
    scalars = _scalars(per_device, ["store_id", "m"])
    names = {
        "unique_devices": "monthly_total_unique",
        "repeat_customers": "monthly_total_repeat",
        "duration": "monthly_avg_duration",
    }
    return _series(t.join(weekly, ["store_id", "m"]), "monthly_unique_per_week", "week", "run_date").unionByName(
        _figures(t.join(scalars, ["store_id", "m"], "left"), names, "run_date")
    )


def daily_consolidation(tasks: DataFrame, parsed: DataFrame) -> tuple[DataFrame, Column]:
    """Visits of every day a daily task reports on, and a predicate selecting
    those days. The days are few (one per daily trigger), so
    they are brought to the driver as the partition scope of the write."""
    days = sorted(
        r[0]
        for r in tasks.where(F.col("job") == "daily").select("period_start").distinct().collect()
        if r[0] is not None
    )
    scope = F.col("dt").isin(days) if days else F.lit(False)
    return consolidate(parsed, scope), scope


def task_rows(tasks: DataFrame, daily_visits: DataFrame, visits: DataFrame, history: bool = True) -> DataFrame:
    """All report rows of all tasks: ``request_id, job, run_date`` plus the long
    report columns. Daily reports read ``daily_visits`` (the freshly written
    days); weekly and monthly reports read ``visits``."""
    out = (
        daily_rows(tasks, daily_visits)
        .unionByName(weekly_rows(tasks, visits, history))
        .unionByName(monthly_rows(tasks, visits))
    )
    return out.select("request_id", "job", "run_date", *LONG_COLUMNS)


def stale_tasks(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Tasks whose filed reports rest on store-days that were published again since, in the
    columns of :func:`expand_requests`. A task comes back with all stores it was answered
    for, as crossover depends on all of them.

    All-history crossover states what was known when it was filed and makes no task stale.
    """
    report, job = F.col("report"), F.col("job")
    filed = filed_keys(spark, report_cabinet(wh)).where(report != "total_crossover").withColumn(
        "job", F.when(report.isin(DAILY_REPORTS), "daily").when(report.isin(WEEKLY_REPORTS), "weekly").otherwise("monthly")
    )
    run_date = F.when(job == "daily", F.date_add("report_date", 1)).otherwise(F.col("report_date"))
    answered = filed.groupBy("job", run_date.alias("run_date"), "store_id").agg(F.min("run").alias("run"))
    start, end = _period(job, F.col("run_date"))
    answered = answered.withColumns({"period_start": start, "period_end": end})
    changed = publications(spark, wh).groupBy("store_id", "dt").agg(F.max("run").alias("changed"))
    # A monthly report pools all years.
    covers = F.when(job == "monthly", F.month("dt") == F.month("period_start")).otherwise(
        F.col("dt").between(F.col("period_start"), F.col("period_end"))
    )
    stale = answered.join(changed, "store_id").where((F.col("changed") > F.col("run")) & covers).select("job", "run_date")
    again = answered.join(stale.distinct(), ["job", "run_date"], "left_semi")
    return again.withColumn("request_id", F.xxhash64("job", "run_date")).select(*TASK_COLUMNS)
