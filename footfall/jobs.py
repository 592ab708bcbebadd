"""Ready-to-run jobs: each reads the input tables below ``root`` and runs one
operator with its standard parameters.

Every job has the signature ``job(spark, root) -> DataFrame``. Jobs that save
data (visits, reports, exports, logs) write into a fresh warehouse folder below
the session's shared warehouse (see :func:`session_warehouse`) and return what
they computed. Parameters can be overridden through keyword arguments.

Visits are consolidated from the raw sightings inside each job; period
filters on ``dt`` are applied before the consolidation's shuffle, so a daily
job only shuffles that day's sightings. Jobs whose plans read the visits
along several branches consolidate once and checkpoint the result
(:func:`shared_visits`), so the raw table is shuffled once per job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import campaigns as camp
from footfall.operators import estimates, graphs, ingest, loyalty, metrics, models, occupancy, quality, traffic
from footfall.operators.periods import as_date, between, in_month, in_week_before, on_day
from footfall.operators.visits import VISIT_COLUMNS, consolidate, same_day
from footfall.operators.graphs import materialize
from footfall.plans import maintenance, reach, reports, schedule
from footfall.streaming import occupancy as stream_presence
from footfall.streaming import quality as stream_quality
from footfall.streaming import visits as stream_visits
from footfall.sources.tables import is_sidecar, listed_stores, read_raw_scans, read_sightings, read_table
from footfall.sources.warehouse import (
    Warehouse,
    read_visits,
    register_partitions,
    session_warehouse,
    write_visits,
)

# Standard parameters of the jobs.
DAY = _dt.date(2024, 2, 14)
WEEK_RUN_DATE = _dt.date(2024, 2, 18)
MONTH = 2
DAILY_RUN_DATE = _dt.date(2024, 2, 15)
MONTHLY_RUN_DATE = _dt.date(2024, 3, 1)
CAMPAIGN_STORE = "alder_01"
CAMPAIGN_NAME = "spring_sale_test"
CAMPAIGN_TYPE = "compareAll"
CAMPAIGN_START = _dt.date(2024, 2, 12)
CAMPAIGN_END = _dt.date(2024, 2, 18)


def parsed(spark: SparkSession, root: str) -> DataFrame:
    """Good sightings of the raw table (side-car and unparseable rows left out)."""
    return ingest.parse_sightings(read_sightings(spark, root))


def visits(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Visits over all days: those stored in ``wh`` if one is given, else consolidated from
    the raw sightings."""
    return read_visits(spark, wh) if wh else consolidate(parsed(spark, root))


def shared_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits consolidated once and checkpointed (reliably, to the session's
    shared checkpoint folder), for jobs whose plans read the visits along
    several branches: each branch then reads the checkpoint instead of
    shuffling the raw sightings again."""
    return materialize(visits(spark, root))


def store_list(spark: SparkSession, root: str, stores: list[str] | None = None) -> list[str]:
    """The given store list, or the listed stores of the store table."""
    if stores is not None:
        return list(dict.fromkeys(stores))
    return listed_stores(read_table(spark, root, "stores"))


# ---------------------------------------------------------------- ingestion


def ingest_sightings(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Parse the raw sightings, save good rows and the quarantine apart, and
    return the good rows."""
    wh = wh or session_warehouse(spark, "ingest_sightings")
    # Classified once and kept while both outputs are written (recomputed
    # from the raw files if an executor holding part of it is lost).
    classified = ingest.classify_sightings(read_sightings(spark, root)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        good = ingest.good_rows(classified)
        good.write.mode("overwrite").parquet(wh.parsed_path)
        ingest.bad_rows(classified).write.mode("overwrite").parquet(wh.quarantine_path)
    finally:
        classified.unpersist()
    return spark.read.schema(good.schema).parquet(wh.parsed_path)


def quarantine_sightings(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Save and return the raw sightings whose times cannot be parsed, with the reason."""
    wh = wh or session_warehouse(spark, "quarantine_sightings")
    bad = ingest.quarantine_sightings(read_sightings(spark, root))
    bad.write.mode("overwrite").parquet(wh.quarantine_path)
    return spark.read.schema(bad.schema).parquet(wh.quarantine_path)


def consolidate_visits(spark: SparkSession, root: str, day=DAY, wh: Warehouse | None = None) -> DataFrame:
    """Consolidate one day, replace that day's visit partitions, register them,
    and return the stored visits of the day."""
    d = as_date(day)
    wh = wh or session_warehouse(spark, "consolidate_visits")
    write_visits(spark, wh, consolidate(parsed(spark, root), on_day(d)), on_day(d))
    return read_visits(spark, wh).where(on_day(d)).select(*VISIT_COLUMNS)


def consolidate_scan_files(spark: SparkSession, path: str, wh: Warehouse | None = None) -> DataFrame:
    """Build the visit table from the raw scanner files below ``path`` alone: side-car files
    are skipped, unparseable rows quarantined with the reason, all days written and
    registered. Returns the stored visits."""
    wh = wh or session_warehouse(spark, "consolidate_scan_files")
    # Kept while both outputs are written, so that the files are read and parsed once.
    classified = ingest.classify_sightings(read_raw_scans(spark, path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.bad_rows(classified).write.mode("overwrite").parquet(wh.quarantine_path)
        write_visits(spark, wh, consolidate(ingest.good_rows(classified)), F.lit(True))
    finally:
        classified.unpersist()
    return read_visits(spark, wh)


def backfill_visits(spark: SparkSession, root: str, first=None, last=None, wh: Warehouse | None = None) -> DataFrame:
    """Consolidate every day from ``first`` to ``last`` (default: all days) in one
    run, write and register all partitions, and return the stored visits."""
    wh = wh or session_warehouse(spark, "backfill_visits")
    bounded = first is not None or last is not None
    scope = F.lit(True)
    if first is not None:
        scope = scope & (F.col("dt") >= F.lit(as_date(first)))
    if last is not None:
        scope = scope & (F.col("dt") <= F.lit(as_date(last)))
    write_visits(spark, wh, consolidate(parsed(spark, root), scope if bounded else None), scope)
    return read_visits(spark, wh).where(scope).select(*VISIT_COLUMNS)


# ---------------------------------------------------------------- daily


def daily_unique_per_hour(spark: SparkSession, root: str, day=DAY, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """Visits per arrival hour of one day for each listed store."""
    v = visits(spark, root, wh).where(on_day(day))
    return metrics.hourly_arrivals(metrics.only_stores(v, store_list(spark, root, stores)))


def daily_total_unique(spark: SparkSession, root: str, day=DAY, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """Exact distinct devices per listed store on one day."""
    v = visits(spark, root, wh).where(on_day(day))
    return metrics.unique_devices(v, store_list(spark, root, stores))


def daily_avg_duration(spark: SparkSession, root: str, day=DAY, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """Mean whole-minute visit length per listed store on one day."""
    v = visits(spark, root, wh).where(on_day(day))
    return metrics.average_minutes(v, store_list(spark, root, stores))


# ---------------------------------------------------------------- weekly


def weekly_unique_per_day(
    spark: SparkSession, root: str, run_date=WEEK_RUN_DATE, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Visits per day of the week before ``run_date`` for each listed store."""
    v = visits(spark, root, wh).where(in_week_before(run_date))
    return metrics.daily_arrivals(metrics.only_stores(v, store_list(spark, root, stores)))


def weekly_total_unique(
    spark: SparkSession, root: str, run_date=WEEK_RUN_DATE, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Exact distinct devices per listed store over the week before ``run_date``."""
    v = visits(spark, root, wh).where(in_week_before(run_date))
    return metrics.unique_devices(v, store_list(spark, root, stores))


def weekly_total_repeat_customers(
    spark: SparkSession, root: str, run_date=WEEK_RUN_DATE, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Devices seen on two or more days of the week before ``run_date``."""
    v = visits(spark, root, wh).where(in_week_before(run_date))
    return metrics.repeat_devices(v, store_list(spark, root, stores))


def weekly_avg_duration(
    spark: SparkSession, root: str, run_date=WEEK_RUN_DATE, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Mean whole-minute visit length per listed store over the week."""
    v = visits(spark, root, wh).where(in_week_before(run_date))
    return metrics.average_minutes(v, store_list(spark, root, stores))


def weekly_crossover(
    spark: SparkSession, root: str, run_date=WEEK_RUN_DATE, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Devices of each listed store also seen at another listed store that week."""
    v = visits(spark, root, wh).where(in_week_before(run_date))
    return metrics.crossover(v, store_list(spark, root, stores))


def total_crossover(spark: SparkSession, root: str, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """Devices of each listed store ever seen at another listed store. With ``wh``, the stored
    summary of devices is brought up to date and read instead of all visits."""
    listed = store_list(spark, root, stores)
    if wh:
        return metrics.crossover_of(reach.stored_device_stores(spark, wh), listed)
    return metrics.crossover(visits(spark, root), listed)


# ---------------------------------------------------------------- monthly


def monthly_unique_per_week(
    spark: SparkSession, root: str, month=MONTH, year=None, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Visits per Monday-based week of one month number for each listed store."""
    v = visits(spark, root, wh).where(in_month(month, year))
    return metrics.weekly_arrivals(metrics.only_stores(v, store_list(spark, root, stores)))


def monthly_total_unique(
    spark: SparkSession, root: str, month=MONTH, year=None, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Exact distinct devices per listed store in one month number."""
    v = visits(spark, root, wh).where(in_month(month, year))
    return metrics.unique_devices(v, store_list(spark, root, stores))


def monthly_total_repeat(
    spark: SparkSession, root: str, month=MONTH, year=None, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Devices with more than one visit in one month number."""
    v = visits(spark, root, wh).where(in_month(month, year))
    return metrics.repeat_devices(v, store_list(spark, root, stores))


def monthly_avg_duration(
    spark: SparkSession, root: str, month=MONTH, year=None, stores=None, wh: Warehouse | None = None
) -> DataFrame:
    """Mean whole-minute visit length per listed store in one month number."""
    v = visits(spark, root, wh).where(in_month(month, year))
    return metrics.average_minutes(v, store_list(spark, root, stores))


# ---------------------------------------------------------------- other series


def time_of_day_histogram(spark: SparkSession, root: str, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """Visits per ten-minute slot of the day, dates pooled, per listed store."""
    v = metrics.only_stores(visits(spark, root, wh), store_list(spark, root, stores))
    return metrics.time_of_day(v)


def preview_devices(spark: SparkSession, root: str, n: int = 10, wh: Warehouse | None = None) -> DataFrame:
    """The ``n`` smallest device addresses over all visits."""
    return metrics.preview_devices(visits(spark, root, wh), n)


def campaign_target(
    spark: SparkSession, root: str, store=CAMPAIGN_STORE, start=CAMPAIGN_START, end=CAMPAIGN_END, wh: Warehouse | None = None
) -> DataFrame:
    """Hourly arrivals of a store during the campaign dates."""
    v = visits(spark, root, wh).where(F.col("store_id") == F.lit(store))
    return camp.campaign_target(v, store, start, end)


def campaign_compare(spark: SparkSession, root: str, store=CAMPAIGN_STORE, wh: Warehouse | None = None) -> DataFrame:
    """Hourly arrivals of a store over all history."""
    v = visits(spark, root, wh).where(F.col("store_id") == F.lit(store))
    return camp.campaign_compare(v, store)


# ---------------------------------------------------------------- report pipelines


def daily_report(spark: SparkSession, root: str, run_date=DAILY_RUN_DATE, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """Consolidate the day before ``run_date`` and file the daily reports."""
    wh = wh or session_warehouse(spark, "daily_report")
    return reports.daily_report(
        spark, wh, parsed(spark, root), store_list(spark, root, stores), run_date
    )


def weekly_report(spark: SparkSession, root: str, run_date=WEEK_RUN_DATE, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """File the weekly reports for the week before ``run_date``, from the visits stored in
    ``wh`` if one is given."""
    source = read_visits(spark, wh) if wh else shared_visits(spark, root)
    ever = reach.stored_device_stores(spark, wh) if wh else None
    wh = wh or session_warehouse(spark, "weekly_report")
    return reports.weekly_report(spark, wh, source, store_list(spark, root, stores), run_date, ever)


def monthly_report(
    spark: SparkSession, root: str, month=MONTH, year=None, run_date=MONTHLY_RUN_DATE, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """File the monthly reports for one month, from the visits stored in ``wh`` if one is given."""
    # From raw sightings, only the month's are consolidated.
    source = read_visits(spark, wh) if wh else materialize(visits(spark, root).where(in_month(month, year)))
    wh = wh or session_warehouse(spark, "monthly_report")
    return reports.monthly_report(
        spark, wh, source, store_list(spark, root, stores), month, year, run_date
    )


def campaign_report(
    spark: SparkSession,
    root: str,
    store=CAMPAIGN_STORE,
    name=CAMPAIGN_NAME,
    campaign_type=CAMPAIGN_TYPE,
    start=CAMPAIGN_START,
    end=CAMPAIGN_END,
    wh: Warehouse | None = None,
) -> DataFrame:
    """Target and compare series of one campaign, exported as CSV."""
    wh = wh or session_warehouse(spark, "campaign_report")
    v = visits(spark, root).where(F.col("store_id") == F.lit(store))
    exported = reports.campaign_report(spark, wh, v, store, name, campaign_type, start, end)
    return exported.drop("store_id", "campaign")


# ---------------------------------------------------------------- traffic profiles


def busiest_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Arrival hour with the most visits for every store and day."""
    return traffic.busiest_hour(visits(spark, root))


def top_stores_by_daily_traffic(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` stores with the most visits on each day."""
    return traffic.top_stores_per_day(visits(spark, root), k)


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits per store against the same weekday a week earlier."""
    return traffic.week_over_week(visits(spark, root))


def hourly_profile_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrivals per store, weekday and hour over the store's active days."""
    return traffic.hourly_profile(visits(spark, root))


def dwell_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Visits per store and visit-length band over all history."""
    return traffic.dwell_histogram(visits(spark, root))


def daily_metrics_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily scalar metrics for every store and day of history."""
    return traffic.daily_metrics(visits(spark, root))


def weekly_metrics_all_weeks(spark: SparkSession, root: str, stores=None) -> DataFrame:
    """Weekly scalar metrics for every Sunday-to-Saturday week, listed stores."""
    return traffic.weekly_metrics(shared_visits(spark, root), store_list(spark, root, stores))


def monthly_metrics_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly scalar metrics for every store, year and month."""
    return traffic.monthly_metrics(visits(spark, root))


def traffic_anomaly_flags(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Store-days whose visits stray from the store's usual count for that weekday."""
    return traffic.anomaly_flags(visits(spark, root), threshold)


def region_chain_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly visits and devices at store, chain, region and estate level."""
    return traffic.region_chain_rollup(visits(spark, root), read_table(spark, root, "stores"))


# ---------------------------------------------------------------- loyalty and reach


def rolling_7day_unique(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct devices per store over the seven days ending on each day."""
    return loyalty.rolling_unique(visits(spark, root), 7)


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """New and returning devices per store and day."""
    return loyalty.new_vs_returning(visits(spark, root))


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Devices of each first-visit week coming back in later weeks."""
    return loyalty.cohort_retention(visits(spark, root))


def device_store_reach(spark: SparkSession, root: str) -> DataFrame:
    """Devices by the number of distinct stores they were seen in."""
    return loyalty.store_reach(visits(spark, root))


def visit_frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Devices per store and month by their number of visits."""
    return loyalty.frequency_distribution(visits(spark, root))


def persistent_devices(
    spark: SparkSession, root: str, share: float = 0.5, min_days: int = 14
) -> DataFrame:
    """Devices present on most of a store's active days."""
    return loyalty.persistent_devices(shared_visits(spark, root), share, min_days)


def top_devices_per_store(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The devices seen on the most days at each store."""
    return loyalty.top_devices(visits(spark, root), k)


def crossover_matrix(spark: SparkSession, root: str, stores=None) -> DataFrame:
    """Devices shared by each ordered pair of listed stores over all history."""
    return loyalty.overlap_matrix(visits(spark, root), store_list(spark, root, stores))


# ---------------------------------------------------------------- presence


def peak_occupancy_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Most devices present at one instant per store and day, and when."""
    return occupancy.peak_occupancy(visits(spark, root))


def occupancy_by_15min(spark: SparkSession, root: str) -> DataFrame:
    """Devices present in each store per quarter hour."""
    return occupancy.occupancy_by_slot(visits(spark, root), 15)


def sessionize_sightings(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each device separated by idle gaps, across midnight."""
    return occupancy.sessionize(parsed(spark, root), gap_minutes)


# ---------------------------------------------------------------- data quality


def dedupe_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Raw sightings with repeated deliveries removed, first arrival kept."""
    return ingest.dedupe_sightings(read_sightings(spark, root))


def sighting_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality profile of the raw sightings per store and day."""
    return quality.sighting_quality(read_sightings(spark, root))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Sightings and visits a 03:00 daily run misses, per store and day."""
    return quality.late_arrivals(parsed(spark, root))


def mac_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Device addresses that appear in several spellings."""
    return quality.address_variants(read_sightings(spark, root))


def closed_store_activity(spark: SparkSession, root: str) -> DataFrame:
    """Visits at unknown stores or on days a store was not open."""
    return quality.off_days_activity(visits(spark, root), read_table(spark, root, "stores"))


def store_coverage_gaps(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Open days of listed stores without any visit (default range: the data's days)."""
    v = shared_visits(spark, root) if first is None or last is None else visits(spark, root)
    if first is None or last is None:
        lo, hi = v.agg(F.min("dt"), F.max("dt")).first()
        first = lo if first is None else first
        last = hi if last is None else last
    stores = read_table(spark, root, "stores")
    if first is None or last is None:
        return spark.createDataFrame([], "store_id string, dt date")
    return quality.coverage_gaps(v, stores, as_date(first), as_date(last))


def partition_status_audit(spark: SparkSession, root: str) -> DataFrame:
    """Store-days where the partition log and the visit data disagree."""
    return quality.partition_status(visits(spark, root), read_table(spark, root, "partition_log"))


# ---------------------------------------------------------------- estimates


def approx_daily_unique(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per store and day."""
    return estimates.daily_unique_estimate(estimates.day_sketches(visits(spark, root)))


def approx_monthly_unique(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per store and month, merged from day sketches."""
    return estimates.monthly_unique_estimate(estimates.day_sketches(visits(spark, root)))


def approx_rolling_28day_unique(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per store over 28-day windows."""
    return estimates.rolling_unique_estimate(estimates.day_sketches(visits(spark, root)), 28)


def approx_total_crossover(spark: SparkSession, root: str, stores=None) -> DataFrame:
    """All-history crossover per listed store, counted by device degree."""
    return estimates.crossover_by_degree(shared_visits(spark, root), store_list(spark, root, stores))


def approx_dwell_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile visit length per store and day."""
    return estimates.dwell_percentiles(visits(spark, root))


def approx_top_devices(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Addresses with the most sighting rows (side-car rows left out)."""
    raw = read_sightings(spark, root)
    return estimates.top_addresses(raw.where(~is_sidecar("src_path")), k)


# ---------------------------------------------------------------- campaign requests


def _audited(spark: SparkSession, root: str) -> DataFrame:
    return camp.audit_requests(read_table(spark, root, "campaigns"), read_table(spark, root, "stores"))


def campaign_request_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign request with 'ok' or the first reason it cannot run."""
    return _audited(spark, root).select("campaign_id", "status")


def campaign_lift(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily visits during each valid campaign against the store's history."""
    return camp.campaign_lift(_audited(spark, root), shared_visits(spark, root))


def run_campaign_requests(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Answer every campaign request: save rejected requests with their reason,
    export both series of every valid request as CSV, and return the series."""
    wh = wh or session_warehouse(spark, "run_campaign_requests")
    audited = _audited(spark, root)
    rejected = audited.where(F.col("status") != "ok").select(
        *[c for c in audited.columns if c not in ("start", "end")]
    )
    rejected.write.mode("overwrite").parquet(wh.rejected_path)
    series = camp.request_series(audited, shared_visits(spark, root))
    names = audited.where(F.col("status") == "ok").select(
        "campaign_id", F.col("store_name").alias("store_id"), F.col("campaign_name").alias("campaign")
    )
    return reports.export_series(wh, series.join(names, "campaign_id"), names).select(*series.columns)


# ---------------------------------------------------------------- schedule triggers


def report_request_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Report tasks of the kept schedule triggers, one per trigger and store."""
    return schedule.expand_requests(read_table(spark, root, "report_requests"))


def run_report_requests(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Run every kept trigger as its daily, weekly or monthly report in one plan:
    consolidate and register the days daily triggers report on, compute all
    reports, file them under store, report name and report date, and return
    the filed rows tagged with their trigger."""
    wh = wh or session_warehouse(spark, "run_report_requests")
    tasks = schedule.expand_requests(read_table(spark, root, "report_requests"))
    day_visits, scope = schedule.daily_consolidation(tasks, parsed(spark, root))
    write_visits(spark, wh, day_visits, scope)
    written = read_visits(spark, wh).where(scope)
    rows = schedule.task_rows(tasks, written, shared_visits(spark, root))
    return reports.file_request_reports(spark, wh, rows, reports.asked_reports(tasks))


def refresh_reports(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """File the reports again whose days changed after they were filed, such as by late
    sightings, from the stored visits of ``wh``. Returns what was filed again; reports whose
    days are as they were are left alone, and so is all-history crossover."""
    tasks = materialize(schedule.stale_tasks(spark, wh))
    stored = read_visits(spark, wh)
    rows = schedule.task_rows(tasks, stored, stored, history=False).withColumn("request_id", F.lit(None).cast("long"))
    asked = reports.asked_reports(tasks).where(F.col("report") != "total_crossover")
    return reports.file_request_reports(spark, wh, rows, asked)


# ---------------------------------------------------------------- maintenance

LATE_CUTOFF = _dt.datetime(2024, 3, 1, 0, 0, 0)


def resume_consolidation(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Redo the store-days the partition log does not show as registered, save
    and register them, and log them; returns the pending store-days."""
    wh = wh or session_warehouse(spark, "resume_consolidation")
    if not maintenance.has_log(spark, wh):
        read_table(spark, root, "partition_log").write.mode("append").parquet(wh.partition_log_path)
    return maintenance.resume_consolidation(
        spark, wh, parsed(spark, root), maintenance.read_log(spark, wh)
    )


def merge_late_sightings(spark: SparkSession, root: str, cutoff=LATE_CUTOFF, wh: Warehouse | None = None) -> DataFrame:
    """Build visits from rows received before ``cutoff``, then upsert the rows
    received later, rewriting only the store-days they change; returns the
    inserted and updated visits."""
    wh = wh or session_warehouse(spark, "merge_late_sightings")
    p = parsed(spark, root)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    write_visits(spark, wh, consolidate(p.where(F.col("received_at") < cut)), F.lit(True))
    return maintenance.merge_late(spark, wh, p.where(F.col("received_at") >= cut))


# ---------------------------------------------------------------- streaming


def table_files(root: str, name: str) -> str:
    """A path pattern naming exactly the file(s) of input table ``name``, usable
    as a streaming source (which needs a folder or a pattern, not a file)."""
    return f"{root}/{{{name}.parquet}}"


def streaming_consolidate_visits(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Stream the sightings into the visit table and return the visits written."""
    wh = wh or session_warehouse(spark, "streaming_consolidate_visits")
    stream_visits.run_visit_stream(spark, wh, table_files(root, "sightings"))
    return stream_visits.stored_visits(spark, wh)


def streaming_hourly_traffic(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Stream the sightings and return the hourly arrival counts kept current with the visits."""
    wh = wh or session_warehouse(spark, "streaming_hourly_traffic")
    stream_visits.run_visit_stream(spark, wh, table_files(root, "sightings"))
    return stream_visits.stored_hourly(spark, wh)


def streaming_live_occupancy(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Stream the sightings and return devices present per store and minute."""
    wh = wh or session_warehouse(spark, "streaming_live_occupancy")
    stream_presence.run_presence_stream(spark, wh, table_files(root, "sightings"))
    return stream_presence.stored_minute_counts(spark, wh)


def streaming_quality_counts(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Stream the sightings and return row-quality counts per store and arrival date."""
    wh = wh or session_warehouse(spark, "streaming_quality_counts")
    stream_quality.run_quality_stream(spark, wh, table_files(root, "sightings"))
    return stream_quality.stored_quality_counts(spark, wh)


# ---------------------------------------------------------------- store graphs and models

FORECAST_FROM = _dt.date(2024, 3, 18)


def store_overlap_components(spark: SparkSession, root: str, threshold: int = 25) -> DataFrame:
    """Clusters of stores linked by at least ``threshold`` shared devices."""
    return graphs.overlap_components(shared_visits(spark, root), threshold)


def store_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of stores over devices' moves from one store to the next."""
    return graphs.transition_rank(shared_visits(spark, root))


def store_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Stores clustered by the shape of their hourly and weekly traffic."""
    return models.profile_clusters(shared_visits(spark, root), k)


def forecast_hourly_visits(
    spark: SparkSession, root: str, train_end=FORECAST_FROM, stores=None
) -> DataFrame:
    """Hourly arrivals forecast for the week from ``train_end`` per listed store."""
    return models.hourly_forecast(visits(spark, root), store_list(spark, root, stores), as_date(train_end))


def device_return_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score of each device-month for coming back to the same store next month."""
    return models.return_propensity(shared_visits(spark, root))


# ---------------------------------------------------------------- building blocks as jobs


def scan_sightings(spark: SparkSession, root: str) -> DataFrame:
    """The raw sightings read with their declared schema (side-car rows included)."""
    return read_sightings(spark, root)


def scan_skip_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Raw sightings without the rows of side-car files (path ending in 'metadata')."""
    return read_sightings(spark, root).where(~is_sidecar("src_path"))


def parse_same_day_sightings(spark: SparkSession, root: str, day=DAY) -> DataFrame:
    """Parsed sightings that start and end on ``day``, with that day as ``dt``."""
    return same_day(parsed(spark, root)).where(on_day(day))


def scan_visits(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """All visits written as ``store_id``/``dt`` partitions, read back through
    the catalog table (only registered partitions are visible)."""
    wh = wh or session_warehouse(spark, "scan_visits")
    write_visits(spark, wh, visits(spark, root), F.lit(True))
    return read_visits(spark, wh).select(*VISIT_COLUMNS)


def filter_day(spark: SparkSession, root: str, day=DAY) -> DataFrame:
    """Visits of one day."""
    return visits(spark, root).where(on_day(day))


def filter_week(spark: SparkSession, root: str, run_date=WEEK_RUN_DATE) -> DataFrame:
    """Visits of the seven days before ``run_date``."""
    return visits(spark, root).where(in_week_before(run_date))


def filter_month(spark: SparkSession, root: str, month=MONTH, year=None) -> DataFrame:
    """Visits of month number ``month`` (of ``year``, or of every year)."""
    return visits(spark, root).where(in_month(month, year))


def filter_campaign_range(
    spark: SparkSession, root: str, start=CAMPAIGN_START, end=CAMPAIGN_END
) -> DataFrame:
    """Visits whose day lies in an inclusive date range."""
    return visits(spark, root).where(between(start, end))


def register_partition(spark: SparkSession, root: str, day=DAY, wh: Warehouse | None = None) -> DataFrame:
    """Write one day's visits, register its partitions twice (harmless), and
    list the registered partitions of that day: ``store_id, dt``."""
    wh = wh or session_warehouse(spark, "register_partition")
    d = as_date(day)
    written = write_visits(spark, wh, consolidate(parsed(spark, root), on_day(d)), on_day(d))
    register_partitions(spark, wh.visits_table, written)
    parts = spark.sql(f"SHOW PARTITIONS {wh.visits_table}")
    kv = F.split(F.col("partition"), "/")
    out = parts.select(
        F.regexp_replace(kv[0], "^store_id=", "").alias("store_text"),
        F.to_date(F.regexp_replace(kv[1], "^dt=", "")).alias("dt"),
    )
    # Partition names escape special characters as %XX; '+' is literal there.
    text = F.regexp_replace("store_text", r"\+", "%2B")
    store = F.reflect(F.lit("java.net.URLDecoder"), F.lit("decode"), text, F.lit("UTF-8"))
    return out.select(store.alias("store_id"), "dt").where(on_day(day))


def write_report(spark: SparkSession, root: str, day=DAY, stores=None, wh: Warehouse | None = None) -> DataFrame:
    """File the daily reports of ``day`` under store, report name and date, file
    them again (a rerun replaces them), and return what is filed."""
    wh = wh or session_warehouse(spark, "write_report")
    listed = store_list(spark, root, stores)
    d = as_date(day)
    # Computed once, filed twice.
    long = materialize(reports.daily_long(visits(spark, root), listed, d))
    reports.file_reports(spark, wh, long, listed, reports.DAILY_REPORTS, d)
    return reports.file_reports(spark, wh, long, listed, reports.DAILY_REPORTS, d)


def export_campaign(
    spark: SparkSession,
    root: str,
    store=CAMPAIGN_STORE,
    name=CAMPAIGN_NAME,
    start=CAMPAIGN_START,
    end=CAMPAIGN_END,
    wh: Warehouse | None = None,
) -> DataFrame:
    """Export a campaign's target and compare series as CSV with a header under
    store, campaign name and series, and return the exported rows as read back."""
    wh = wh or session_warehouse(spark, "export_campaign")
    v = visits(spark, root).where(F.col("store_id") == F.lit(store))
    return reports.campaign_report(spark, wh, v, store, name, camp.COMPARE_ALL, start, end)


# ---------------------------------------------------------------- further traffic views


def dwell_by_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean visit length per store and arrival hour over all history."""
    return traffic.dwell_by_arrival_hour(visits(spark, root))


def visit_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Returns per store by the number of days since the device's previous visit."""
    return loyalty.visit_gaps(visits(spark, root))


def occupancy_vs_scanners(spark: SparkSession, root: str) -> DataFrame:
    """Peak occupancy per store-day relative to the store's scanner count."""
    return occupancy.occupancy_per_scanner(visits(spark, root), read_table(spark, root, "stores"))


def chain_crossover(spark: SparkSession, root: str) -> DataFrame:
    """Devices of each chain also seen at another chain over all history."""
    return loyalty.chain_crossover(visits(spark, root), read_table(spark, root, "stores"))
