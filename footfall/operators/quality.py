"""Data-quality checks on raw sightings, visits and the partition log.

These answer operational questions: how dirty is each store-day's upload,
what does a 03:00 daily run miss because rows arrive late, which addresses
are spelled several ways, which stores report on days they were closed or
not at all, and whether the partition log agrees with the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import normal_mac, parse_wallclock
from footfall.operators.traffic import daily_counts
from footfall.sources.tables import SIGHTINGS, is_sidecar

RAW_COLUMNS = SIGHTINGS.fieldNames()

# Time of day at which the daily run consolidates the previous day.
DAILY_RUN_TIME = "03:00:00"


def _run_cutoff(day: F.Column) -> F.Column:
    """The instant the daily run for ``day`` starts: 03:00 on the next day."""
    return F.to_timestamp_ntz(
        F.concat(F.date_add(day, 1).cast("string"), F.lit(" " + DAILY_RUN_TIME))
    )


def sighting_quality(raw: DataFrame) -> DataFrame:
    """Per store and day of the (parsed) first time, counts of rows, bad times,
    missing devices, overnight and reversed sightings, exact repeats and late
    arrivals. Rows with a bad time form the store's row with a null day.

    Rows are first grouped on all seven raw columns, which collapses repeats
    map-side and yields the distinct-row count used for ``repeats`` without a
    separate distinct aggregation.
    """
    df = raw.where(~is_sidecar("src_path"))
    copies = df.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    first = parse_wallclock("first_seen")
    last = parse_wallclock("last_seen")
    parsed_ok = first.isNotNull() & last.isNotNull()
    day = F.when(parsed_ok, F.to_date(first))
    c = F.col("copies")
    tagged = copies.select(
        "store_id",
        day.alias("day"),
        c,
        F.when(~parsed_ok, c).otherwise(0).alias("bad_time"),
        F.when(F.col("mac").isNull() | (F.col("mac") == ""), c).otherwise(0).alias("null_mac"),
        F.when(parsed_ok & (F.to_date(last) != F.to_date(first)), c).otherwise(0).alias("overnight"),
        F.when(parsed_ok & (last < first), c).otherwise(0).alias("reversed"),
        F.when(parsed_ok & (F.col("received_at") >= _run_cutoff(F.to_date(first))), c)
        .otherwise(0)
        .alias("late"),
    )
    out = tagged.groupBy("store_id", "day").agg(
        F.sum("copies").alias("rows"),
        F.sum("bad_time").alias("bad_time"),
        F.sum("null_mac").alias("null_mac"),
        F.sum("overnight").alias("overnight"),
        F.sum("reversed").alias("reversed"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.sum("late").alias("late"),
    )
    counts = ["rows", "bad_time", "null_mac", "overnight", "reversed", "repeats", "late"]
    return out.select("store_id", "day", *[F.col(k).cast("bigint").alias(k) for k in counts])


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """What a daily run at 03:00 misses, per store-day with late sightings:
    ``store_id, dt, rows, late_rows, missed_visits, changed_visits``.

    One aggregation per store, day and device computes both the full visit
    and the visit from on-time rows only (conditional min/max), so the two
    consolidations never need a join.
    """
    day = F.to_date("first_seen")
    same_day = parsed.where(day == F.to_date("last_seen")).withColumn("dt", day)
    on_time = F.col("received_at") < _run_cutoff(F.col("dt"))
    tagged = same_day.withColumn("on_time", on_time)
    per_visit = tagged.groupBy("store_id", "dt", "mac").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("on_time")).alias("late_rows"),
        F.count_if("on_time").alias("on_time_rows"),
        F.min("first_seen").alias("first_all"),
        F.max("last_seen").alias("last_all"),
        F.min("power").alias("power_all"),
        F.min(F.when(F.col("on_time"), F.col("first_seen"))).alias("first_on"),
        F.max(F.when(F.col("on_time"), F.col("last_seen"))).alias("last_on"),
        F.min(F.when(F.col("on_time"), F.col("power"))).alias("power_on"),
    )
    has_on_time = F.col("on_time_rows") > 0
    differs = (
        ~F.col("first_all").eqNullSafe(F.col("first_on"))
        | ~F.col("last_all").eqNullSafe(F.col("last_on"))
        | ~F.col("power_all").eqNullSafe(F.col("power_on"))
    )
    out = per_visit.groupBy("store_id", "dt").agg(
        F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
        F.count_if(~has_on_time).alias("missed_visits"),
        F.count_if(has_on_time & differs).alias("changed_visits"),
    )
    return out.select(
        "store_id",
        "dt",
        F.col("rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        "missed_visits",
        "changed_visits",
    )


def address_variants(raw: DataFrame) -> DataFrame:
    """Normal address forms held by two or more raw spellings, with the number
    of spellings and of sighting rows: ``normal_mac, variants, rows``."""
    df = raw.where(~is_sidecar("src_path") & F.col("mac").isNotNull())
    per_spelling = df.groupBy("mac").agg(F.count(F.lit(1)).alias("rows"))
    grouped = per_spelling.groupBy(normal_mac("mac").alias("normal_mac")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows")
    )
    return grouped.where(F.col("variants") >= 2).select(
        "normal_mac", "variants", F.col("rows").cast("bigint")
    )


def off_days_activity(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Store-days with visits under an unknown store id ('unknown'), before the
    store opened ('not_open') or from its closing day on ('closed')."""
    known = stores.select("store_id", "opened_on", "closed_on", F.lit(True).alias("known"))
    out = daily_counts(visits).join(known, "store_id", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown"))
        .when(F.col("dt") < F.col("opened_on"), F.lit("not_open"))
        .when(F.col("closed_on").isNotNull() & (F.col("dt") >= F.col("closed_on")), F.lit("closed"))
    )
    return out.select("store_id", "dt", reason.alias("reason"), "visits").where(
        F.col("reason").isNotNull()
    )


def coverage_gaps(
    visits: DataFrame, stores: DataFrame, first: _dt.date, last: _dt.date
) -> DataFrame:
    """Days from ``first`` to ``last`` on which a listed store was open and had
    no visit: ``store_id, dt``.

    Each listed store expands only its own open days within the range, and
    days with visits are removed with an anti-join on ``(store_id, dt)``.
    """
    lo, hi = F.lit(first), F.lit(last)
    open_from = F.greatest(F.col("opened_on"), lo)
    open_to = F.least(F.coalesce(F.date_sub("closed_on", 1), hi), hi)
    listed = stores.where(F.col("listed")).select("store_id", open_from.alias("a"), open_to.alias("b"))
    days = listed.where(F.col("a") <= F.col("b")).select(
        "store_id", F.explode(F.sequence("a", "b")).alias("dt")
    )
    seen = visits.select("store_id", "dt").distinct()
    return days.join(seen, ["store_id", "dt"], "left_anti")


def partition_status(visits: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile the partition log with the visit table per store-day:
    ``store_id, dt, visits, written, registered, status`` where status is
    'ok', 'unregistered', 'missing' or 'orphan' (logged but no visits)."""
    states = log.groupBy("store_id", "dt").agg(
        F.bool_or(F.col("state") == "written").alias("written"),
        F.bool_or(F.col("state") == "registered").alias("registered"),
    )
    out = daily_counts(visits).join(states, ["store_id", "dt"], "full")
    out = out.fillna({"visits": 0, "written": False, "registered": False})
    status = (
        F.when(F.col("visits") == 0, F.lit("orphan"))
        .when(F.col("registered"), F.lit("ok"))
        .when(F.col("written"), F.lit("unregistered"))
        .otherwise(F.lit("missing"))
    )
    return out.select("store_id", "dt", "visits", "written", "registered", status.alias("status"))
