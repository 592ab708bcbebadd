"""Presence over time: peak occupancy, quarter-hour occupancy and sessions.

Occupancy is computed as a sweep: every visit contributes +1 where it starts
and -1 just after it ends, the contributions are summed per store and instant
(map-side, so the input size no longer matters), and a running sum over the
time-ordered sums gives the number present. A window then sees at most one
row per distinct instant of a store-day, not one row per visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import hour_start, minute_start, slot_start


def _present(visits: DataFrame) -> DataFrame:
    """Visits with an address that are present at some instant (end not before start)."""
    return visits.where(F.col("mac").isNotNull() & (F.col("last_seen") >= F.col("first_seen")))


def edges(df: DataFrame, keys: list[str], enter, leave, name: str) -> DataFrame:
    """+1 at ``enter`` and -1 at ``leave`` for every row, as ``keys``, ``name``,
    ``delta``; both come out of one pass over ``df``."""
    pair = F.array(
        F.struct(enter.alias(name), F.lit(1).alias("delta")),
        F.struct(leave.alias(name), F.lit(-1).alias("delta")),
    )
    return df.select(*keys, F.explode(pair).alias("e")).select(*keys, f"e.{name}", "e.delta")


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """Largest number of visits present at one instant per store-day, and the
    first instant reaching it: ``store_id, dt, peak, peak_at``.

    Times have whole seconds and both ends count, so a visit leaves at
    ``last_seen + 1 second``; two visits touching at one second overlap.
    """
    v = _present(visits)
    leave = F.col("last_seen") + F.expr("INTERVAL 1 SECOND")
    steps = edges(v, ["store_id", "dt"], F.col("first_seen"), leave, "t")
    per_instant = steps.groupBy("store_id", "dt", "t").agg(F.sum("delta").alias("delta"))
    run = Window.partitionBy("store_id", "dt").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    level = per_instant.withColumn("present", F.sum("delta").over(run))
    best = level.groupBy("store_id", "dt").agg(
        F.min(F.struct((-F.col("present")).alias("neg"), F.col("t"))).alias("best")
    )
    return best.select(
        "store_id",
        "dt",
        (-F.col("best.neg")).cast("bigint").alias("peak"),
        F.col("best.t").alias("peak_at"),
    )


def occupancy_by_slot(visits: DataFrame, minutes: int = 15) -> DataFrame:
    """Devices present in each store during every ``minutes``-long slot:
    ``store_id, slot, devices`` for slots overlapped by at least one visit.

    A visit overlaps the slots from the one holding ``first_seen`` to the one
    holding ``last_seen``. Slot counts come from a running sum of +1/-1 slot
    edges per store; only runs with devices present are expanded to their
    slots, so the expansion is the size of the output. A visit lies inside one
    day and the visit table has one visit per store, day and device, so
    visits counted in a slot are distinct devices.
    """
    step = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    v = _present(visits)
    first = slot_start("first_seen", minutes)
    after_last = slot_start("last_seen", minutes) + step
    steps = edges(v, ["store_id"], first, after_last, "slot")
    per_slot = steps.groupBy("store_id", "slot").agg(F.sum("delta").alias("delta"))
    order = Window.partitionBy("store_id").orderBy("slot")
    level = per_slot.select(
        "store_id",
        "slot",
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("devices"),
        F.lead("slot").over(order).alias("next_slot"),
    )
    runs = level.where((F.col("devices") > 0) & F.col("next_slot").isNotNull())
    slots = F.explode(F.sequence(F.col("slot"), F.col("next_slot") - step, step))
    return runs.select("store_id", slots.alias("slot"), F.col("devices").cast("bigint"))


def gap_sessions(df: DataFrame, keys: list[str], gap: F.Column) -> DataFrame:
    """Label intervals (``start``, ``end``) into gap-separated sessions per ``keys``.

    Ordered by start, an interval opens a new session when it starts more than
    ``gap`` after the latest end so far; that latest end always belongs to the
    current session, because a new session starts after every earlier end.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    latest = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(latest.isNull() | (F.col("start") > latest + gap), 1).otherwise(0)
    flagged = df.withColumn("opens", opens)
    return flagged.withColumn(
        "session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def _merge_pieces(pieces: DataFrame, keys: list[str], gap: F.Column) -> DataFrame:
    """Merge session pieces (``start``, ``end``, ``sightings``, ``power``) per
    ``keys`` with the gap rule."""
    labelled = gap_sessions(pieces, keys, gap)
    return labelled.groupBy(*keys, "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("sightings").alias("sightings"),
        F.min("power").alias("power"),
    ).drop("session")


def sessionize(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each device's sightings into sessions separated by idle gaps
    longer than ``gap_minutes``: ``store_id, mac, session_start, session_end,
    sightings, power``. Sessions may cross midnight.

    Repeated sightings are collapsed first. Sessions are then built in three
    passes that apply the same gap rule: within each device's clock minute of
    arrival, across the minute pieces of each clock hour, and across the hour
    pieces of the device. Merging whole sessions gives the same result as
    merging their sightings, so a device with very many sightings (such as a
    placeholder address in a very busy store) is spread over one task per
    minute, and the last pass sees at most one piece per hour it was present.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    s = parsed.where(F.col("mac").isNotNull() & (F.col("last_seen") >= F.col("first_seen")))
    distinct = s.select(
        "store_id",
        "mac",
        F.col("first_seen").alias("start"),
        F.col("last_seen").alias("end"),
        "power",
    ).distinct()
    pieces = distinct.withColumns(
        {"sightings": F.lit(1).cast("bigint"), "minute": minute_start("start"), "hour": hour_start("start")}
    )
    by_minute = _merge_pieces(pieces, ["store_id", "mac", "hour", "minute"], gap)
    by_hour = _merge_pieces(by_minute, ["store_id", "mac", "hour"], gap)
    out = _merge_pieces(by_hour, ["store_id", "mac"], gap)
    return out.select(
        "store_id",
        "mac",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        F.col("sightings").cast("bigint"),
        "power",
    )


def occupancy_per_scanner(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Peak occupancy of each store-day against the store's installed scanners:
    ``store_id, dt, peak, scanner_count, per_scanner`` (null per-scanner value
    when the count is 0 or unknown). Stores missing from ``stores`` are left out."""
    peaks = peak_occupancy(visits)
    scanners = stores.select("store_id", "scanner_count")
    out = peaks.join(scanners, "store_id")
    per = F.when(F.col("scanner_count") > 0, F.col("peak") / F.col("scanner_count"))
    return out.select("store_id", "dt", "peak", "scanner_count", per.alias("per_scanner"))
