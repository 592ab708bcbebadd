"""Consolidation: parsed sightings to visits.

A visit is one row per store, device (``mac``, compared exactly; null is one
group) and day: the earliest start, the latest end and the smallest non-null
power of the device's sightings that start and end on that day. A
sighting that crosses midnight belongs to no day, and gaps never split a visit.

The consolidation is one grouped aggregation with map-side partial
aggregation, so repeated deliveries and a hot placeholder address are
collapsed before the shuffle. Period predicates on ``dt`` written after
:func:`consolidate` are pushed below the aggregation by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VISIT_COLUMNS = ["store_id", "dt", "mac", "first_seen", "last_seen", "power"]


def same_day(parsed: DataFrame) -> DataFrame:
    """Parsed sightings that start and end on one day, with that day as ``dt``."""
    day = F.to_date("first_seen")
    return parsed.where(day == F.to_date("last_seen")).withColumn("dt", day)


def consolidate(parsed: DataFrame, days: Column | None = None) -> DataFrame:
    """Visits from parsed sightings, optionally only for days matching ``days``
    (a predicate on ``dt``), applied before the shuffle."""
    df = same_day(parsed)
    if days is not None:
        df = df.where(days)
    return df.groupBy("store_id", "dt", "mac").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("power").alias("power"),
    ).select(*VISIT_COLUMNS)


def merge_visits(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Two visit tables merged key by key (a null mac is one key): earliest start, latest end
    and smallest non-null power of the two.

    ``change`` is 'insert' for a visit that ``stored`` lacks, 'update' where ``fresh`` changed
    its values, else null. One aggregation gives both the merged and the former values.
    """
    values = {"first_seen": F.min, "last_seen": F.max, "power": F.min}
    both = stored.select(*VISIT_COLUMNS, F.lit(True).alias("known")).unionByName(
        fresh.select(*VISIT_COLUMNS, F.lit(False).alias("known"))
    )
    merged = both.groupBy("store_id", "dt", "mac").agg(
        *(least(c).alias(c) for c, least in values.items()),
        *(least(F.when(F.col("known"), F.col(c))).alias(f"former_{c}") for c, least in values.items()),
        F.max("known").alias("known"),
    )
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"former_{c}"))
    change = F.when(~F.col("known"), "insert").when(~same, "update")
    return merged.select(*VISIT_COLUMNS, change.alias("change"))
