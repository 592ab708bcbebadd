"""Device loyalty and reach over the visit table.

These functions follow devices across days and stores: moving-window reach,
first and returning visits, cohorts, frequency, persistent devices, top
devices and the store-to-store overlap matrix. Null addresses are left out
throughout, and addresses compare exactly.

Per-device windows are partitioned by ``(store_id, mac)``; because the visit
table has one row per store, day and device, such a partition holds at most
one row per calendar day, even for a placeholder address that is in every
store every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import month_start, monday_of, whole_minutes
from footfall.operators.metrics import only_stores


def _devices(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("mac").isNotNull())


def rolling_unique(visits: DataFrame, days: int = 7) -> DataFrame:
    """Exact distinct devices per store over the ``days`` days ending on each
    day that has a non-null visit: ``store_id, dt, devices``.

    Each device-visit covers the window ends from its day up to (not
    including) the earlier of its day + ``days`` and the device's next visit
    day, so a device's coverage intervals never overlap. The reach on a day is
    then a running sum of +1/-1 interval ends per store: no visit is copied
    once per window day, and no distinct aggregation is needed.
    """
    v = _devices(visits).select("store_id", "mac", "dt")
    w = Window.partitionBy("store_id", "mac").orderBy("dt")
    nxt = F.lead("dt").over(w)
    stop = F.least(F.date_add("dt", int(days)), F.coalesce(nxt, F.date_add("dt", int(days))))
    # Both ends of each span come out of one pass over the visits.
    ends = F.array(
        F.struct(F.col("dt").alias("day"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("stop").alias("day"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )
    spans = v.withColumn("stop", stop)
    edges = spans.select("store_id", F.explode(ends).alias("e")).select("store_id", "e.*")
    per_day = edges.groupBy("store_id", "day").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    run = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    covered = per_day.withColumn("devices", F.sum(F.col("up") - F.col("down")).over(run))
    return covered.where(F.col("up") > 0).select(
        "store_id", F.col("day").alias("dt"), F.col("devices").cast("bigint")
    )


def new_vs_returning(visits: DataFrame) -> DataFrame:
    """Per store-day, devices on their first day at the store and devices seen
    there before: ``store_id, dt, new_devices, returning_devices``."""
    v = _devices(visits).select("store_id", "mac", "dt")
    first = F.min("dt").over(Window.partitionBy("store_id", "mac"))
    tagged = v.withColumn("is_new", F.col("dt") == first)
    return tagged.groupBy("store_id", "dt").agg(
        F.count_if("is_new").alias("new_devices"),
        F.count_if(~F.col("is_new")).alias("returning_devices"),
    )


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Devices of each first-visit week (Monday-based) that visit the store again
    ``weeks_after`` weeks later: ``store_id, cohort_week, weeks_after, devices, cohort_size``."""
    v = _devices(visits).select("store_id", "mac", monday_of("dt").alias("week"))
    cohort = F.min("week").over(Window.partitionBy("store_id", "mac"))
    active = v.distinct().withColumn("cohort_week", cohort)
    weeks_after = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("store_id", "cohort_week", weeks_after.alias("weeks_after")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("devices"))).over(
        Window.partitionBy("store_id", "cohort_week")
    )
    return counts.withColumn("cohort_size", size).select(
        "store_id", "cohort_week", "weeks_after", "devices", "cohort_size"
    )


def store_reach(visits: DataFrame) -> DataFrame:
    """How many devices were seen in exactly n distinct stores: ``stores, devices``."""
    per_device = (
        _devices(visits)
        .select("store_id", "mac")
        .distinct()
        .groupBy("mac")
        .agg(F.count(F.lit(1)).alias("stores"))
    )
    return per_device.groupBy("stores").agg(F.count(F.lit(1)).alias("devices"))


def frequency_distribution(visits: DataFrame) -> DataFrame:
    """Per store and month, how many devices had exactly n visits (days):
    ``store_id, month, n, devices``."""
    per_device = (
        _devices(visits)
        .groupBy("store_id", month_start("dt").alias("month"), "mac")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_device.groupBy("store_id", "month", "n").agg(F.count(F.lit(1)).alias("devices"))


def persistent_devices(visits: DataFrame, share: float = 0.5, min_days: int = 14) -> DataFrame:
    """Devices seen on at least ``min_days`` days and at least ``share`` of the
    store's active days (days with an addressed visit): ``store_id, mac, days, share``.

    Per device the visit days are counted; per store the active days are the
    distinct days over its devices' rows, counted with a window over the
    (store, day) pairs, so the visits are read once.
    """
    v = _devices(visits).select("store_id", "dt", "mac")
    per_day = v.groupBy("store_id", "dt").agg(F.count(F.lit(1)).alias("n"))
    per_device = v.groupBy("store_id", "mac").agg(F.count(F.lit(1)).alias("days"))
    active = per_day.groupBy("store_id").agg(F.count(F.lit(1)).alias("active_days"))
    out = per_device.join(active, "store_id")
    keep = (F.col("days") >= F.lit(int(min_days))) & (
        F.col("days") >= F.lit(float(share)) * F.col("active_days")
    )
    return out.where(keep).select(
        "store_id", "mac", "days", (F.col("days") / F.col("active_days")).alias("share")
    )


def top_devices(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most visit days per store (ties: smaller mac),
    with their total whole-minute visit length: ``store_id, rank, mac, days, minutes``.

    The row-number filter lets Spark keep only the top ``k`` of each store in
    every task before the shuffle, so a store with many devices never sorts
    them all in one place.
    """
    per_device = _devices(visits).groupBy("store_id", "mac").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(whole_minutes("first_seen", "last_seen")).alias("minutes"),
    )
    w = Window.partitionBy("store_id").orderBy(F.col("days").desc(), F.col("mac").asc())
    ranked = per_device.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= int(k)).select(
        "store_id", F.col("rank").cast("int"), "mac", "days", F.col("minutes").cast("bigint")
    )


def store_sets(visits: DataFrame, stores: list[str] | None = None) -> DataFrame:
    """Devices grouped by the exact set of stores they were seen in:
    ``stores`` (sorted array, two or more stores) and ``devices``.

    A device's set holds at most one entry per store, and identical sets are
    collapsed before any pairs are formed, so the pair expansion in
    :func:`overlap_matrix` is bounded by the number of distinct sets times the
    square of the store count, independent of how many devices share a set.
    """
    v = _devices(visits)
    if stores is not None:
        v = only_stores(v, stores)
    per_device = v.groupBy("mac").agg(F.array_sort(F.collect_set("store_id")).alias("stores"))
    return (
        per_device.where(F.size("stores") > 1)
        .groupBy("stores")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def overlap_matrix(visits: DataFrame, stores: list[str] | None = None) -> DataFrame:
    """Distinct devices shared by each ordered pair of different stores:
    ``store_a, store_b, shared_devices`` (only pairs sharing at least one).

    A set seen at many stores (an address present everywhere) expands to the
    square of its size; its first-level rows are spread over tasks by
    ``store_a`` before the second expansion, so no single task produces all
    of its pairs.
    """
    sets = store_sets(visits, stores)
    a = sets.select("stores", "devices", F.explode("stores").alias("store_a")).repartition("store_a")
    pairs = a.select("store_a", "devices", F.explode("stores").alias("store_b")).where(
        F.col("store_a") != F.col("store_b")
    )
    return pairs.groupBy("store_a", "store_b").agg(F.sum("devices").cast("bigint").alias("shared_devices"))


def visit_gaps(visits: DataFrame) -> DataFrame:
    """Days between consecutive visits of the same device to the same store:
    ``store_id, gap_days, returns`` counts, per store, how many returns came
    that many days after the previous visit (null mac left out)."""
    v = _devices(visits).select("store_id", "mac", "dt")
    prev = F.lag("dt").over(Window.partitionBy("store_id", "mac").orderBy("dt"))
    gaps = v.select("store_id", F.datediff("dt", prev).alias("gap_days")).where(
        F.col("gap_days").isNotNull()
    )
    return gaps.groupBy("store_id", "gap_days").agg(F.count(F.lit(1)).alias("returns")).select(
        "store_id", F.col("gap_days").cast("int"), "returns"
    )


def chain_crossover(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct devices of each chain also seen at another chain over all
    history: ``chain, devices, shared_devices``. Independent stores (null chain)
    form one group; stores missing from ``stores`` are left out.

    Devices are grouped by address with the set of chains they visited, which
    holds at most one entry per chain."""
    keyed = stores.select("store_id", F.coalesce("chain", F.lit("")).alias("chain_key"))
    per_device = (
        _devices(visits)
        .join(keyed, "store_id")
        .groupBy("mac")
        .agg(F.collect_set("chain_key").alias("chains"))
    )
    tagged = per_device.select(F.explode("chains").alias("chain_key"), (F.size("chains") > 1).alias("shared"))
    out = tagged.groupBy("chain_key").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if("shared").alias("shared_devices")
    )
    return out.select(
        F.when(F.col("chain_key") == "", F.lit(None)).otherwise(F.col("chain_key")).alias("chain"),
        "devices",
        "shared_devices",
    )
