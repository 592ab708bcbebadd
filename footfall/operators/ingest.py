"""From raw sightings to parsed sightings and a quarantine.

Side-car rows (``src_path`` ending in 'metadata') are dropped first. Every other
row is either good (both times parse) or quarantined with the reason. Nothing
is dropped silently, and repeated rows are kept: repeats are a separate concern
(:func:`dedupe_sightings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import parse_wallclock
from footfall.sources.tables import SIGHTINGS, is_sidecar

RAW_COLUMNS = SIGHTINGS.fieldNames()


def classify_sightings(raw: DataFrame) -> DataFrame:
    """Non-side-car raw rows with both times parsed and a ``reason`` column.

    ``first_ts``/``last_ts`` are the parsed times; ``reason`` is null for good
    rows, else 'first_seen', 'last_seen' or 'both'.
    """
    df = raw.where(~is_sidecar("src_path"))
    df = df.withColumns(
        {"first_ts": parse_wallclock("first_seen"), "last_ts": parse_wallclock("last_seen")}
    )
    bad_first = F.col("first_ts").isNull()
    bad_last = F.col("last_ts").isNull()
    reason = (
        F.when(bad_first & bad_last, F.lit("both"))
        .when(bad_first, F.lit("first_seen"))
        .when(bad_last, F.lit("last_seen"))
    )
    return df.withColumn("reason", reason)


def parse_sightings(raw: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Good sightings with ``first_seen``/``last_seen`` as ``timestamp_ntz``.

    ``on_error='quarantine'`` (default) leaves bad rows out (see
    :func:`quarantine_sightings`); ``on_error='fail'`` raises on the first bad
    row instead, checking inside the same scan.
    """
    df = classify_sightings(raw)
    if on_error == "fail":
        df = df.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("unparseable sighting time in "), F.col("src_path"))),
            ),
        )
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return good_rows(df)


def good_rows(classified: DataFrame) -> DataFrame:
    """The good rows of :func:`classify_sightings`, with parsed times."""
    good = classified.where(F.col("reason").isNull())
    return good.select(
        "store_id",
        "mac",
        F.col("first_ts").alias("first_seen"),
        F.col("last_ts").alias("last_seen"),
        "power",
        "src_path",
        "received_at",
    )


def bad_rows(classified: DataFrame) -> DataFrame:
    """The quarantined rows of :func:`classify_sightings`: raw text kept, plus ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def quarantine_sightings(raw: DataFrame) -> DataFrame:
    """Non-side-car rows with at least one unparseable time, raw text kept, plus ``reason``."""
    return bad_rows(classify_sightings(raw))


def dedupe_sightings(raw: DataFrame) -> DataFrame:
    """One row per distinct sighting (store, mac, both raw times and power),
    keeping its earliest ``received_at`` and, among those, the smallest ``src_path``.

    A grouped ``min`` over a (received_at, src_path) struct: partial aggregation
    collapses repeats map-side, so a hot sighting never gathers in one task.
    """
    keys = ["store_id", "mac", "first_seen", "last_seen", "power"]
    first = F.min(F.struct("received_at", "src_path")).alias("first")
    out = raw.groupBy(*keys).agg(first)
    return out.select(
        *keys, F.col("first.src_path").alias("src_path"), F.col("first.received_at").alias("received_at")
    )

