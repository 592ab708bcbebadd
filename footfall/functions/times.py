"""Column expressions for scanner times.

Scanner times are store wall-clock text with no zone. Every expression here
works on ``timestamp_ntz`` values and builds results from their fields, so a
session time zone (including one with daylight saving) never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a time text: space, tab, CR and LF.
TIME_PADDING = " \t\r\n"
# The only accepted time layout: 'yyyy-MM-dd HH:mm:ss'.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_padding(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(_col(c), F.lit(TIME_PADDING))


def parse_wallclock(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to ``timestamp_ntz``; null when the text
    is null, has another shape, or names no real time (2024-02-30, hour 25)."""
    s = strip_padding(c)
    return F.when(s.rlike(TIME_SHAPE), s.try_cast("timestamp_ntz"))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def minute_start(ts: Column | str) -> Column:
    """Start of the clock minute holding ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0)
    )


def slot_start(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-long slot of the hour holding ``ts``
    (``minutes`` must divide 60)."""
    t = _col(ts)
    m = F.minute(t)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), m - m % minutes, F.lit(0)
    )


def ten_minute_label(ts: Column | str) -> Column:
    """'HH:MM' label of the ten-minute slot of the day (14:37 gives '14:30')."""
    t = _col(ts)
    m = F.minute(t)
    return F.format_string("%02d:%02d", F.hour(t), m - m % 10)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when reversed)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Visit length: seconds between the two times divided by 60 and
    truncated toward zero, so 10:00:50 to 10:01:10 is 0 and reversed
    visits give zero or negative lengths."""
    secs = seconds_between(start, end)
    return F.when(secs >= 0, F.floor(secs / 60)).otherwise(-F.floor(-secs / 60)).cast("bigint")


def monday_of(d: Column | str) -> Column:
    """The Monday on or before date ``d``."""
    return F.trunc(_col(d), "week")


def sunday_of(d: Column | str) -> Column:
    """The Sunday on or before date ``d`` (weeks running Sunday to Saturday)."""
    c = _col(d)
    return F.date_sub(c, F.dayofweek(c) - 1)


def month_start(d: Column | str) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(_col(d), "month")


def iso_weekday(d: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_col(d)) + 1
