"""Report periods as predicates on the visit day ``dt``.

Every period is a predicate on ``dt`` (never on a parsed time), so on the
stored visit table it prunes partitions, and on a consolidation it is pushed
below the shuffle. Dates are passed as typed literals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | _dt.date) -> _dt.date:
    """A ``datetime.date`` from a date or 'yyyy-MM-dd' text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def on_day(day: str | _dt.date) -> Column:
    """Visits of one day."""
    return F.col("dt") == F.lit(as_date(day))


def between(start: str | _dt.date, end: str | _dt.date) -> Column:
    """Visits from ``start`` to ``end``, both included (none when start > end)."""
    return F.col("dt").between(F.lit(as_date(start)), F.lit(as_date(end)))


def week_before(run_date: str | _dt.date) -> tuple[_dt.date, _dt.date]:
    """The seven days before ``run_date``: run_date - 7 to run_date - 1."""
    r = as_date(run_date)
    return r - _dt.timedelta(days=7), r - _dt.timedelta(days=1)


def in_week_before(run_date: str | _dt.date) -> Column:
    """Visits of the seven days before ``run_date``; the run date itself is excluded."""
    start, end = week_before(run_date)
    return between(start, end)


def in_month(month: int, year: int | None = None) -> Column:
    """Visits in calendar month ``month``; of every year unless ``year`` is given."""
    cond = F.month("dt") == F.lit(int(month))
    if year is not None:
        cond = cond & (F.year("dt") == F.lit(int(year)))
    return cond


def month_bounds(day: str | _dt.date) -> tuple[_dt.date, _dt.date]:
    """First and last day of the month holding ``day``."""
    d = as_date(day)
    first = d.replace(day=1)
    nxt = (first + _dt.timedelta(days=32)).replace(day=1)
    return first, nxt - _dt.timedelta(days=1)
