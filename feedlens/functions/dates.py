"""Calendar helpers. Days are UTC calendar days of ``event_time``.

The UTC day is computed from epoch seconds, so it does not depend on the
session time zone. Date windows are expressed as half-open ranges on the raw
timestamp, which Spark pushes down to the Parquet scan as row-group filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def as_instant(value) -> dt.datetime:
    """A timezone-aware instant; naive values and strings are taken as UTC."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return utc_midnight(value)
    parsed = dt.datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def utc_date(ts) -> Column:
    """UTC calendar day of a timestamp column, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(col) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def in_days(ts, start, end) -> Column:
    """``ts`` falls on a UTC day from ``start`` to ``end``, both included."""
    col = F.col(ts) if isinstance(ts, str) else ts
    lo = utc_midnight(start)
    hi = utc_midnight(as_date(end) + dt.timedelta(days=1))
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def day_before(day, days: int = 1) -> dt.date:
    return as_date(day) - dt.timedelta(days=days)


def days_between(start, end) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
