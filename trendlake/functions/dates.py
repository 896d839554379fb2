"""Dates: validated as-of dates, event days and trailing-horizon bounds.

A horizon of N days ending on ``as_of`` is the half-open day range
``(as_of - N, as_of]``: the whole as-of day is inside, the day exactly N days
earlier is outside, and shorter horizons nest inside longer ones.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZONS = (7, 14, 28)

_ISO_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_day(value: str | dt.date) -> dt.date:
    """Validate a day given as ``datetime.date`` or ``YYYY-MM-DD`` text.

    Raises ``ValueError`` for malformed or impossible dates (``2024-02-30``,
    empty text) so a job can stop before it writes anything.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.fullmatch(value):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(value)


def day_start(day: dt.date) -> dt.datetime:
    """Midnight at the start of ``day`` as a wall-clock timestamp."""
    return dt.datetime(day.year, day.month, day.day)


def event_day(ts: str | Column = "_CreationDate") -> Column:
    """Calendar day of a wall-clock timestamp, as written (no time zone)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def in_days(df: DataFrame, first: dt.date, last: dt.date,
            ts: str = "_CreationDate", day: str = "date") -> DataFrame:
    """Rows whose event day lies in ``[first, last]``.

    On a day-partitioned table the filter is on the ``day`` column, which
    prunes whole folders.  Otherwise it is a range on the raw timestamp, so
    Parquet row groups outside the range are skipped by predicate pushdown;
    a filter on ``to_date(ts)`` could not be pushed.
    """
    if day in df.columns:
        return df.where((F.col(day) >= F.lit(first)) & (F.col(day) <= F.lit(last)))
    lo = F.lit(day_start(first)).cast("timestamp_ntz")
    hi = F.lit(day_start(last + dt.timedelta(days=1))).cast("timestamp_ntz")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def in_trailing_days(df: DataFrame, as_of: dt.date, days: int = 28,
                     ts: str = "_CreationDate", day: str = "date") -> DataFrame:
    """Rows whose event day lies in ``(as_of - days, as_of]``."""
    return in_days(df, as_of - dt.timedelta(days=days - 1), as_of, ts=ts, day=day)


def with_event_date(df: DataFrame, ts: str = "_CreationDate", name: str = "date") -> DataFrame:
    """Add the calendar day of each event (null when the timestamp is null)."""
    if name in df.columns:
        return df
    return df.withColumn(name, event_day(ts))


def horizon_start(as_of: dt.date, days: int) -> Column:
    """Exclusive lower bound of an N-day horizon ending on ``as_of``."""
    return F.date_sub(F.lit(as_of), days)


def horizon_flag(day: Column, as_of: dt.date, days: int) -> Column:
    """True when ``day`` falls after the exclusive start of the horizon."""
    return day > horizon_start(as_of, days)


def days_in(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day of the inclusive range (empty when ``end < start``)."""
    n = (end - start).days + 1
    return [start + dt.timedelta(days=i) for i in range(max(n, 0))]


def event_instant(ts: str | Column = "_CreationDate") -> Column:
    """A wall-clock timestamp as the instant with the same UTC reading.

    Streaming watermarks need an instant (``TIMESTAMP``); converting through
    microseconds since the epoch keeps the result independent of the
    session time zone, so day windows on it are the written calendar days.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col))


def instant_day(instant: str | Column) -> Column:
    """Calendar day (UTC reading) of an instant made by ``event_instant``."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))
