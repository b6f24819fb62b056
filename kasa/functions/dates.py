"""Calendar expressions.

All of them are native Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The portfolio is kept in Turkish lira and "today" is the calendar day in
# Istanbul.
DEFAULT_ZONE = "Europe/Istanbul"
# Default valuation day of the jobs, so results are repeatable.
DEFAULT_AS_OF = dt.date(2022, 1, 10)

_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_bounds(as_of) -> tuple[dt.date, dt.date]:
    """Reporting window of a run: 1 January of the previous year to as_of."""
    end = as_date(as_of)
    return dt.date(end.year - 1, 1, 1), end


def previous_year_start(day: Column) -> Column:
    """1 January of the year before ``day``."""
    return F.make_date(F.year(day) - 1, F.lit(1), F.lit(1))


def local_date(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar day of an instant in ``zone``, whatever the session time zone.

    The instant is rebuilt as a UTC wall-clock value from its epoch
    microseconds, then converted to the wall clock of ``zone``.
    """
    utc_wall = F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall).cast("date")


def local_midnight_utc(day: dt.date, zone: str = DEFAULT_ZONE) -> dt.datetime:
    """The UTC instant at which ``day`` starts in ``zone`` (a Python value)."""
    from zoneinfo import ZoneInfo
    start = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
    return start.astimezone(dt.timezone.utc)


def days_between(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty when reversed."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>"))


def parse_ymd(text: Column) -> Column:
    """Read year-month-day text with one- or two-digit month and day.

    NULL unless the text has exactly that shape and names a real date.
    """
    return F.when(text.rlike(_YMD), F.try_to_date(text, "yyyy-M-d"))
