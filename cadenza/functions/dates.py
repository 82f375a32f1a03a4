"""Calendar arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _day_and_time(ts: Column) -> Column:
    """Day of month and time of day folded into one comparable number (microseconds)."""
    return (F.dayofmonth(ts).cast("long") * F.lit(_MICROS_PER_DAY)
            + F.timestamp_diff("MICROSECOND", F.date_trunc("day", ts), ts))


def complete_months(start: Column, end: Column) -> Column:
    """Complete months elapsed from ``start`` to ``end`` (``start <= end``).

    Twelve times the year difference plus the month difference, less one when
    the end's day and time of day fall before the start's.  So 31 January to
    29 February is 0 months and 31 January 09:00 to 1 March 00:00 is 1, which
    Spark's ``timestamp_diff('MONTH', ...)`` counts as 0.  Null when either is null.
    """
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (months - F.when(_day_and_time(end) < _day_and_time(start), 1).otherwise(0)).cast("long")


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days between the dates of two timestamps, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def complete_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``."""
    return F.timestamp_diff("HOUR", start, end).cast("long")


def complete_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``."""
    return F.timestamp_diff("DAY", start, end).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``, as a DATE."""
    return F.trunc(F.to_date(ts), "month")
