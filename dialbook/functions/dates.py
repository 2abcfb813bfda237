"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, unaffected by DST transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def gap_exceeds(end: Column | str, duration: timedelta, start: Column | str) -> Column:
    """Return whether the elapsed time from ``start`` to ``end`` exceeds ``duration``."""
    return elapsed_micros(start, end) > to_micros(duration)
