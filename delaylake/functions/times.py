"""UTC date and time expressions, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return F.floor(F.unix_micros(timestamp) / to_microseconds(interval))


def time_bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the start of the time bucket containing the timestamp."""
    return F.timestamp_micros(
        time_bucket_index(timestamp, interval) * to_microseconds(interval)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time between two timestamps in the given unit, including fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_microseconds(unit)


def month_index(date_col: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)
