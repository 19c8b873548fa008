"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR


def utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def parse_iso_time(text: Column | str) -> Column:
    """Read a time like `2024-01-31T12:00:00Z`; anything else gives null."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def period_start(timestamp: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the first day of its UTC `month`, `quarter` or `year`."""
    return F.trunc(utc_date(timestamp), unit)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from `start` to `end` in seconds, rounded down."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))
