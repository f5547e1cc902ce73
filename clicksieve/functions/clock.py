"""Arithmetic on timezone-naive (TIMESTAMP_NTZ) click timestamps.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert naive timestamps through the session
time zone, which shifts values that fall in a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, unix_micros

HOUR_SECONDS = 3600


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(_epoch(), timestamp)


def time_slot(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor(epoch_seconds(timestamp) / bucket_seconds)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of the hour."""
    return _epoch() + expr("INTERVAL 1 HOUR") * time_slot(timestamp, HOUR_SECONDS)


def format_timestamp(timestamp: Column) -> Column:
    """Format a second-precision timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return timestamp.cast("string")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
