"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Spark's `date_trunc`, `timestampdiff` and `unix_micros` first convert TIMESTAMP_NTZ values to the
session time zone, which shifts times in a DST gap. These functions avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with seconds. Group 1 is the local time and group 2 the UTC offset, if any.
_LOCAL_TIME_PATTERN = (
    r"(?:19|2\d)\d\d-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ZONED_TIME_PATTERN = rf"\A({_LOCAL_TIME_PATTERN})(?:Z|({_OFFSET_PATTERN}))?\z"


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def month_start(timestamp: str) -> Column:
    return F.expr(f"trunc(CAST({timestamp} AS date), 'month')")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.expr(f"trunc(CAST({timestamp} AS date), 'week')")


def hour_start(timestamp: str) -> Column:
    midnight = f"CAST(CAST({timestamp} AS date) AS timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")


def microseconds_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def subtract_interval(
    timestamp: Column, days: Column | int, seconds: Column | int
) -> Column:
    """Subtract days and seconds from a timestamp, treating each day as 86,400 seconds."""
    return timestamp - F.make_dt_interval(days=F.lit(days), secs=F.lit(seconds))


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 string to UTC. Return null unless the whole string is a valid timestamp.

    Spark's cast is too lenient for unvalidated input: it trims whitespace and accepts date-only
    strings. Values without an offset are assumed to be UTC.
    """
    local_time = F.regexp_extract(text, _ZONED_TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = F.rpad(F.regexp_extract(text, _ZONED_TIME_PATTERN, 2), 6, "+00:00")
    return local_time - offset.cast("interval hour to minute")
