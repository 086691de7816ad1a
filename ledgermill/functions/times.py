"""Date and time expressions for timestamps, in UTC unless a time zone is specified."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp, rounded down."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp. Midnight belongs to the day it starts."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), lit(24))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def day_key(timestamp: Column | str) -> Column:
    """Format the UTC date as YYYYMMDD."""
    return replace(utc_day(timestamp).cast("string"), lit("-"))


def format_local_time(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format the timestamp as YYYY-MM-DD HH:MM:SS in `time_zone`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
