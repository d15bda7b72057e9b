"""Timestamp parsing, UTC date conversion and date arithmetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECONDS_PER_DAY = 86_400

# Sentinel `valid_to` value for the current version of a record.
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)

# ISO 8601 with milliseconds and `Z` or an offset, as in 2024-05-04T09:27:43.000+02:00.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})\z"
)


def timestamp_literal(value: datetime | date) -> Column:
    """Create a timestamp literal. Dates are interpreted as midnight UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min, UTC)
    return timestamp_micros(lit((value - EPOCH) // MICROSECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def start_of_utc_day(day: Column) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would be subject to DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days from `start` to `end`."""
    return datediff(utc_date(end), utc_date(start))


def is_end_of_time(valid_to: str) -> Column:
    """Check whether `valid_to` is the `END_OF_TIME` sentinel that marks a current version. False for null."""
    return col(valid_to).eqNullSafe(timestamp_literal(END_OF_TIME))


def parse_iso_timestamp(column: str) -> Column:
    """Parse strings matching `ISO_TIMESTAMP_PATTERN`, returning null for other formats and invalid dates."""
    return when(
        col(column).rlike(ISO_TIMESTAMP_PATTERN), col(column).try_cast("timestamp")
    )
