"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex fragments for an ISO-8601 timestamp.
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows, watermarks and triggers."""
    return f"{duration.total_seconds():f} seconds"


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of `day` in UTC."""
    return lit(datetime.combine(day, time(), UTC))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned window of length `duration` containing `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def window_start_from_index(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the epoch-aligned window with the given index."""
    return timestamp_micros(index.cast("bigint") * to_micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window of length `duration`."""
    return window_start_from_index(slot(timestamp, duration), duration)


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` of elapsed time to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def is_on_epoch_days(timestamp: str, days: Sequence[int]) -> Column:
    """Return true where `timestamp` falls on one of `days`, given as UTC days since the epoch.

    Unlike Python dates, epoch days cover every timestamp a producer can send. The additional
    range predicate lets Parquet skip row groups.
    """
    if not days:
        return lit(False)
    start, end = (
        window_start_from_index(lit(day), DAY) for day in (min(days), max(days) + 1)
    )
    return col(timestamp).between(start, end) & slot(timestamp, DAY).isin(*days)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(slot(timestamp, HOUR), lit(24)).cast("int")


def watermark_cutoff(max_event_time: Column, delay: timedelta) -> Column:
    """Return the watermark for `max_event_time`. Spark tracks it at millisecond precision."""
    return shift_time(floor_time(max_event_time, MILLISECOND), -delay)


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no zone; null for other input.

    A plain cast would also accept bare years and times of day, and would default to the session
    time zone, so the format is validated and normalised first.
    """
    normalised = (
        when(
            text.rlike(rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_HOUR_MINUTE_PATTERN}\z"), concat(text, lit(":00Z"))
        )
        .when(
            text.rlike(rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00"),
        )
    )
    return normalised.try_cast("timestamp")
