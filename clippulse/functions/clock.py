"""Event time and date helpers. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    call_function,
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    when,
)

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS

# About 142,000 years: half the timestamp range, leaving headroom for streaming time arithmetic.
_MAX_EPOCH_MILLIS = 45 * 10**14


def event_time(millis_col: str = "ts") -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds; null if out of range."""
    in_range = col(millis_col).between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    epoch_seconds = call_function("div", col(millis_col), lit(1000))
    return when(in_range, timestamp_seconds(epoch_seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return (pmod(unix_seconds(timestamp), lit(_DAY_SECONDS)) / _HOUR_SECONDS).cast(
        "int"
    )


def get_ingest_dates(dates_col: str, lookback_days: int) -> Column:
    """Filter a post's landing dates to those on which a daily ingest would store it.

    Keeps the first date and each date more than ``lookback_days`` after the last one kept.
    """

    def accumulate(acc: Column, day: Column) -> Column:
        within_lookback = datediff(day, array_max(acc)) <= lookback_days
        return when(within_lookback, acc).otherwise(array_append(acc, day))

    return aggregate(sort_array(dates_col), array().cast("array<date>"), accumulate)


def seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return duration // timedelta(seconds=1)


def utc_now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return timestamp.astimezone(timezone.utc).date()


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    since_epoch = timestamp.astimezone(timezone.utc) - utc_midnight(date(1970, 1, 1))
    return since_epoch // timedelta(microseconds=1)
