"""Parse, format and bucket timestamps in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    right,
    rtrim,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Timestamp format sent by providers and publishers.
DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp, defaulting to UTC. Return null for other formats or invalid dates.

    The format is validated first because Spark's cast also accepts partial values such as ``2024``.
    The offset is subtracted manually because the cast rejects offsets beyond 18 hours.
    """
    offset_length = len("+00:00")
    local_text = left(text, length(text) - offset_length)
    offset = right(text, lit(offset_length)).try_cast("interval hour to minute")

    def parse_as_utc(naive_text: Column) -> Column:
        return concat(naive_text, lit("Z")).try_cast("timestamp")

    return when(
        text.rlike(rf"{DATETIME_PATTERN}Z?\z"), parse_as_utc(rtrim(text, lit("Z")))
    ).when(
        text.rlike(rf"{DATETIME_PATTERN}{UTC_OFFSET_PATTERN}\z"),
        parse_as_utc(local_text) - offset,
    )


def format_time(instant: Column) -> Column:
    """Format ``instant`` in UTC with microseconds and no zone suffix, preserving nulls.

    Uses ``to_csv``, which accepts a time zone, because ``date_format`` always uses the session's.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return when(instant.isNotNull(), to_csv(struct(instant), options))


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` from the epoch to ``instant``."""
    return floor(unix_seconds(instant) / period_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``, aliased as ``utc_day``."""
    epoch_day = period_number(instant, SECONDS_PER_DAY).cast("int")
    return date_from_unix_date(epoch_day).alias("utc_day")


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time(), UTC)


def is_on_day(instant: str, day: date) -> Column:
    """Return whether ``instant`` is on the UTC ``day``, using a range to allow Parquet pushdown."""
    return (col(instant) >= utc_midnight(day)) & (
        col(instant) < utc_midnight(day + timedelta(days=1))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down without floating-point arithmetic."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))
