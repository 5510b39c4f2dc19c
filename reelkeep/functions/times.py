"""Time expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from reelkeep.functions.numbers import floor_divide

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    rf"^(?!0000)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]++)?)"
    rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)

# Epoch seconds for the first second of year 1 and the last second of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC. Return null for invalid input."""
    local_ts = concat(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("Z")).try_cast(
        "timestamp"
    )
    # Apply the UTC offset manually because Spark rejects offsets beyond 18 hours.
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).cast("bigint") * 60 + substring(text, -2, 2).cast(
        "bigint"
    )
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    utc_micros = unix_micros(local_ts) - offset * to_micros(timedelta(minutes=1))
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp_micros(utc_micros))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, truncating toward zero."""
    return call_function(
        "div", unix_micros(timestamp), lit(to_micros(timedelta(seconds=1)))
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the Unix epoch."""
    return floor_divide(unix_micros(timestamp), to_micros(interval))


def time_bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the start of the time bucket containing a timestamp."""
    return timestamp_micros(time_bucket(timestamp, interval) * to_micros(interval))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string that round-trips through ``parse_time``.

    Uses UTC, or the maximum offset (+/-23:59) if the UTC year would fall outside 1 to 9999.
    """
    (min_epoch, max_epoch), micros = _EPOCH_RANGE, unix_micros(timestamp)
    seconds = floor_divide(micros, 1_000_000)
    offset_sign = (
        when(seconds < min_epoch, 1).when(seconds > max_epoch, -1).otherwise(0)
    )
    local_seconds = seconds + offset_sign * (86_400 - 60)
    day = date_from_unix_date(floor_divide(local_seconds, 86_400).cast("int")).cast(
        "string"
    )
    day_seconds = pmod(local_seconds, lit(86_400))
    hms = [
        floor_divide(day_seconds, 3600),
        floor_divide(day_seconds, 60) % 60,
        day_seconds % 60,
    ]
    zone = (
        when(offset_sign > 0, "+23:59").when(offset_sign < 0, "-23:59").otherwise("Z")
    )
    fraction = pmod(micros, lit(1_000_000))
    text = format_string("%sT%02d:%02d:%02d.%06d%s", day, *hms, fraction, zone)
    return when(timestamp.isNotNull(), text)
