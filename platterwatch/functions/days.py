"""UTC date and epoch time helpers.

All helpers use epoch arithmetic, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)

# Leave a margin so that computing a window start cannot underflow a 64-bit integer.
_MIN_EPOCH_MS = -(2**63) + 2**42


def millis_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, clamped to years 1 to 9999."""
    millis = col(millis) if isinstance(millis, str) else millis
    min_ms, max_ms = _TIMESTAMP_RANGE_MS
    return timestamp_millis(
        when(millis < min_ms, min_ms).when(millis > max_ms, max_ms).otherwise(millis)
    )


def event_ms(readings_df: DataFrame) -> Column:
    """Return event time in epoch milliseconds for windowing. A message's ``timestamp`` may be outside years 1 to 9999."""
    if "timestamp" not in readings_df.columns:
        return unix_millis("event_time")
    return when(col("timestamp") < _MIN_EPOCH_MS, _MIN_EPOCH_MS).otherwise(
        col("timestamp")
    )


def floor_to(value: Column, step: Column | int, origin: int = 0) -> Column:
    """Round ``value`` down to ``origin`` plus a multiple of ``step``, including values below the origin."""
    return value - pmod(pmod(value, step) - origin if origin else value, step)


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date as days since the epoch."""
    return floor(unix_seconds(timestamp) / 86_400).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(utc_day(timestamp))


def event_date() -> Column:
    """Return the UTC date of ``event_time``, aliased as ``event_date``."""
    return utc_date("event_time").alias("event_date")


def arrival_date() -> Column:
    """Return the UTC date of ``received_at``, aliased as ``arrival_date``."""
    return utc_date("received_at").alias("arrival_date")


def day_start_ms(date: Column | str) -> Column:
    """Return midnight UTC on ``date`` in epoch milliseconds."""
    return unix_date(date).cast("long") * DAY_MS


def to_micros(span: timedelta) -> int:
    """Convert ``span`` to integer microseconds."""
    return span // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, span: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``span``. Adding an interval would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(span))


def period_start_micros(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start, in epoch microseconds, of the tumbling window of ``duration`` containing ``timestamp``."""
    return floor_to(unix_micros(timestamp), to_micros(duration))
