"""Event-time handling for streams: watermarks, end-of-input markers and window close times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from platterwatch.functions.days import DAY_MS, event_ms, to_micros, shift_timestamp
from platterwatch.operators.windows import WINDOW_KEYS, Windows
from platterwatch.sources.files import Folder
from platterwatch.sources.topics import ORIGIN
from platterwatch.streaming.job import StreamSettings

# Grouping by these keys makes Spark emit each group once, when its window closes.
OPEN_WINDOW_KEYS = (*WINDOW_KEYS, "closes_at")

# Spark treats a row whose timestamp equals the watermark as late, but entire vaults report with the same timestamp.
# Operators that compare individual readings with the watermark therefore add this much extra delay.
WATERMARK_RESOLUTION = timedelta(milliseconds=1)

# To support chained aggregations, Spark filters late rows by the previous batch's watermark, so a closed window accepts
# rows for one more batch unless the job stops. Queries with a single aggregation can disable that grace period.
STRICT_WATERMARK_CONFIG = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# About 140,000 years, half the maximum timestamp. Used as the watermark delay when ``hold_clock`` is set.
_FAR_FUTURE_MS = 45 * 10**14
_TWO_THOUSAND_YEARS = timedelta(days=730_485)


def with_event_watermark(
    df: DataFrame, settings: StreamSettings, extra_delay: timedelta = timedelta(0)
) -> DataFrame:
    """Set the watermark to the maximum ``event_time`` across all readings, minus the allowed delay.

    When end of input is signaled, a marker row advances the watermark to the signaled time or past all event
    times. While ``settings.hold_clock`` is set, only the marker advances it. The marker is filtered out here, so it
    cannot affect a result.
    """
    spark = df.sparkSession
    Folder(spark, settings.end_marker_folder).make()
    delay_ms = to_micros(settings.delay + extra_delay) // 1000
    effective_delay_ms = _FAR_FUTURE_MS if settings.hold_clock else delay_ms
    watermark_ms = coalesce(
        col("value").try_cast("long") - delay_ms, lit(_FAR_FUTURE_MS)
    )
    marker_df = spark.readStream.text(settings.end_marker_folder).select(
        timestamp_millis(
            least(watermark_ms, lit(_FAR_FUTURE_MS)) + effective_delay_ms
        ).alias("event_time"),
        lit(True).alias("is_marker"),
    )
    is_reading = col("is_marker").isNull()
    return (
        df.unionByName(marker_df, allowMissingColumns=True)
        .withWatermark("event_time", f"{effective_delay_ms} milliseconds")
        # observe() blocks predicate pushdown. Without it, Catalyst would push downstream filters below the
        # watermark, and only failures or monitored vaults would advance it.
        .observe("clock", count_if(is_reading).alias("readings"))
        .filter(is_reading)
        .drop("is_marker")
    )


def with_session_watermark(
    df: DataFrame, settings: StreamSettings, extra_delay: timedelta = timedelta(0)
) -> DataFrame:
    """Apply ``with_event_watermark`` for a ``session_window``, keeping the original ``event_time`` in ``read_at``.

    The watermark starts at the epoch, and Spark would drop any earlier session as late. ``event_time`` is therefore
    shifted forward by two thousand years, which also shows in the job's progress reports.
    """
    time_columns = {
        "read_at": col("event_time"),
        "event_time": shift_timestamp("event_time", _TWO_THOUSAND_YEARS),
    }
    return with_event_watermark(df.withColumns(time_columns), settings, extra_delay)


def assign_open_windows(watermarked_df: DataFrame, windows: Windows) -> DataFrame:
    """Expand each reading into one row per window, across all window sizes, and add the ``OPEN_WINDOW_KEYS``.

    ``F.window`` allows one size per aggregation, so three sizes would read and parse the source three times.
    Using the window end as the event-time column lets one aggregation handle all sizes.

    Broker messages are deduplicated by origin. The deduplication state is kept until the window closes.
    """
    windowed_df = windows.assign(watermarked_df, event_ms(watermarked_df))
    end_ms = least("ts", lit(_FAR_FUTURE_MS)) + col("window_days").cast("long") * DAY_MS
    keyed_df = with_window_close_time(windowed_df, end_ms)
    return (
        keyed_df.dropDuplicates([ORIGIN, *OPEN_WINDOW_KEYS])
        if ORIGIN in keyed_df.columns
        else keyed_df
    )


def with_window_close_time(df: DataFrame, end_ms: Column) -> DataFrame:
    """Add ``closes_at``. Grouping by it emits each group once, when the watermark of ``df`` reaches ``end_ms``.

    A stream can have only one event-time column, so ``event_time`` loses its watermark metadata.
    """
    # The watermark starts at the epoch, so a group ending earlier would be treated as already closed.
    end_time = timestamp_millis(least(greatest(end_ms, lit(1)), lit(_FAR_FUTURE_MS)))
    closes_at = end_time.alias("closes_at", metadata=df.schema["event_time"].metadata)
    return df.select("*", closes_at).withColumn(
        "event_time", timestamp_micros(unix_micros("event_time"))
    )
