"""Join each failure to the same disk's high-temperature readings from the preceding days."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from platterwatch.functions.days import shift_timestamp
from platterwatch.operators.common import filter_not_null
from platterwatch.operators.heat_matches import heat_matches
from platterwatch.schemas import HOT_CELSIUS, TEMPERATURE
from platterwatch.sources import parquet
from platterwatch.sources.files import Folder
from platterwatch.streaming.clock import (
    STRICT_WATERMARK_CONFIG,
    WATERMARK_RESOLUTION,
    with_window_close_time,
    with_event_watermark,
)
from platterwatch.streaming.inputs import stream_archive
from platterwatch.streaming.job import StreamJob, StreamSettings
from platterwatch.streaming.lookback import lookback_writer

MATCHES_SCHEMA = (
    "failure_reading_id bigint, hot_reading_id bigint, serial_number string, "
    "failed_at timestamp, hot_at timestamp, hot_s194 int"
)

_READING_COLUMNS = ("reading_id", "serial_number", "event_time")


def failures_after_heat_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    hot_celsius: int = HOT_CELSIUS,
    lookback: timedelta = timedelta(hours=72),
    cell_rows: int = 1000,
) -> StreamJob:
    """Build a job that appends each failure, joined to its disk's hot readings within ``lookback``, to ``target``.

    A failure is buffered in state until the watermark passes it. If it has no hot readings by then, it produces one
    row with null hot-reading columns. For each serial number, a task joins at most about ``cell_rows`` failures
    to as many readings.
    """

    def write_matches(
        finalized_df: DataFrame, history_df: DataFrame, batch_key: str
    ) -> None:
        with heat_matches(finalized_df, history_df, lookback, cell_rows) as matches_df:
            parquet.append_once(matches_df, target, batch_key)

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        readings_df = filter_not_null(
            stream_archive(spark, run_settings), "serial_number", "event_time"
        )
        failures_df = with_event_watermark(
            readings_df, run_settings, WATERMARK_RESOLUTION
        ).filter("failure")
        finalized_df = (
            with_window_close_time(failures_df, unix_millis("event_time"))
            .groupBy("closes_at", *_READING_COLUMNS)
            .count()
        )
        hot_df = readings_df.filter(col(TEMPERATURE) >= hot_celsius).select(
            *_READING_COLUMNS, TEMPERATURE
        )
        lookback_start = shift_timestamp("event_time", -lookback)
        return lookback_writer(
            finalized_df.select(*_READING_COLUMNS),
            lookback_start,
            hot_df,
            run_settings,
            write_matches,
            in_order=True,
        )

    Folder(spark, target).make()
    state_params = {"hot_celsius": hot_celsius}
    return StreamJob(
        spark,
        "failures-after-heat",
        settings,
        build_writer,
        STRICT_WATERMARK_CONFIG,
        small_state=True,
        meaning=state_params,
    )
