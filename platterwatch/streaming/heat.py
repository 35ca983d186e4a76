"""Streaming jobs for temperature monitoring: percentiles, overheating episodes and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    session_window,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from platterwatch.functions.days import DAY_MS, floor_to, utc_date
from platterwatch.operators.common import filter_not_null
from platterwatch.operators.histograms import (
    build_histogram,
    quantile,
    with_cumulative_weights,
)
from platterwatch.operators.lookups import top_by_weight, look_up
from platterwatch.operators.windows import THREE_DAYS, WINDOW_KEYS, Windows
from platterwatch.schemas import HOT_CELSIUS, TEMPERATURE
from platterwatch.sources import parquet
from platterwatch.sources.files import Folder
from platterwatch.sources.versioned import VersionedTable
from platterwatch.streaming.clock import (
    OPEN_WINDOW_KEYS,
    assign_open_windows,
    with_event_watermark,
    with_session_watermark,
)
from platterwatch.streaming.inputs import stream_archive, stream_readings
from platterwatch.streaming.job import (
    StreamJob,
    StreamSettings,
    cached_batch_writer,
    table_writer,
)
from platterwatch.streaming.window_results import window_job

PERCENTILES = (50, 95, 99)
PERCENTILES_SCHEMA = (
    "window_days int, ts bigint, vault_id bigint, count bigint, "
    + ", ".join(f"p{percent}_s194 int" for percent in PERCENTILES)
)
EPISODES_SCHEMA = (
    "serial_number string, first_date date, last_date date, hot_days int, max_s194 int"
)
ALERTS_SCHEMA = (
    "message_id bigint, timestamp bigint, serial_number string, model string, vault_id int, "
    f"{TEMPERATURE} int, limit_s194 int"
)


def percentiles_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    windows: Windows = THREE_DAYS,
) -> StreamJob:
    """Build a job that appends temperature percentiles per closed window and vault to the table ``target``.

    The state is a histogram with one counter per whole degree, which is exact and smaller than a quantile sketch.
    """
    keys = [*WINDOW_KEYS, "vault_id"]

    def write_percentiles(histogram_df: DataFrame, batch_key: str) -> None:
        columns = [
            quantile(TEMPERATURE, percent, 100).alias(f"p{percent}_s194")
            for percent in PERCENTILES
        ]
        percentiles_df = (
            with_cumulative_weights(histogram_df, keys, TEMPERATURE)
            .groupBy(*keys)
            .agg(F.sum("weight").alias("count"), *columns)
        )
        parquet.append_once(percentiles_df, target, batch_key)

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        readings_df = filter_not_null(
            stream_archive(spark, run_settings), "event_time", "vault_id", TEMPERATURE
        )
        windowed_df = assign_open_windows(
            with_event_watermark(readings_df, run_settings), windows
        )
        return cached_batch_writer(
            build_histogram(windowed_df, [*OPEN_WINDOW_KEYS, "vault_id"], TEMPERATURE),
            run_settings,
            write_percentiles,
        )

    Folder(spark, target).make()
    return window_job(spark, "percentiles", settings, build_writer, windows=windows)


def episodes_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    hot_celsius: int = HOT_CELSIUS,
    min_days: int = 3,
) -> StreamJob:
    """Build a job that appends each disk's completed runs of at least ``min_days`` hot days to the table ``target``.

    Event times are truncated to the day, so that each task emits one row per disk and day. A session
    continues while the next hot day is less than two days away. The allowed delay rounds up to whole days.
    """
    day_start = timestamp_millis(floor_to(unix_millis("event_time"), DAY_MS))
    first_date = F.min(utc_date("read_at"))
    last_date = F.max(utc_date("read_at"))

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        readings_df = filter_not_null(
            stream_archive(spark, run_settings), "serial_number", "event_time"
        ).withColumn("event_time", day_start)
        episodes_df = (
            with_session_watermark(readings_df, run_settings)
            .filter(col(TEMPERATURE) >= hot_celsius)
            .groupBy(
                "serial_number",
                session_window("event_time", f"{2 * DAY_MS - 1} milliseconds"),
            )
            .agg(
                first_date.alias("first_date"),
                last_date.alias("last_date"),
                (datediff(last_date, first_date) + 1).alias("hot_days"),
                F.max(TEMPERATURE).alias("max_s194"),
            )
        )
        return table_writer(
            episodes_df.filter(col("hot_days") >= min_days).drop("session_window"),
            target,
        )

    return StreamJob(
        spark,
        "overheat-episodes",
        settings,
        build_writer,
        meaning={"hot_celsius": hot_celsius},
    )


def baseline_alerts_job(
    spark: SparkSession, settings: StreamSettings, target: str, limits_path: str
) -> StreamJob:
    """Build a job that appends an alert to ``target`` for each cleaned reading above the limit for its vault and model.

    ``limits_path`` points to a table written by ``derived_tables.store_heat_limits``. The vaults and models with the
    most readings in the archive are assumed to be the skewed join keys in the stream too.
    """
    limits_df = VersionedTable(spark, limits_path).read()
    readings_df = stream_readings(spark, settings, "cleaned")
    alerts_df = (
        look_up(
            readings_df,
            limits_df,
            ["vault_id", "model"],
            heavy=top_by_weight(limits_df, "readings"),
        )
        .filter(col(TEMPERATURE) > col("limit_s194"))
        .select(
            "message_id",
            "timestamp",
            "serial_number",
            "model",
            "vault_id",
            TEMPERATURE,
            "limit_s194",
        )
    )
    return StreamJob(
        spark, "baseline-alerts", settings, table_writer(alerts_df, target)
    )
