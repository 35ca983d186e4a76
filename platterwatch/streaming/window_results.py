"""Streaming jobs for the two windowed queries: temperature statistics and the failure ranking.

Each job reads its feed once and uses a single aggregation for all window sizes. A window is emitted once,
when the event time of any valid reading reaches the window end plus the allowed lateness. A reading that is
too late for its daily window still counts toward longer windows that remain open.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from platterwatch.functions.moments import aggregate_moments, temperature_summary
from platterwatch.operators import failures
from platterwatch.operators.result_messages import (
    build_ranking_messages,
    build_statistics_messages,
)
from platterwatch.operators.temperature import (
    MONITORED_VAULTS,
    VaultRange,
    filter_vaults,
)
from platterwatch.operators.windows import ALL_WINDOWS, WINDOW_KEYS, Windows
from platterwatch.schemas import TEMPERATURE
from platterwatch.sources import parquet, topics
from platterwatch.sources.files import Folder
from platterwatch.streaming.clock import (
    STRICT_WATERMARK_CONFIG,
    OPEN_WINDOW_KEYS,
    assign_open_windows,
    with_event_watermark,
)
from platterwatch.streaming.inputs import stream_readings
from platterwatch.streaming.job import (
    StreamJob,
    StreamSettings,
    cached_batch_writer,
    table_writer,
)

STATISTICS_TABLE_SCHEMA = "window_days int, ts bigint, vault_id bigint, count bigint, mean_s194 double, stddev_s194 double"
RANKING_TABLE_SCHEMA = (
    "window_days int, ts bigint, place int, vault_id bigint, failures bigint"
)


def stream_window_statistics(
    readings: DataFrame, settings: StreamSettings, windows: Windows, vaults: VaultRange
) -> DataFrame:
    """Aggregate temperature statistics per window and vault, emitting them as each window closes."""
    return (
        assign_open_windows(
            filter_vaults(with_event_watermark(readings, settings), vaults), windows
        )
        .groupBy(*OPEN_WINDOW_KEYS, "vault_id")
        .agg(*aggregate_moments(TEMPERATURE))
        .select(*WINDOW_KEYS, "vault_id", *temperature_summary())
    )


def temperature_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    feed: str = "raw",
    windows: Windows = ALL_WINDOWS,
    vaults: VaultRange = MONITORED_VAULTS,
) -> StreamJob:
    """Build a job that publishes temperature statistics to one topic per window size on the message bus ``target``."""

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        statistics = stream_window_statistics(
            stream_readings(spark, run_settings, feed), run_settings, windows, vaults
        )
        messages = build_statistics_messages(statistics, windows)
        return cached_batch_writer(
            messages,
            run_settings,
            lambda batch_df, batch_key: topics.publish_batch(
                batch_df, target, batch_key
            ),
        )

    topics.ensure_exists(spark, target)
    return window_job(
        spark, "temperature", settings, build_writer, windows=windows, vaults=vaults
    )


def temperature_table_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    feed: str = "archive",
    windows: Windows = ALL_WINDOWS,
    vaults: VaultRange = None,
) -> StreamJob:
    """Build a job that appends temperature statistics of closed tumbling or sliding windows to the table ``target``."""

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        return table_writer(
            stream_window_statistics(
                stream_readings(spark, run_settings, feed),
                run_settings,
                windows,
                vaults,
            ),
            target,
        )

    return window_job(
        spark,
        "temperature-table",
        settings,
        build_writer,
        windows=windows,
        vaults=vaults,
    )


def ranking_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    feed: str = "raw",
    windows: Windows = ALL_WINDOWS,
) -> StreamJob:
    """Build a job that publishes failure rankings to one topic per window size on the message bus ``target``.

    The state holds one counter per open window, day, vault and failed disk. This avoids skew by spreading a vault
    with many failed disks across all state partitions. All counters for a window are emitted in the same
    micro-batch, so ranking within that batch is exact.
    """

    def publish_rankings(disk_failures: DataFrame, batch_key: str) -> None:
        ranking = failures.collect_failed_disks(
            disk_failures,
            _rank_by_peak_day(failures.sum_failures_by_vault(disk_failures)),
        )
        topics.publish_batch(
            build_ranking_messages(ranking, windows), target, batch_key
        )

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        disk_failures = failures.count_disk_failures(
            _stream_windowed_readings(spark, run_settings, feed, windows),
            OPEN_WINDOW_KEYS,
        )
        return cached_batch_writer(
            disk_failures.drop("closes_at"), run_settings, publish_rankings
        )

    windows.require_whole_days()
    topics.ensure_exists(spark, target)
    return window_job(spark, "ranking", settings, build_writer, windows=windows)


def ranking_table_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    feed: str = "archive",
    windows: Windows = ALL_WINDOWS,
) -> StreamJob:
    """Build a job that appends the rankings of closed windows, without disk details, to the table ``target``."""

    def append_rankings(daily_failures: DataFrame, batch_key: str) -> None:
        parquet.append_once(
            _rank_by_peak_day(daily_failures).select(
                *WINDOW_KEYS, "place", "vault_id", "failures"
            ),
            target,
            batch_key,
        )

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        return cached_batch_writer(
            failures.count_daily_failures(
                _stream_windowed_readings(spark, run_settings, feed, windows),
                OPEN_WINDOW_KEYS,
            ),
            run_settings,
            append_rankings,
        )

    windows.require_whole_days()
    Folder(spark, target).make()
    return window_job(spark, "ranking-table", settings, build_writer, windows=windows)


def window_job(
    spark: SparkSession,
    name: str,
    settings: StreamSettings,
    writer_factory: Callable[[StreamSettings], DataStreamWriter],
    **state_params: object,
) -> StreamJob:
    """Build a job with one windowed aggregation. A window accepts no readings after the batch that passes its end."""
    return StreamJob(
        spark,
        name,
        settings,
        writer_factory,
        STRICT_WATERMARK_CONFIG,
        small_state=True,
        meaning=state_params,
    )


def _stream_windowed_readings(
    spark: SparkSession, settings: StreamSettings, feed: str, windows: Windows
) -> DataFrame:
    return assign_open_windows(
        with_event_watermark(stream_readings(spark, settings, feed), settings), windows
    )


def _rank_by_peak_day(daily_failures: DataFrame) -> DataFrame:
    return failures.rank_vaults(failures.find_peak_days(daily_failures))
