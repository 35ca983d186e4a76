"""Daily temperature statistics with zero allowed lateness."""

from dataclasses import replace

from pyspark.sql import SparkSession

from platterwatch.functions.days import utc_day
from platterwatch.operators.temperature import MONITORED_VAULTS, VaultRange
from platterwatch.operators.windows import ONE_DAY
from platterwatch.sources import topics
from platterwatch.streaming.job import StreamJob, StreamSettings, running
from platterwatch.streaming.replay import Replay
from platterwatch.streaming.window_results import temperature_table_job


def strict_daily_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    vaults: VaultRange = MONITORED_VAULTS,
) -> StreamJob:
    """Build a job that appends daily statistics from the cleaned topic to the table ``target``.

    Each day is written once and never updated. A reading is dropped as late if an earlier micro-batch contained
    a reading from a later day, for any vault.
    """
    daily_job = temperature_table_job(
        spark, settings, target, "cleaned", ONE_DAY, vaults
    )
    return replace(daily_job, name="strict-daily")


def replay_by_arrival_day(
    spark: SparkSession, settings: StreamSettings, target: str
) -> None:
    """Replay a recorded topic through ``strict_daily_job``, with one micro-batch per arrival day."""
    messages = topics.read_messages(spark, settings.source).select(
        "received_at", "payload"
    )
    replay = Replay(messages, utc_day("received_at"), f"{settings.checkpoint}/replay")
    daily_job = strict_daily_job(
        spark, settings.part("daily", source=replay.inbox, batch_limit=None), target
    )
    # No-data micro-batches are unnecessary: the next batch follows immediately and emits the closed windows.
    replay_overrides = {
        **daily_job.overrides,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with running([replace(daily_job, overrides=replay_overrides)]) as (query,):
        query.processAllAvailable()
        for _ in replay:
            query.processAllAvailable()
    daily_job.finish()
