"""Detect bursts of failures within a vault, which threaten its redundancy."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    session_window,
)
from pyspark.sql.streaming import DataStreamWriter

from platterwatch.functions.days import to_micros, period_start_micros
from platterwatch.operators.common import filter_not_null
from platterwatch.sources import parquet
from platterwatch.sources.files import Folder
from platterwatch.streaming.clock import WATERMARK_RESOLUTION, with_session_watermark
from platterwatch.streaming.inputs import stream_archive
from platterwatch.streaming.job import StreamJob, StreamSettings
from platterwatch.streaming.lookback import lookback_writer

BURSTS_SCHEMA = "vault_id bigint, first_time timestamp, last_time timestamp, failures bigint, failed_disks bigint"

_FAILURE_COLUMNS = ("vault_id", "serial_number", "event_time")

# Number of salt values used to spread the failures of one vault and period across tasks.
_SALT_BUCKETS = 16

_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def bursts_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    gap: timedelta = timedelta(hours=24),
    min_disks: int = 2,
) -> StreamJob:
    """Build a job that appends completed bursts affecting at least ``min_disks`` disks to the table ``target``.

    A burst is a session of failures at most ``gap`` apart. In a large vault it can last for months, so the session
    state holds only its start and end times, and its failures are counted from the job's history when it closes.
    """

    def write_bursts(
        sessions_df: DataFrame, history_df: DataFrame, batch_key: str
    ) -> None:
        bursts_df = _count_failures(history_df, sessions_df, gap).filter(
            col("failed_disks") >= min_disks
        )
        parquet.append_once(bursts_df, target, batch_key)

    def build_writer(run_settings: StreamSettings) -> DataStreamWriter:
        readings_df = filter_not_null(
            stream_archive(spark, run_settings), *_FAILURE_COLUMNS
        )
        closed_sessions_df = (
            with_session_watermark(readings_df, run_settings, WATERMARK_RESOLUTION)
            .filter("failure")
            .groupBy(
                "vault_id",
                session_window("event_time", f"{to_micros(gap)} microseconds"),
            )
            .agg(
                F.min("read_at").alias("first_time"),
                F.max("read_at").alias("last_time"),
            )
            .drop("session_window")
        )
        failures_df = readings_df.filter("failure").select(*_FAILURE_COLUMNS)
        return lookback_writer(
            closed_sessions_df,
            col("first_time"),
            failures_df,
            run_settings,
            write_bursts,
        )

    Folder(spark, target).make()
    return StreamJob(
        spark,
        "failure-bursts",
        settings,
        build_writer,
        _MERGE_BEFORE_SHUFFLE,
        small_state=True,
        meaning={"gap": gap},
    )


def _count_failures(
    failures_df: DataFrame, sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Count the failures and distinct failed disks in each session.

    A vault's failures within one period of length ``gap`` share a session, which allows an equi-join on the period.
    """
    periods = sequence(
        period_start_micros("first_time", gap),
        period_start_micros("last_time", gap),
        lit(to_micros(gap)).cast("long"),
    )
    salted_df = sessions_df.withColumn("period", explode(periods)).withColumn(
        "salt", explode(lit(list(range(_SALT_BUCKETS))))
    )
    salt = pmod(F.hash("serial_number", "event_time"), lit(_SALT_BUCKETS))
    return (
        failures_df.withColumns(
            {"period": period_start_micros("event_time", gap), "salt": salt}
        )
        .join(salted_df.hint("merge"), ["vault_id", "period", "salt"])
        .filter(col("event_time").between(col("first_time"), col("last_time")))
        .groupBy("vault_id", "first_time", "last_time")
        .agg(
            F.sum("count").alias("failures"),
            count_distinct("serial_number").alias("failed_disks"),
        )
    )
