"""Continuously updated tables with a few rows per disk: the inventory and inactivity alerts.

Both must stay correct with arbitrarily late readings, so each micro-batch is reduced to mergeable summaries
and upserted into a stored table. The upserts are idempotent, which makes restarts safe.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, size, unix_micros

from platterwatch.functions.days import to_micros, shift_timestamp, utc_day
from platterwatch.operators import inventory, silences
from platterwatch.operators.common import latest, create_small_dataframe
from platterwatch.sources.keyed import KeyedTable
from platterwatch.sources.scratch import cached
from platterwatch.sources.versioned import VersionedTable
from platterwatch.streaming.inputs import stream_archive
from platterwatch.streaming.job import StreamJob, StreamSettings, keyed_batch_writer

_CLOCK_SCHEMA = "latest_micros bigint"


def inventory_job(
    spark: SparkSession, settings: StreamSettings, target: str
) -> StreamJob:
    """Build a job that maintains the latest known state of every disk in the table ``target``."""
    readings_df = stream_archive(spark, settings)
    table = KeyedTable(spark, target, inventory.merge_states, live=True)
    table.stored.create(inventory.build_disk_states(readings_df))

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        table.upsert(inventory.build_disk_states(batch_df), batch_key)

    return StreamJob(
        spark,
        "inventory",
        settings,
        keyed_batch_writer(readings_df, settings, upsert_batch),
    )


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``inventory_job``, with one row per disk."""
    return inventory.extract_current_values(
        KeyedTable(spark, path, inventory.merge_states).read()
    )


def silence_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    limit: timedelta = silences.INACTIVITY_THRESHOLD,
    buckets: int = 16,
) -> StreamJob:
    """Build a job that tracks ongoing and past inactivity periods longer than ``limit`` in ``<target>/alerts``.

    Readings from any disk advance event time, so an alert does not wait for the inactive disk to report. A late
    reading that fills a gap retracts its alert.

    A micro-batch updates only the disks that it contains and those whose deadline has just expired, and reads
    only their hash buckets of the history. Increase ``buckets`` for a larger fleet.
    """
    readings_df = stream_archive(spark, settings).select(
        "serial_number", "event_time", "failure"
    )
    monitor = _InactivityMonitor(spark, target, limit, buckets)
    writer = keyed_batch_writer(readings_df, settings, monitor.take)
    return StreamJob(
        spark,
        "silences",
        settings,
        writer,
        meaning={"limit": limit, "buckets": buckets},
    )


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """Read the inactivity alerts maintained by ``silence_job``."""
    return _alerts_table(spark, path).read().select("serial_number", inline("alerts"))


def _alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alerts table. Each row holds all alerts for one disk, so a new revision replaces them together."""

    def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
        return latest(revisions_df, ["serial_number", "bucket"], ["revision"]).filter(
            size("alerts") > 0
        )

    return KeyedTable(
        spark, f"{path}/alerts", get_latest_revisions, "bucket", live=True
    )


class _InactivityMonitor:
    """Maintains the alerts and their state tables: activity spans by disk, deadlines by day, and the latest event time.

    The latest event time (the clock table) is written last, so a retried batch finds the same expired deadlines.
    Writes that were already committed under the batch key are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, limit: timedelta, buckets: int
    ) -> None:
        self._limit = limit
        self._bucket = pmod(F.hash("serial_number"), lit(buckets)).alias("bucket")
        self._activity = KeyedTable(
            spark, f"{path}/activity", self._merged, "bucket", live=True
        )
        self._deadlines = VersionedTable(spark, f"{path}/deadlines", "day", live=True)
        self._clock = VersionedTable(spark, f"{path}/clock", live=True)
        self._alerts = _alerts_table(spark, path)

        empty_df = create_small_dataframe(
            spark, [], "serial_number string, event_time timestamp, failure boolean"
        )
        spans_df = self._merged(silences.build_activity_spans(empty_df, limit))
        self._activity.stored.create(spans_df)
        self._deadlines.create(self._next_deadlines(spans_df))
        self._clock.create(create_small_dataframe(spark, [], _CLOCK_SCHEMA))
        self._alerts.stored.create(self._revised(spans_df, 0))

    def take(self, batch_df: DataFrame, batch_key: str) -> None:
        new_spans_df = self._merged(
            silences.build_activity_spans(batch_df, self._limit)
        )
        with cached(new_spans_df):
            batch_max_micros = new_spans_df.agg(
                F.max(unix_micros("last_seen"))
            ).first()[0]
            if batch_max_micros is None:
                return
            (previous_micros,) = self._clock.read().first() or (batch_max_micros,)
            now_micros = max(previous_micros, batch_max_micros)
            self._activity.upsert(new_spans_df, batch_key)

            partition_days = {
                name: int(name.partition("=")[2])
                for name in self._deadlines.locations()
            }
            current_day = now_micros // to_micros(timedelta(days=1))
            expired_df = self._deadlines.read(
                [name for name, day in partition_days.items() if day <= current_day]
            )
            expired_df = expired_df.filter(
                col("deadline").between(previous_micros, now_micros - 1)
            )
            affected_df = (
                new_spans_df.select("serial_number")
                .union(expired_df.select("serial_number"))
                .select("*", self._bucket)
            )
            history_df = self._activity.stored.read(
                self._activity.stored.partitions_of(affected_df)
            )
            self._alerts.upsert(
                self._revised(
                    history_df.join(affected_df, "serial_number", "semi"), now_micros
                ),
                batch_key,
            )

            self._deadlines.append(
                self._next_deadlines(new_spans_df).filter(
                    col("deadline") >= now_micros
                ),
                batch_key,
            )
        self._clock.replace(
            create_small_dataframe(
                batch_df.sparkSession, [(now_micros,)], _CLOCK_SCHEMA
            )
        )
        self._deadlines.drop_partitions(
            [name for name, day in partition_days.items() if day < current_day]
        )

    def _merged(self, spans_df: DataFrame) -> DataFrame:
        return (
            silences.merge_spans(spans_df, self._limit)
            .drop("resumed_at")
            .select("*", self._bucket)
        )

    def _next_deadlines(self, spans_df: DataFrame) -> DataFrame:
        deadline = shift_timestamp(F.max("last_seen"), self._limit)
        grouped_by_disk = spans_df.groupBy("serial_number")
        return grouped_by_disk.agg(
            unix_micros(deadline).alias("deadline"), utc_day(deadline).alias("day")
        )

    def _revised(self, spans_df: DataFrame, now_micros: int) -> DataFrame:
        alerts_df = silences.build_inactivity_alerts(
            silences.merge_spans(spans_df, self._limit), now_micros, self._limit
        )
        return alerts_df.select(
            "*",
            self._bucket,
            lit(self._activity.stored.version).cast("long").alias("revision"),
        )
