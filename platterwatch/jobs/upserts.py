"""Incrementally updated tables, partitioned by event date. A batch modifies only the partitions it affects."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from platterwatch.functions.days import day_start_ms, event_date
from platterwatch.functions.moments import (
    merge_moments,
    aggregate_moments,
    temperature_summary,
)
from platterwatch.operators.common import (
    filter_complete_readings,
    filter_not_null,
    latest,
)
from platterwatch.operators.ranking_trends import (
    build_daily_ranking,
    filter_on_time,
    diff_rankings,
)
from platterwatch.schemas import TEMPERATURE
from platterwatch.sources import parquet
from platterwatch.sources.keyed import KeyedTable
from platterwatch.sources.scratch import cached, materialize
from platterwatch.sources.versioned import VersionedTable


class CurrentReadings:
    """The latest reading per disk and event time. Resent and corrected readings replace earlier versions.

    Each row stores its arrival timestamp, so upserts are idempotent and batches can be applied in any order.
    """

    KEY = ("serial_number", "event_time")
    VERSION = ("received_at", "reading_id")
    VALUES = ("model", "failure", "vault_id", TEMPERATURE)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self._newest, "event_date", max_loads=8)

    def apply(self, batch_df: DataFrame, load_id: str | None = None) -> None:
        """Upsert a batch of readings, keeping the latest version of each.

        Batches that were already applied are skipped. Without a ``load_id``, an extra scan fingerprints the batch.
        """
        versions = filter_not_null(batch_df, *self.KEY).select(
            event_date(), *self.KEY, *self.VERSION, *self.VALUES
        )
        self.table.upsert(
            self._newest(versions),
            load_id or _content_fingerprint(versions),
            remember=True,
        )

    def read(self) -> DataFrame:
        """Return the latest version of each reading."""
        return self.table.read().select(*self.KEY, "reading_id", *self.VALUES)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return latest(versions, (*self.KEY, "event_date"), self.VERSION)


class DailyTemperature:
    """Temperature statistics per vault and day, updated incrementally to include late-arriving readings.

    The table stores exact moments, so a batch can be merged without rescanning earlier readings.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, "event_date")

    def apply(self, batch_df: DataFrame, load_id: str | Collection[str]) -> None:
        """Merge a batch unless its ``load_id`` (a single id, or one per part) has already been applied."""
        max_received_at = F.max("received_at").alias("received_at")
        summary = (
            filter_complete_readings(batch_df)
            .groupBy(event_date(), "vault_id")
            .agg(*aggregate_moments(TEMPERATURE), max_received_at)
        )

        def merge_summaries(df: DataFrame) -> DataFrame:
            return df.groupBy("event_date", "vault_id").agg(
                *merge_moments(), max_received_at
            )

        with cached(summary):
            self.table.merge(summary, merge_summaries, load_id)

    def apply_new_files(self, source: str) -> None:
        """Ingest unprocessed files under ``source``. Files are tracked by fully qualified path."""
        spark = self.table.spark
        if (
            new_files := set(parquet.read_archive(spark, source).inputFiles())
            - self.table.loads
        ):
            self.apply(
                parquet.read_archive(spark, *map(parquet.literal_path, new_files)),
                new_files,
            )

    def read(self) -> DataFrame:
        """Return the statistics per vault and day, with the latest arrival timestamp they include."""
        return self.table.read().select(
            day_start_ms("event_date").alias("ts"),
            "vault_id",
            *temperature_summary(),
            col("received_at").alias("last_received_at"),
        )


class DailyRankings:
    """Daily failure rankings, published at the end of each day and restated for late-arriving data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, "event_date")

    def publish(self, readings: DataFrame) -> None:
        """Write the rankings as of the end of each day."""
        self.table.replace(
            build_daily_ranking(filter_on_time(filter_complete_readings(readings)))
        )

    def restate(self, readings: DataFrame) -> DataFrame:
        """Overwrite the date partitions changed by late failure reports and return the corrections."""
        final_rankings = materialize(
            build_daily_ranking(filter_complete_readings(readings)), "final-rankings"
        )
        corrections = materialize(
            diff_rankings(self.table.read(), final_rankings), "corrections"
        )
        self.table.replace_partitions(
            final_rankings.join(corrections, "event_date", "semi")
        )
        return corrections


def _content_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent fingerprint from the row count and the sum of row hashes."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    ).first()
    return f"content-{row_count}-{hash_sum}"
