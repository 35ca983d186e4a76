"""Input tables for the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import cleaning
from platterwatch.operators.common import filter_complete_readings
from platterwatch.operators.reading_messages import judge_cleaned
from platterwatch.schemas import MESSAGE_SCHEMA
from platterwatch.sources import csv_exports, parquet, topics
from platterwatch.sources.scratch import create_scratch_folder
from platterwatch.sources.sizing import get_tuned_session
from platterwatch.streaming.job import StreamSettings


@dataclass(frozen=True)
class Tables:
    """Readers for the input tables stored in one folder."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table, which may be a single file or a folder."""
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def archive(self) -> DataFrame:
        """Read all typed readings, including incomplete ones."""
        return parquet.read_archive(self.spark, self.path("disk_readings"))

    def sized_archive(self) -> DataFrame:
        """Read the archive with parallelism scaled by row count, for jobs that keep a row per reading or disk-day."""
        return Tables(get_tuned_session(self.archive()), self.folder).archive()

    def complete_readings(self) -> DataFrame:
        """Return the archive rows that have all six required reading fields."""
        return filter_complete_readings(self.archive())

    def csv_lines(self) -> DataFrame:
        """Read the table of CSV export lines."""
        return parquet.read_csv_lines(self.spark, self.path("csv_lines"))

    def messages(self, table_name: str) -> DataFrame:
        """Read the messages of a recorded topic."""
        return topics.read_messages(self.spark, self.path(table_name))

    def published_results(self) -> DataFrame:
        """Read the messages that complete runs published to the result topics."""
        return parquet.read_files(
            self.spark,
            self.path("published_results"),
            f"run_id bigint, {MESSAGE_SCHEMA}",
        )

    def cleaned_readings(self) -> DataFrame:
        """Return the valid readings from the cleaned topic."""
        return cleaning.valid(judge_cleaned(self.messages("clean_messages")))

    def csv_files(self) -> str:
        """Rebuild the CSV export files from their stored lines and return the output folder."""
        path = f"{create_scratch_folder(self.spark, 'exports')}/files"
        csv_exports.restore_exports(self.csv_lines(), path)
        return path

    def new_stream(self, table_name: str) -> tuple[StreamSettings, str]:
        """Return settings to stream a table from the start (one file per core per batch) and a new output path."""
        scratch_dir = create_scratch_folder(self.spark, "stream")
        max_files = self.spark.sparkContext.defaultParallelism
        return (
            StreamSettings(
                self.path(table_name),
                f"{scratch_dir}/checkpoint",
                batch_limit=max_files,
            ),
            f"{scratch_dir}/output",
        )
