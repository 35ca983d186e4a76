"""Temperature count, mean and standard deviation per vault and window, for each input source."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platterwatch.jobs import csv_runs, upserts
from platterwatch.operators import temperature
from platterwatch.operators.arrival import split_by_arrival
from platterwatch.operators.result_messages import decode_statistics
from platterwatch.operators.windows import LONG_WINDOWS, Windows
from platterwatch.plans.tables import Tables
from platterwatch.sources import parquet, reports, topics
from platterwatch.sources.scratch import create_scratch_folder
from platterwatch.streaming import strict_daily, window_results
from platterwatch.streaming.window_results import STATISTICS_TABLE_SCHEMA


def temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 3- and 23-day statistics for the monitored vaults directly from the archive."""
    return temperature.compute_temperature_stats(
        Tables(spark, data_dir).complete_readings()
    )


def stream_temperature_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the temperature job on the raw topic and return the statistics from its three output topics."""
    return _run_temperature_job(spark, data_dir, "raw_messages", "raw")


def stream_temperature_from_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the temperature job on the cleaned topic and return the statistics from its three output topics."""
    return _run_temperature_job(spark, data_dir, "clean_messages", "cleaned")


def csv_to_temperature_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the three temperature reports from the CSV exports and return their rows."""
    reports_dir = create_scratch_folder(spark, "reports")
    csv_runs.write_temperature_reports(
        spark, Tables(spark, data_dir).csv_files(), reports_dir
    )
    return reports.open_report_table(spark, reports_dir).read()


def aligned_temperature_stats(
    spark: SparkSession,
    data_dir: str,
    origin: datetime = datetime(2023, 4, 1, tzinfo=UTC),
    days: tuple[int, ...] = (3, 23),
) -> DataFrame:
    """Compute statistics for the cleaned topic in windows aligned to ``origin``, so one spans a whole campaign."""
    return temperature.compute_temperature_stats(
        Tables(spark, data_dir).cleaned_readings(), Windows(days, origin)
    )


def upsert_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each archive load into a daily statistics table, updating the days affected by late readings."""
    table = upserts.DailyTemperature(
        spark, create_scratch_folder(spark, "daily-temperature")
    )
    for load_id, load_df in split_by_arrival(Tables(spark, data_dir).archive()).items():
        table.apply(load_df, load_id)
    return table.read()


def stream_sliding_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into statistics for all vaults, using three-day windows that slide by one day."""
    settings, output_path = Tables(spark, data_dir).new_stream("disk_readings")
    window_results.temperature_table_job(
        spark, settings, output_path, windows=Windows((3,), slide_days=1)
    ).finish()
    return parquet.read_files(spark, output_path, STATISTICS_TABLE_SCHEMA).drop(
        "window_days"
    )


def stream_temperature_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the cleaned topic by arrival day into daily statistics, dropping late readings for closed windows."""
    settings, output_path = Tables(spark, data_dir).new_stream("clean_messages")
    strict_daily.replay_by_arrival_day(spark, settings, output_path)
    stats_df = parquet.read_files(spark, output_path, STATISTICS_TABLE_SCHEMA)
    return stats_df.drop("window_days").withColumn(
        "vault_id", col("vault_id").cast("int")
    )


def _run_temperature_job(
    spark: SparkSession, data_dir: str, table: str, feed: str
) -> DataFrame:
    settings, bus = Tables(spark, data_dir).new_stream(table)
    window_results.temperature_job(spark, settings, bus, feed).finish()
    return decode_statistics(topics.read_messages(spark, bus))
