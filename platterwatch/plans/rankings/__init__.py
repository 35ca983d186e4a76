"""Queries that rank vaults by peak daily failure count from each input source and track ranking trends."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from platterwatch.functions.days import day_start_ms
from platterwatch.functions.disks import format_disks
from platterwatch.jobs import csv_runs, upserts
from platterwatch.operators import failures, ranking_trends
from platterwatch.operators.result_messages import decode_rankings
from platterwatch.operators.windows import LONG_WINDOWS, WINDOW_KEYS, Windows
from platterwatch.plans.tables import Tables
from platterwatch.sources import parquet, reports, topics
from platterwatch.sources.scratch import create_scratch_folder
from platterwatch.streaming import bursts, leaderboard, window_results


def failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vaults and their failed disks per 1-, 3- and 23-day window, computed from the archive."""
    return failures.flatten_ranking(
        failures.build_failure_ranking(Tables(spark, data_dir).complete_readings()),
        WINDOW_KEYS,
    )


def daily_vault_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and failed disks per vault and day, including vaults outside the top ten."""
    daily_failures = failures.collect_failed_disks(
        failures.count_disk_failures(Tables(spark, data_dir).complete_readings())
    )
    day_start = day_start_ms("event_date").alias("ts")
    return daily_failures.select(
        day_start, "vault_id", "failures", format_disks("disks").alias("disks")
    )


def peak_failure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's peak failure day per 3-day and 23-day window, with the disks that failed that day."""
    disk_failures = failures.count_disk_failures(
        Tables(spark, data_dir).complete_readings()
    )
    peak_days = failures.find_peak_days(
        failures.assign_days_to_windows(
            failures.sum_failures_by_vault(disk_failures), LONG_WINDOWS
        )
    )
    peaks = failures.collect_failed_disks(disk_failures, peak_days).withColumnRenamed(
        "event_date", "peak_date"
    )
    return peaks.select(
        *WINDOW_KEYS,
        "vault_id",
        "peak_date",
        "failures",
        format_disks("disks").alias("disks")
    )


def stream_ranking_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job on the raw topic and return the rankings from its three output topics."""
    return _run_ranking_job(spark, data_dir, "raw_messages", "raw")


def stream_ranking_from_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job on the cleaned topic and return the rankings from its three output topics."""
    return _run_ranking_job(spark, data_dir, "clean_messages", "cleaned")


def csv_to_ranking_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three 21-column ranking reports from the CSV exports and return their rows."""
    report_dir = create_scratch_folder(spark, "reports")
    csv_runs.write_ranking_reports(
        spark, Tables(spark, data_dir).csv_files(), report_dir
    )
    return reports.open_report_table(spark, report_dir).read()


def aligned_failure_ranking(
    spark: SparkSession,
    data_dir: str,
    origin: datetime = datetime(2023, 4, 1, tzinfo=UTC),
    days: tuple[int, ...] = (3, 23),
) -> DataFrame:
    """Rank vaults from the cleaned topic in windows aligned to ``origin``, so one window covers a whole campaign."""
    ranking = failures.build_failure_ranking(
        Tables(spark, data_dir).cleaned_readings(), Windows(days, origin)
    )
    return failures.flatten_ranking(ranking, WINDOW_KEYS)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archive as an unbounded stream and return rankings for the windows closed in event time."""
    tables = Tables(spark, data_dir)
    settings, table = tables.new_stream("disk_readings")
    max_event_ms = (
        tables.complete_readings().agg(F.max(unix_millis("event_time"))).first()[0]
    )
    window_results.ranking_table_job(spark, settings, table).take_backlog(
        max_event_ms or 0
    )
    return parquet.read_files(spark, table, window_results.RANKING_TABLE_SCHEMA)


def stream_running_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a running all-time top ten and return the final leaderboard."""
    settings, table = Tables(spark, data_dir).new_stream("disk_readings")
    leaderboard.leaderboard_job(spark, settings, table).catch_up()
    return leaderboard.read_leaderboard(spark, table)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and detect bursts: failures of multiple disks in one vault, at most 24 hours apart."""
    settings, table = Tables(spark, data_dir).new_stream("disk_readings")
    bursts.bursts_job(spark, settings, table).finish()
    return parquet.read_files(spark, table, bursts.BURSTS_SCHEMA)


def restate_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish end-of-day rankings, restate them with late-arriving data, and return the corrections."""
    readings = Tables(spark, data_dir).archive()
    rankings = upserts.DailyRankings(
        spark, create_scratch_folder(spark, "daily-rankings")
    )
    rankings.publish(readings)
    return rankings.restate(readings)


def ranking_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track vaults across daily rankings to distinguish recurring failures from one-day spikes."""
    return ranking_trends.with_ranking_trends(
        ranking_trends.build_daily_ranking(Tables(spark, data_dir).complete_readings())
    )


def ranked_vault_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each top-ten vault's temperature on its peak failure day with the fleet's, per 3-day window."""
    return ranking_trends.build_ranking_with_temperatures(
        Tables(spark, data_dir).complete_readings()
    ).drop("window_days")


def _run_ranking_job(
    spark: SparkSession, data_dir: str, table: str, feed: str
) -> DataFrame:
    settings, topics_dir = Tables(spark, data_dir).new_stream(table)
    window_results.ranking_job(spark, settings, topics_dir, feed).finish()
    rankings = decode_rankings(topics.read_messages(spark, topics_dir))
    return failures.flatten_ranking(
        failures.explode_entries(rankings, ["topic", "ts"]), ["topic", "ts"]
    )
