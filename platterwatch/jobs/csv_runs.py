"""Batch jobs over CSV exports. Each returns the number of records received and rejected."""

import uuid

from pyspark.sql import SparkSession

from platterwatch.jobs.intake import IngestTracker, IngestCounts
from platterwatch.operators import cleaning, failures
from platterwatch.operators.reading_messages import lines_to_raw
from platterwatch.operators.result_messages import (
    RANKING_PREFIX,
    STATISTICS_PREFIX,
    with_topic,
)
from platterwatch.operators.temperature import (
    MONITORED_VAULTS,
    VaultRange,
    compute_temperature_stats,
)
from platterwatch.operators.windows import ALL_WINDOWS, WINDOW_KEYS, Windows
from platterwatch.sources import csv_exports, reports, topics


def publish_exports(
    spark: SparkSession, csv_path: str, target: str, batch_key: str | None = None
) -> IngestCounts:
    """Publish every line with a well-formed date to the raw topic ``target``, with all of its fields.

    Lines are published in UTC date order, so a concurrent consumer drops no late data even with zero watermark delay.
    Republishing with the same ``batch_key`` is idempotent.
    """
    tracker = IngestTracker(lines_to_raw(csv_exports.read_lines(spark, csv_path)))
    topics.publish_by_day(
        tracker.valid, target, batch_key or f"exports-{uuid.uuid4().hex}"
    )
    counts = tracker.counts()
    blank_count = csv_exports.count_blank_lines(spark, csv_path)
    return IngestCounts(counts.received + blank_count, counts.rejected + blank_count)


def write_temperature_reports(
    spark: SparkSession,
    csv_path: str,
    target: str,
    windows: Windows = ALL_WINDOWS,
    vaults: VaultRange = MONITORED_VAULTS,
) -> IngestCounts:
    """Overwrite the reports in ``target`` with the exports' temperature statistics, one report per window size."""
    tracker = IngestTracker(cleaning.judge(csv_exports.read_records(spark, csv_path)))
    stats_df = compute_temperature_stats(tracker.valid, windows, vaults)
    reports.open_report_table(spark, target).replace(
        with_topic(stats_df, STATISTICS_PREFIX, windows.days)
    )
    return tracker.counts()


def write_ranking_reports(
    spark: SparkSession, csv_path: str, target: str, windows: Windows = ALL_WINDOWS
) -> IngestCounts:
    """Overwrite the reports in ``target`` with the exports' failure rankings, one report per window size."""
    tracker = IngestTracker(cleaning.judge(csv_exports.read_records(spark, csv_path)))
    rankings_df = failures.collect_entries(
        failures.build_failure_ranking(tracker.valid, windows), WINDOW_KEYS
    )
    report_df = with_topic(
        failures.pivot_rankings(rankings_df, WINDOW_KEYS), RANKING_PREFIX, windows.days
    )
    reports.open_report_table(spark, target).replace(report_df)
    return tracker.counts()
