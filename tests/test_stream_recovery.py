"""Compare streaming output with DuckDB reference queries after a crash and restart across micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from platterwatch.operators import failures, feed_quality, result_messages
from platterwatch.operators.reading_messages import cleaned_fields, judge_cleaned
from platterwatch.operators.windows import Windows
from platterwatch.plans.tables import Tables
from platterwatch.sources import parquet, reports, topics
from platterwatch.streaming import (
    bursts,
    disks,
    heat,
    heat_failures,
    ingest,
    job,
    leaderboard,
    report_writer,
    window_results,
)
from tests import awkward
from tests.builders import StreamFixture
from tests.comparing import assert_matches_statement
from tests.parallel import run_ahead

Reader = Callable[[SparkSession, str], DataFrame]

# Exceeds the maximum event lateness in the edge-case tables.
LONG_WATERMARK_DELAY = timedelta(days=30_000)


@dataclass(frozen=True)
class RecoveryCase:
    """Crash recovery scenario for a streaming job.

    With ``in_time_order``, input is sorted by event time and the watermark delay is zero,
    so windows close as the stream progresses.
    """

    table: str
    build: Callable
    read: Reader
    in_time_order: bool = False
    stays_open: bool = False


def make_parquet_reader(schema: str, *drop_columns: str) -> Reader:
    return lambda spark, path: parquet.read_files(spark, path, schema).drop(
        *drop_columns
    )


def cleaned(spark, path):
    return judge_cleaned(topics.read_messages(spark, path)).select(*cleaned_fields())


def statistics(spark, path):
    return result_messages.decode_statistics(topics.read_messages(spark, path))


def rankings(spark, path):
    key_columns = ["topic", "ts"]
    rankings_df = result_messages.decode_rankings(topics.read_messages(spark, path))
    return failures.flatten_ranking(
        failures.explode_entries(rankings_df, key_columns), key_columns
    )


def landed(spark, path):
    return feed_quality.summarise_landed_readings(ingest.read_landed(spark, path))


def make_report_case(kind: str) -> RecoveryCase:
    build_job = partial(report_writer.report_job, kinds=[kind])
    return RecoveryCase(
        "result_messages",
        build_job,
        lambda spark, path: reports.read_appended(spark, f"{path}/{kind}", kind),
    )


def make_archive_case(
    build_job: Callable, read_output: Reader, **options
) -> RecoveryCase:
    return RecoveryCase(
        "disk_readings", build_job, read_output, in_time_order=True, **options
    )


RECOVERY_CASES = {
    "clean_raw_stream": RecoveryCase("raw_messages", ingest.cleaning_job, cleaned),
    "load_readings_table": RecoveryCase("raw_messages", ingest.landing_job, landed),
    "stream_deduplicate_readings": RecoveryCase(
        "clean_messages", ingest.deduplication_job, cleaned
    ),
    "stream_temperature_from_raw": RecoveryCase(
        "raw_messages", window_results.temperature_job, statistics
    ),
    "stream_ranking_from_cleaned": RecoveryCase(
        "clean_messages", partial(window_results.ranking_job, feed="cleaned"), rankings
    ),
    "export_temperature_reports": make_report_case("statistics"),
    "export_ranking_reports": make_report_case("ranking"),
    "upsert_published_rankings": RecoveryCase(
        "result_messages",
        report_writer.current_rankings_job,
        report_writer.read_current_rankings,
    ),
    "upsert_published_statistics": RecoveryCase(
        "result_messages",
        report_writer.current_statistics_job,
        report_writer.read_current_statistics,
    ),
    "stream_running_leaderboard": RecoveryCase(
        "disk_readings", leaderboard.leaderboard_job, leaderboard.read_leaderboard
    ),
    "stream_disk_inventory": RecoveryCase(
        "disk_readings", disks.inventory_job, disks.read_inventory
    ),
    "stream_silent_disks": RecoveryCase(
        "disk_readings", disks.silence_job, disks.read_silences
    ),
    "stream_closed_windows": make_archive_case(
        window_results.ranking_table_job,
        make_parquet_reader(window_results.RANKING_TABLE_SCHEMA),
        stays_open=True,
    ),
    "stream_sliding_temperature": make_archive_case(
        partial(
            window_results.temperature_table_job, windows=Windows((3,), slide_days=1)
        ),
        make_parquet_reader(window_results.STATISTICS_TABLE_SCHEMA, "window_days"),
    ),
    "stream_approx_temperature_percentiles": make_archive_case(
        heat.percentiles_job,
        make_parquet_reader(heat.PERCENTILES_SCHEMA, "window_days"),
    ),
    "stream_overheat_episodes": make_archive_case(
        heat.episodes_job, make_parquet_reader(heat.EPISODES_SCHEMA)
    ),
    "stream_failures_after_heat": make_archive_case(
        heat_failures.failures_after_heat_job,
        make_parquet_reader(heat_failures.MATCHES_SCHEMA),
    ),
    "stream_failure_bursts": make_archive_case(
        bursts.bursts_job, make_parquet_reader(bursts.BURSTS_SCHEMA)
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    return Tables(spark, awkward.write_tables(tmp_path_factory.mktemp("awkward")))


def run_with_crash_recovery(
    case: RecoveryCase, tables: Tables, feed: StreamFixture
) -> DataFrame:
    rows = pq.read_table(tables.path(case.table))
    rows = rows.sort_by("event_time") if case.in_time_order else rows
    batch_size = len(rows) // 3
    settings = feed.settings(
        delay=timedelta(0) if case.in_time_order else LONG_WATERMARK_DELAY,
        batch_limit=1,
    )

    def build_jobs() -> list[job.StreamJob]:
        return [case.build(tables.spark, settings, feed.target)]

    feed.deliver(rows[:batch_size])
    job.catch_up(build_jobs())
    feed.forget_last_commit()
    feed.deliver(rows[batch_size : 2 * batch_size])
    feed.deliver(rows[2 * batch_size :])
    summaries = (
        job.catch_up(build_jobs()) if case.stays_open else job.finish(build_jobs())
    )
    assert all(
        summary.batches >= 3 and summary.late == 0 for summary in summaries.values()
    )
    return case.read(tables.spark, feed.target)


@pytest.fixture(scope="module")
def output_after_crash(request, tables, tmp_path_factory):
    feeds = {
        name: StreamFixture(tmp_path_factory.mktemp(name)) for name in RECOVERY_CASES
    }
    with run_ahead(
        request,
        lambda name: run_with_crash_recovery(RECOVERY_CASES[name], tables, feeds[name]),
        "name",
    ) as outcome:
        yield outcome


def test_salting_disk_key_does_not_change_join_results(tables, feed):
    build_job = partial(heat_failures.failures_after_heat_job, cell_rows=1)
    matches_df = run_with_crash_recovery(
        make_archive_case(build_job, make_parquet_reader(heat_failures.MATCHES_SCHEMA)),
        tables,
        feed,
    )
    assert (
        assert_matches_statement(
            matches_df, "stream_failures_after_heat", tables.folder
        )
        > 0
    )
