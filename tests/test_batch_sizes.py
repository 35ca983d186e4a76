"""Test that results are independent of micro-batch boundaries, restarts and retries."""

import json
import logging
import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from platterwatch.jobs import csv_runs, republish
from platterwatch.operators.reading_messages import cleaned_fields, judge_cleaned
from platterwatch.operators.windows import ONE_DAY, THREE_DAYS
from platterwatch.sources import parquet, reports, topics
from platterwatch.streaming import ingest, job
from platterwatch.streaming.deployment import Deployment, replay_exports
from platterwatch.streaming.job import StreamSettings
from platterwatch.streaming.window_results import (
    RANKING_TABLE_SCHEMA,
    ranking_job,
    ranking_table_job,
    temperature_job,
)
from tests.builders import (
    cleaned_payload,
    failed,
    day_millis,
    make_raw_payload,
    make_reading,
    collect_sorted_rows,
    write_export,
)
from tests.test_stream_timing import counts, read_published_messages, raw

DAYS = range(1, 6)


def make_unsorted_files(num_files: int) -> list[list[str]]:
    payloads = [
        make_raw_payload(day, serial=f"S{n}", failure=str(n % 2), degrees=f"3{n}")
        for day in DAYS
        for n in range(8)
    ]
    random.Random(0).shuffle(payloads)
    return [payloads[file_index::num_files] for file_index in range(num_files)]


@pytest.fixture
def exports(tmp_path) -> str:
    for file_index, payloads in enumerate(make_unsorted_files(3)):
        write_export(
            tmp_path / f"exports/{file_index}.csv", list(map(json.loads, payloads))
        )
    return str(tmp_path / "exports")


@pytest.mark.parametrize("batch_limit", [None, 1, 2])
def test_bounded_stream_over_unsorted_files_matches_batch_output(
    spark, feed, tmp_path, batch_limit
):
    for payloads in make_unsorted_files(4):
        feed.deliver(raw(*payloads))
    summaries = Deployment(
        spark,
        feed.settings(batch_limit=batch_limit),
        f"{tmp_path}/cleaned",
        feed.target,
    ).finish()
    republish.backfill_results(spark, feed.source, f"{tmp_path}/batch")
    assert summaries["temperature"].batches >= 4 / (batch_limit or 4)
    assert read_published_messages(spark, feed.target) == read_published_messages(
        spark, f"{tmp_path}/batch"
    )


def test_backlog_in_small_batches_drops_no_rows_and_leaves_last_window_open(
    spark, feed
):
    for rows in ([failed(3)], [failed(1)], [failed(1), failed(2)]):
        feed.deliver(rows)
    table_job = ranking_table_job(
        spark, feed.settings(batch_limit=1), feed.target, windows=ONE_DAY
    )
    table_job.take_backlog(day_millis(3))
    closed_windows = [(day_millis(1), 2), (day_millis(2), 1)]
    assert (
        collect_sorted_rows(
            parquet.read_files(spark, feed.target, RANKING_TABLE_SCHEMA),
            "ts",
            "failures",
        )
        == closed_windows
    )

    feed.deliver([failed(3), make_reading(4)])
    table_job.catch_up()
    rankings_df = parquet.read_files(spark, feed.target, RANKING_TABLE_SCHEMA)
    assert collect_sorted_rows(rankings_df, "ts", "failures") == [
        *closed_windows,
        (day_millis(3), 2),
    ]


def test_live_consumer_reads_published_exports_in_date_order(spark, feed, exports):
    csv_runs.publish_exports(spark, exports, feed.source)
    summary = temperature_job(
        spark, feed.settings(batch_limit=1), feed.target, windows=ONE_DAY
    ).catch_up()
    assert summary.late == 0
    assert counts(spark, feed.target) == [
        ("query1_day", day_millis(day), 8) for day in DAYS[:-1]
    ]
    assert (
        topics.read_messages(spark, feed.source).select("message_id").distinct().count()
        == 40
    )


@pytest.mark.parametrize("stops", [False, True])
def test_closed_window_drops_late_readings_with_or_without_restarts(
    spark, feed, caplog, stops
):
    daily_job = temperature_job(
        spark, feed.settings(batch_limit=1), feed.target, windows=ONE_DAY
    )
    for day in (1, 2, 1):
        feed.deliver(raw(make_raw_payload(day), None))
        if stops:
            daily_job.catch_up()
    daily_job.catch_up()
    assert counts(spark, feed.target) == [("query1_day", day_millis(1), 1)]
    warnings = [
        record.message.partition(": ")[2]
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    assert warnings == [
        f"2 received, 1 rejected, {late_count} late" for late_count in (0, 0, 1)
    ]


def test_end_signal_closes_windows_of_running_deployment(spark, feed, tmp_path):
    def deliver_and_request_end() -> None:
        feed.deliver(raw(make_raw_payload(1), make_raw_payload(1)))
        job.request_end(spark, feed.checkpoint)

    deployment = Deployment(
        spark, feed.settings(), f"{tmp_path}/cleaned", feed.target, ONE_DAY
    )
    job.run(
        deployment.jobs, end_signal=feed.checkpoint, meanwhile=deliver_and_request_end
    )
    assert counts(spark, feed.target) == [("query1_day", day_millis(1), 2)]


def test_replay_resumes_after_failure_and_matches_batch_reports(
    spark, feed, exports, tmp_path, monkeypatch
):
    def replay() -> None:
        replay_exports(
            spark,
            exports,
            feed.settings(batch_limit=2),
            f"{tmp_path}/results",
            feed.target,
        )

    def append_then_fail(*args) -> None:
        original_append(*args)
        raise OSError("the machine is gone")

    original_append = reports.append_once
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(reports, "append_once", append_then_fail)
        replay()
    replay()
    batch_writers = {
        "statistics": csv_runs.write_temperature_reports,
        "ranking": csv_runs.write_ranking_reports,
    }
    for report_type, write_reports in batch_writers.items():
        write_reports(spark, exports, f"{tmp_path}/{report_type}")
        expected = collect_sorted_rows(
            reports.open_report_table(spark, f"{tmp_path}/{report_type}").read()
        )
        assert (
            collect_sorted_rows(
                reports.read_appended(
                    spark, f"{feed.target}/{report_type}", report_type
                )
            )
            == expected
        )
    assert spark.read.csv(
        f"{feed.target}/statistics/topic=query1_day", header=True
    ).count() == len(DAYS)


def test_nanosecond_timestamps_are_preserved_and_windowed_by_raw_value(
    spark, feed, tmp_path
):
    millis_per_day = timedelta(days=1) // timedelta(milliseconds=1)
    first_ts = day_millis(2) * 10**6
    timestamps = [
        first_ts,
        first_ts + millis_per_day,
        first_ts + millis_per_day,
        2**63 - 1,
    ]
    feed.deliver(
        raw(*(cleaned_payload(timestamp=ts, failure=True) for ts in timestamps))
    )
    ingest.deduplication_job(
        spark, feed.settings().part("once"), f"{tmp_path}/once"
    ).catch_up()
    deduplicated_df = judge_cleaned(
        topics.read_messages(spark, f"{tmp_path}/once")
    ).select(*cleaned_fields())
    assert collect_sorted_rows(deduplicated_df, "timestamp") == [
        (ts,) for ts in sorted(set(timestamps))
    ]

    ranking_job(
        spark, feed.settings().part("ranking"), feed.target, "cleaned", THREE_DAYS
    ).finish()
    republish.backfill_results(
        spark, feed.source, f"{tmp_path}/batch", "cleaned", THREE_DAYS
    )
    rankings = read_published_messages(spark, feed.target)
    assert [(ts, entries[0][1]) for _, (ts, entries) in rankings] == [
        (first_ts, 2),
        (timestamps[3] // (3 * millis_per_day) * 3 * millis_per_day, 1),
    ]
    assert rankings == read_published_messages(spark, f"{tmp_path}/batch/query2_3days")


def test_retried_batch_is_deduplicated_but_source_resends_are_counted(
    spark, feed, tmp_path, monkeypatch
):
    # Simulate the broker with a Parquet directory that uses the Kafka connector's schema.
    broker_dir = tmp_path / "broker"
    offsets = iter(range(100))

    def produce(records: pa.Table) -> None:
        records_with_offsets = records.append_column(
            "offset", pa.array([next(offsets) for _ in range(len(records))])
        )
        spark.createDataFrame(records_with_offsets).selectExpr(
            "binary(key) key",
            "binary(value) value",
            "topic",
            "0 partition",
            "offset",
            "now() timestamp",
        ).write.parquet(str(broker_dir), "append")

    sent_batches = []
    feed.deliver(raw(make_raw_payload(1), make_raw_payload(1)))
    monkeypatch.setattr(
        topics,
        "topic_writer",
        lambda df, _: topics.to_kafka_records(
            df.withColumn("topic", lit("cleaned"))
        ).writeStream.foreachBatch(
            lambda batch_df, _: sent_batches.append(batch_df.toArrow())
        ),
    )
    ingest.cleaning_job(spark, feed.settings(), "kafka://broker/cleaned").catch_up()
    produce(sent_batches[0])
    produce(
        pa.table(
            {
                "topic": ["cleaned"] * 2,
                "key": ["A"] * 2,
                "value": [cleaned_payload(1)] * 2,
            }
        )
    )

    stream_df = spark.readStream.schema(
        spark.read.parquet(str(broker_dir)).schema
    ).parquet(str(broker_dir))
    monkeypatch.setattr(type(spark.readStream), "load", lambda *_, **__: stream_df)
    settings = StreamSettings("kafka://broker/cleaned", f"{tmp_path}/reader")
    daily_job = temperature_job(spark, settings, feed.target, "cleaned", ONE_DAY)
    daily_job.catch_up()
    produce(sent_batches[0])
    daily_job.finish()
    assert counts(spark, feed.target) == [("query1_day", day_millis(1), 4)]
