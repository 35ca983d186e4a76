"""Tests for output timing and late data handling in streaming jobs."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platterwatch.functions.days import DAY_MS
from platterwatch.operators.result_messages import decode_statistics
from platterwatch.operators.windows import ONE_DAY, Windows
from platterwatch.sources import parquet, topics
from platterwatch.sources.versioned import VersionedTable
from platterwatch.streaming import (
    bursts,
    disks,
    evaluation,
    heat,
    heat_failures,
    ingest,
    job,
    leaderboard,
    report_writer,
    strict_daily,
)
from platterwatch.streaming.deployment import Deployment
from platterwatch.streaming.window_results import (
    STATISTICS_TABLE_SCHEMA,
    ranking_job,
    temperature_job,
)
from tests.builders import (
    day_timestamp,
    cleaned_payload,
    failed,
    message,
    day_millis,
    make_raw_payload,
    make_reading,
    collect_sorted_rows,
)


def raw(*payloads: str | None) -> list[dict]:
    return [message(payload) for payload in payloads]


def read_published_messages(spark, address: str) -> list[tuple[str, list]]:
    messages = collect_sorted_rows(
        topics.read_messages(spark, address), "topic", "payload"
    )
    return [(topic, json.loads(payload)) for topic, payload in messages]


def counts(spark, address: str) -> list[tuple]:
    return collect_sorted_rows(
        decode_statistics(topics.read_messages(spark, address)), "topic", "ts", "count"
    )


def test_ranking_window_closes_on_healthy_reading_but_not_invalid_reading(spark, feed):
    stream_job = ranking_job(spark, feed.settings(), feed.target, windows=ONE_DAY)
    feed.deliver(
        raw(
            make_raw_payload(1, failure="1"),
            make_raw_payload(1.999),
            make_raw_payload(9, serial="bad"),
            None,
        )
    )
    summary = stream_job.catch_up()
    assert (summary.received, summary.rejected) == (4, 2)
    assert read_published_messages(spark, feed.target) == []

    feed.deliver(raw(make_raw_payload(2)))
    stream_job.catch_up()
    assert read_published_messages(spark, feed.target) == [
        ("query2_day", [day_millis(1), [[1000, 1, [["Model A_1.0", "SN-1"]]]]])
    ]


def test_any_vault_advances_watermark_and_window_closes_after_delay(spark, feed):
    stream_job = temperature_job(
        spark, feed.settings(delay=timedelta(hours=12)), feed.target, windows=ONE_DAY
    )
    feed.deliver(raw(make_raw_payload(1), make_raw_payload(2.499, vault="5")))
    stream_job.catch_up()
    assert counts(spark, feed.target) == []

    feed.deliver(raw(make_raw_payload(1), make_raw_payload(2.5, vault="5")))
    stream_job.catch_up()
    assert counts(spark, feed.target) == [("query1_day", day_millis(1), 2)]


def test_reading_late_for_daily_window_still_counts_in_open_window(spark, feed):
    stream_job = temperature_job(
        spark, feed.settings(), feed.target, windows=Windows((1, 3))
    )
    feed.deliver(raw(make_raw_payload(2), make_raw_payload(3)))
    stream_job.catch_up()
    feed.deliver(raw(make_raw_payload(2), make_raw_payload(3)))
    assert stream_job.finish().late == 1
    expected = [
        ("query1_3days", day_millis(2), 4),
        ("query1_day", day_millis(2), 1),
        ("query1_day", day_millis(3), 2),
    ]
    assert counts(spark, feed.target) == expected

    assert stream_job.finish().batches == 0
    assert counts(spark, feed.target) == expected


def test_strict_daily_window_closes_by_next_batch_even_after_crash(spark, feed):
    stream_job = strict_daily.strict_daily_job(
        spark, feed.settings(batch_limit=1), feed.target
    )
    for days in ([1], [2, 1], [1, 2]):
        feed.deliver(raw(*map(cleaned_payload, days)))
    stream_job.catch_up()
    feed.forget_last_commit()
    feed.deliver(raw(*map(cleaned_payload, [1, 2])))
    stream_job.finish()
    stats_df = parquet.read_files(spark, feed.target, STATISTICS_TABLE_SCHEMA)
    assert collect_sorted_rows(stats_df, "ts", "count") == [
        (day_millis(1), 2),
        (day_millis(2), 3),
    ]


def test_replay_resumes_after_interruption(spark, feed, monkeypatch):
    feed.deliver(
        [
            message(cleaned_payload(event_day), received=arrival_day)
            for event_day, arrival_day in [(1, 1), (2, 2), (1, 2), (1, 3), (2, 3)]
        ]
    )
    original_iter = strict_daily.Replay.__iter__

    def interrupt_after_two_deliveries(replay):
        deliveries = original_iter(replay)
        yield next(deliveries)
        next(deliveries)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(strict_daily.Replay, "__iter__", interrupt_after_two_deliveries)
        strict_daily.replay_by_arrival_day(spark, feed.settings(), feed.target)
    strict_daily.replay_by_arrival_day(spark, feed.settings(), feed.target)
    stats_df = parquet.read_files(spark, feed.target, STATISTICS_TABLE_SCHEMA)
    assert collect_sorted_rows(stats_df, "ts", "count") == [
        (day_millis(1), 2),
        (day_millis(2), 2),
    ]


def test_episode_closes_only_after_full_day_without_overheating(spark, feed):
    stream_job = heat.episodes_job(spark, feed.settings(), feed.target)
    for rows, expected in [
        (
            [
                *(make_reading(day, degrees=45) for day in (1, 2, 3)),
                make_reading(4.5, degrees=44),
            ],
            [],
        ),
        ([make_reading(4.9, degrees=50), make_reading(5.9, "OTHER")], []),
        ([make_reading(6, degrees=60)], [(4, 50)]),
    ]:
        feed.deliver(rows)
        stream_job.catch_up()
        assert (
            collect_sorted_rows(
                parquet.read_files(spark, feed.target, heat.EPISODES_SCHEMA),
                "hot_days",
                "max_s194",
            )
            == expected
        )


def test_failure_exactly_one_day_later_extends_burst_across_batches(spark, feed):
    stream_job = bursts.bursts_job(spark, feed.settings(), feed.target)
    for rows, expected in [
        ([failed(1, "A"), failed(1, "B"), make_reading(2, "OTHER")], []),
        (
            [
                failed(2, "B"),
                failed(day_timestamp(3, microseconds=1), "C"),
                failed(3.5, "C"),
                make_reading(9),
            ],
            [(1000, day_timestamp(1), day_timestamp(2), 3, 2)],
        ),
    ]:
        feed.deliver(rows)
        stream_job.catch_up()
        assert (
            collect_sorted_rows(
                parquet.read_files(spark, feed.target, bursts.BURSTS_SCHEMA)
            )
            == expected
        )


def test_three_day_overheat_lookback_includes_start_and_excludes_failure_time(
    spark, feed
):
    stream_job = heat_failures.failures_after_heat_job(
        spark, feed.settings(), feed.target
    )
    event_times = [
        day_timestamp(1, microseconds=-1),
        day_timestamp(1),
        day_timestamp(4, microseconds=-1),
        day_timestamp(4),
    ]
    feed.deliver(
        [make_reading(event_time, degrees=45) for event_time in event_times] * 2
    )
    stream_job.catch_up()
    feed.deliver([failed(4), failed(4, "COOL")] * 2 + [make_reading(4.1, "OTHER")])
    stream_job.catch_up()
    matches_df = parquet.read_files(spark, feed.target, heat_failures.MATCHES_SCHEMA)
    assert collect_sorted_rows(matches_df, "serial_number", "hot_at") == [
        ("A", event_times[1]),
        ("A", event_times[2]),
        ("COOL", None),
    ]


def test_running_job_expires_history_outside_failure_lookback(spark, feed):
    for rows in (
        [make_reading(1, degrees=50)],
        [make_reading(8, degrees=50)],
        [failed(9), make_reading(10)],
    ):
        feed.deliver(rows)
    heat_failures.failures_after_heat_job(
        spark, feed.settings(batch_limit=1), feed.target
    ).catch_up()
    assert collect_sorted_rows(
        parquet.read_files(spark, feed.target, heat_failures.MATCHES_SCHEMA), "hot_at"
    ) == [(day_timestamp(8),)]
    retained_days = [
        int(batch_path.parent.name)
        for batch_path in Path(feed.checkpoint).glob("history/*/batch-*")
    ]
    assert retained_days == [day_millis(8) // DAY_MS]


def test_reporting_gap_is_emitted_while_open_and_updated_by_new_readings(spark, feed):
    stream_job = disks.silence_job(spark, feed.settings(), feed.target)
    for rows, expected in [
        ([failed(1), make_reading(4, "OTHER")], []),
        (
            [make_reading(day_timestamp(4, microseconds=1), "OTHER")],
            [("A", day_timestamp(1), None, True)],
        ),
        ([make_reading(6)], [("A", day_timestamp(1), day_timestamp(6), True)]),
        ([make_reading(3)], []),
    ]:
        feed.deliver(rows)
        stream_job.catch_up()
        assert collect_sorted_rows(disks.read_silences(spark, feed.target)) == expected


def test_late_failures_restore_vault_to_leaderboard(spark, feed):
    stream_job = leaderboard.leaderboard_job(spark, feed.settings(), feed.target)
    feed.deliver(
        [
            failed(1, "A", 99),
            *(failed(5, serial, vault) for vault in range(10) for serial in "AB"),
        ]
    )
    stream_job.catch_up()
    assert collect_sorted_rows(
        leaderboard.read_leaderboard(spark, feed.target), "vault_id"
    ) == [(vault,) for vault in range(10)]

    feed.deliver([failed(1, "B", 99)])
    stream_job.catch_up()
    ranked_rows = collect_sorted_rows(leaderboard.read_leaderboard(spark, feed.target))
    assert ranked_rows[0] == (1, 99, day_timestamp(1).date(), 2, "M, A, M, B")
    assert [vault for _, vault, *_ in ranked_rows[1:]] == list(range(9))


@pytest.mark.parametrize("build", [disks.silence_job, leaderboard.leaderboard_job])
def test_single_reading_batch_does_not_rewrite_or_scan_full_history(
    spark, feed, monkeypatch, build
):
    def get_row_counts_by_file() -> dict[Path, int]:
        return {
            file: pq.read_metadata(file).num_rows
            for file in Path(feed.target).rglob("*.parquet")
        }

    feed.deliver(
        [failed(day, f"S{disk}") for day in range(1, 60, 5) for disk in range(100)]
    )
    build(spark, feed.settings(), feed.target).catch_up()
    original_row_counts = get_row_counts_by_file()
    scanned_dfs = []
    original_read = VersionedTable.read
    stream_job = build(spark, feed.settings(), feed.target)
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda *args: scanned_dfs.append(original_read(*args)) or scanned_dfs[-1],
    )
    feed.deliver([failed(56.5, "S0")])
    stream_job.catch_up()
    assert (
        0
        < sum(
            row_count
            for file, row_count in get_row_counts_by_file().items()
            if file not in original_row_counts
        )
        <= 4
    )
    assert sum(df.count() for df in scanned_dfs) < 1200 / 5


def test_invalid_result_messages_are_routed_to_error_output(spark, feed):
    # These malformed payloads are synthetic test data.
    cases = [
        ("query1_day", "[1, 2, 3, 4, NaN]"),
        ("query1_day", "[1, 2147483648, 3, 4, 5]"),
        ("query2_day", "["),
        ("debug", "x"),
    ]
    feed.deliver([message(payload, topic) for topic, payload in cases])
    summary = report_writer.report_job(
        spark, feed.settings(), feed.target, ["statistics"]
    ).catch_up()
    errors_df = spark.read.parquet(f"{feed.target}/errors/*")
    assert collect_sorted_rows(errors_df, "topic", "reason") == [
        ("debug", "unknown_topic"),
        ("query1_day", "unreadable_payload"),
    ]
    assert summary.rejected == 2


def test_deployment_runs_stops_and_resumes(spark, feed, tmp_path):
    def create_deployment() -> Deployment:
        return Deployment(
            spark, feed.settings(), str(tmp_path / "cleaned"), feed.target
        )

    original_conf = spark.conf.getAll
    with create_deployment().running() as queries:
        feed.deliver(raw(make_raw_payload(2, failure="1"), make_raw_payload(3)))
        for query in queries:
            query.processAllAvailable()
        assert [topic for topic, _ in read_published_messages(spark, feed.target)] == [
            "query1_day",
            "query2_day",
        ]
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf

    feed.deliver(raw(make_raw_payload(3)))
    create_deployment().finish()
    assert [count for *_, count in counts(spark, feed.target)] == [3, 3, 1, 2]
    assert len(read_published_messages(spark, f"{feed.target}/query2_alldays")) == 1


def test_job_failure_stops_concurrent_jobs(spark, feed):
    def raise_sink_error(_batch_df, _batch_id):
        raise OSError("the sink is gone")

    feed.deliver(raw(make_raw_payload()))
    healthy_job = ingest.cleaning_job(
        spark, feed.settings().part("healthy"), feed.target
    )
    failing_writer = topics.stream_messages(
        spark, feed.source
    ).writeStream.foreachBatch(raise_sink_error)
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        job.run(
            [
                healthy_job,
                job.StreamJob(
                    spark, "broken", feed.settings().part("broken"), failing_writer
                ),
            ]
        )
    assert spark.streams.active == []


def test_evaluation_reports_metrics_for_six_jobs_that_each_consume_all_messages(
    spark, feed
):
    feed.deliver(
        [
            message(make_raw_payload(day, failure="1"), received=day)
            for day in (2, 3, 3, 5)
        ]
        + raw(None)
    )
    metrics = evaluation.evaluate(
        spark, feed.settings(), feed.target, deliveries=2
    ).collect()
    expected_window_counts = {"day": 3, "3days": 2, "alldays": 1}
    assert {row.topic: row.messages_out for row in metrics} == {
        f"{query}_{window}": count
        for query in ("query1", "query2")
        for window, count in expected_window_counts.items()
    }
    for row in metrics:
        assert row.messages_in == 5
        assert row.messages_per_second == pytest.approx(5 / row.busy_seconds)
        assert 0 < row.p50_latency_ms <= row.p999_latency_ms <= row.max_latency_ms
        assert 0 < row.distinct_latencies <= row.latency_samples


def test_pre_epoch_readings_in_backlog_are_not_dropped_as_late(spark, feed):
    days = (-30_000, -29_999, -29_998)
    feed.deliver([failed(day, serial, degrees=50) for day in days for serial in "AB"])
    cases = [
        (bursts.bursts_job, bursts.BURSTS_SCHEMA, 1),
        (heat.episodes_job, heat.EPISODES_SCHEMA, 2),
        (heat_failures.failures_after_heat_job, heat_failures.MATCHES_SCHEMA, 8),
    ]
    for build_job, schema, expected_count in cases:
        target = f"{feed.target}/{build_job.__name__}"
        build_job(spark, feed.settings().part(build_job.__name__), target).finish()
        assert parquet.read_files(spark, target, schema).count() == expected_count


def test_resuming_checkpoint_with_different_windows_raises(spark, feed):
    feed.deliver(raw(make_raw_payload(1)))
    temperature_job(spark, feed.settings(), feed.target, windows=ONE_DAY).catch_up()
    with pytest.raises(ValueError, match="use a new checkpoint"):
        temperature_job(
            spark, feed.settings(), feed.target, windows=Windows((7,))
        ).finish()

    feed.deliver(raw(make_raw_payload(1), make_raw_payload(2)))
    temperature_job(spark, feed.settings(), feed.target, windows=ONE_DAY).catch_up()
    assert counts(spark, feed.target) == [("query1_day", day_millis(1), 2)]


def test_file_with_old_modification_time_is_ingested(spark, feed):
    stream_job = ingest.cleaning_job(spark, feed.settings(), feed.target)
    for file_age in (timedelta(0), timedelta(days=90)):
        feed.deliver(raw(make_raw_payload()), file_age)
        assert stream_job.catch_up().received == 1
