"""End-to-end CLI tests, from CSV exports to CSV reports."""

import json
from pathlib import Path

import pytest

from platterwatch import cli
from platterwatch.jobs import upserts
from platterwatch.operators.result_messages import decode_rankings, decode_statistics
from platterwatch.sources import reports, topics
from platterwatch.streaming import disks
from tests.builders import (
    cleaned_payload,
    failed,
    message,
    day_millis,
    make_reading,
    make_record,
    collect_sorted_rows,
    write_export,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda _name, _settings: spark)
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def exports(tmp_path) -> Path:
    records = [
        make_record(
            f"2023-04-0{day}T00:00:00.000000",
            serial,
            failure=str(day % 2),
            vault=vault,
            degrees=f"3{day}.0",
        )
        for day in range(1, 6)
        for serial in "AB"
        for vault in ("1000", "7")
    ]
    write_export(
        tmp_path / "exports/a.csv",
        [*records, make_record(serial="bad"), ["not a date"]],
    )
    return tmp_path / "exports"


def test_topic_pipeline_matches_direct_reports(spark, run, exports, tmp_path, capsys):
    run("publish --source @exports --target @raw")
    run(
        "deploy --source @raw --cleaned @cleaned --target @results --checkpoint @state/deploy --until finished"
    )
    run(
        "export --source @results --target @appended --checkpoint @state/export --until caught-up"
    )
    assert (
        "cleaner: RunSummary(batches=1, received=21, rejected=1, late=0)"
        in capsys.readouterr().out
    )

    for query, kind in (("temperature", "statistics"), ("ranking", "ranking")):
        run(f"report {query} --source @exports --target @{query}")
        direct_rows = collect_sorted_rows(
            reports.open_report_table(spark, str(tmp_path / query)).read()
        )
        assert direct_rows and direct_rows == collect_sorted_rows(
            reports.read_appended(spark, str(tmp_path / "appended" / kind), kind)
        )


def test_stream_command_accepts_feed_window_and_vault_options(
    spark, run, exports, tmp_path
):
    run("publish --source @exports --target @raw")
    run(
        "clean --source @raw --target @cleaned --checkpoint @state/cleaner --until caught-up"
    )
    for feed, source in (("csv", "exports"), ("cleaned", "cleaned")):
        run(
            f"stream temperature --feed {feed} --source @{source} --target @out/{feed} --checkpoint @state/{feed} "
            "--days 4 --origin 2023-04-01 --vaults 0:10 --until finished"
        )
        stats_df = decode_statistics(
            topics.read_messages(spark, f"{tmp_path}/out/{feed}/query1_4days")
        )
        assert collect_sorted_rows(stats_df, "ts", "vault_id", "count") == [
            (day_millis(1), 7, 8),
            (day_millis(5), 7, 2),
        ]


def test_separate_streaming_jobs_match_backfill_rankings(
    spark, run, exports, tmp_path, capsys
):
    run(
        "stream ranking --feed csv --separate --source @exports --target @live --checkpoint @state --until finished"
    )
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == [
        "query2_day",
        "query2_3days",
        "query2_alldays",
    ]
    run("backfill --feed csv --source @exports --target @batch")
    live_df, batch_df = (
        decode_rankings(topics.read_messages(spark, f"{tmp_path}/{target}"))
        for target in ("live", "batch")
    )
    assert live_df.count() == 7
    assert sorted(live_df.collect()) == sorted(batch_df.collect())


def test_quarantined_messages_are_repaired_and_replayed(spark, run, exports, tmp_path):
    run("publish --source @exports --target @raw")
    run("quarantine --source @raw --target @quarantine")
    run("repair --source @quarantine --target @repaired")
    ((payload,),) = collect_sorted_rows(
        topics.read_messages(spark, f"{tmp_path}/repaired"), "payload"
    )
    assert json.loads(payload) == make_record(serial="BAD")


def test_archive_commands_write_tables_readable_by_library(spark, run, feed, tmp_path):
    feed.deliver([make_reading(1), failed(2)])
    run(
        "watch inventory --source @source --target @inventory --checkpoint @state --until caught-up"
    )
    for _ in range(2):
        run("upsert daily-temperature --source @source --target @daily")
    assert collect_sorted_rows(
        disks.read_inventory(spark, f"{tmp_path}/inventory"), "serial_number"
    ) == [("A",)]
    assert collect_sorted_rows(
        upserts.DailyTemperature(spark, f"{tmp_path}/daily").read(), "count"
    ) == [(1,), (1,)]


def test_upsert_is_idempotent_across_equivalent_source_paths(
    spark, run, feed, tmp_path
):
    feed.deliver([make_reading(1)])
    run("upsert daily-temperature --source @source --target @daily")
    feed.deliver([make_reading(1), make_reading(1)])
    max(Path(feed.source).iterdir()).rename(f"{feed.source}/[new] 100%.parquet")
    for source in ("@source", "file://@source/", "@source/../source"):
        run(f"upsert daily-temperature --source {source} --target @daily")
    assert collect_sorted_rows(
        upserts.DailyTemperature(spark, f"{tmp_path}/daily").read(), "count"
    ) == [(3,)]


def test_replay_and_end_commands_close_all_windows(spark, run, exports, tmp_path):
    run(
        "replay --exports @exports --source @raw --results @results --target @reports --checkpoint @replay --days 1"
    )
    run("end --checkpoint @live")
    run("stream temperature --source @raw --target @again --checkpoint @live --days 1")
    replayed_rows = collect_sorted_rows(
        reports.read_appended(spark, f"{tmp_path}/reports/statistics", "statistics")
    )
    assert len(replayed_rows) == 5
    assert replayed_rows == collect_sorted_rows(
        decode_statistics(topics.read_messages(spark, f"{tmp_path}/again"))
    )


def test_compaction_keeps_only_latest_version_of_each_reading(
    spark, run, feed, tmp_path
):
    for degrees in (20, 21):
        feed.deliver([make_reading(1, degrees=degrees)])
        run("upsert current-readings --source @source --target @current")
    run("compact --target @current")
    stored_df = upserts.CurrentReadings(
        spark, f"{tmp_path}/current"
    ).table.stored.read()
    assert collect_sorted_rows(stored_df, "s194_temperature_celsius") == [(21,)]


def test_alerts_use_precomputed_thresholds(spark, run, feed, tmp_path):
    feed.deliver([make_reading(degrees=40) for _ in range(30)])
    run("derive heat-limits --source @source --target @limits")
    feed.deliver([message(cleaned_payload(degrees=degrees)) for degrees in (40, 41)])
    run(
        "alert --source @source --limits @limits --target @alerts --checkpoint @state --until caught-up"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/alerts"),
        "s194_temperature_celsius",
        "limit_s194",
    ) == [(41, 40)]


def test_query_command_writes_full_result(spark, run, data_root, tmp_path):
    run(f"query lateness_losses --tables {data_root}/sf0.001 --output @losses")
    assert spark.read.parquet(f"{tmp_path}/losses").count() == 12


def test_query_help_lists_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "The annualised failure rate of each disk model" in capsys.readouterr().out


def test_rejects_invalid_window_size_before_running(run, capsys):
    with pytest.raises(SystemExit):
        run("backfill --source @raw --target @results --days 0")
    assert "window sizes must be positive whole days" in capsys.readouterr().err
