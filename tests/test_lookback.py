"""Tests for the data sent through the driver when joining failures to earlier readings."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa

from platterwatch.operators import heat_matches, lookups
from platterwatch.streaming import heat_failures
from tests.builders import (
    ARCHIVE_ARROW_SCHEMA,
    day_timestamp,
    failed,
    make_reading,
    collect_sorted_rows,
)


def test_lookup_contains_only_disks_exceeding_cell_row_limit(spark, monkeypatch):
    lookup_keys = set()

    def spy_look_up(df, lookup_df, *args):
        lookup_keys.update(collect_sorted_rows(lookup_df, "serial_number"))
        return lookups.look_up(df, lookup_df, *args)

    monkeypatch.setattr(heat_matches, "look_up", spy_look_up)
    failures = [failed(3, serial) for serial in ("COOL", "CROWD", "WARM")]
    hot_readings = [
        make_reading(2, serial, degrees=50)
        for serial in ("CROWD", "CROWD", "CROWD", "WARM", "WORKING")
    ]
    input_dfs = [
        spark.createDataFrame(pa.Table.from_pylist(rows, ARCHIVE_ARROW_SCHEMA))
        for rows in (failures, hot_readings)
    ]
    with heat_matches.heat_matches(
        *input_dfs, timedelta(hours=72), cell_rows=2
    ) as matches_df:
        actual = collect_sorted_rows(matches_df, "serial_number", "hot_at")
    assert actual == [
        ("COOL", None),
        *[("CROWD", day_timestamp(2))] * 3,
        ("WARM", day_timestamp(2)),
    ]
    assert lookup_keys == {("CROWD",)}


def test_pending_failures_use_few_state_partitions_and_temporary_staging_files(
    spark, feed, monkeypatch
):
    input_files = []

    def spy_heat_matches(failures_df, *args):
        input_files.extend(failures_df.inputFiles())
        return heat_matches.heat_matches(failures_df, *args)

    monkeypatch.setattr(heat_failures, "heat_matches", spy_heat_matches)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    feed.deliver([make_reading(2, degrees=50), failed(3)])
    heat_failures.failures_after_heat_job(
        session, feed.settings(), feed.target
    ).finish()

    checkpoint = Path(feed.checkpoint)
    assert input_files and all("/history/_staging-" in file for file in input_files)
    assert not list(checkpoint.glob("history/_staging-*"))
    assert len(list(checkpoint.glob("query/state/0/[0-9]*"))) == 2
