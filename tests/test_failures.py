"""Tests for the failure ranking and its message and report formats."""

import json
import math
import random

import pytest

from platterwatch.operators import failures, result_messages
from platterwatch.operators.temperature import compute_temperature_stats
from platterwatch.operators.windows import (
    ALL_WINDOWS,
    ONE_DAY,
    THREE_DAYS,
    WINDOW_KEYS,
    Windows,
)
from tests.builders import (
    day_timestamp,
    failed,
    make_df,
    day_millis,
    make_reading,
    collect_sorted_rows,
)

FAILURES = [
    *(failed(4, serial, 1000) for serial in "JI"),
    *(failed(day, serial, 1001) for day, serial in zip((2, 2, 3, 3), "ABCD")),
    *(failed(3, serial, 1002) for serial in "EFG"),
    *(failed(2, serial, 1003) for serial in "HH"),
    *(failed(2, "Z", vault) for vault in range(2001, 2009)),
    make_reading(2, "HEALTHY", 1),
]


def test_vaults_rank_by_peak_daily_failures_then_date_then_id(spark):
    ranking_df = failures.flatten_ranking(
        failures.build_failure_ranking(make_df(spark, FAILURES), THREE_DAYS), ["ts"]
    )
    assert collect_sorted_rows(ranking_df) == [
        (day_millis(2), 1, 1002, 3, "M, E, M, F, M, G"),
        (day_millis(2), 2, 1001, 2, "M, A, M, B"),
        (day_millis(2), 3, 1003, 2, "M, H"),
        (day_millis(2), 4, 1000, 2, "M, I, M, J"),
        *((day_millis(2), rank, 1996 + rank, 1, "M, Z") for rank in range(5, 11)),
    ]


def test_disks_sort_by_model_then_serial_in_code_point_order(spark):
    disks = [("A", "\U0001f4be"), ("A", "Ｚ"), ("A B", "1"), ("A", "a"), ("A", "Z")]
    readings_df = make_df(
        spark, [failed(1, serial, model=model) for model, serial in disks]
    )
    daily_df = failures.collect_failed_disks(failures.count_disk_failures(readings_df))
    assert [tuple(disk) for disk in daily_df.first().disks] == sorted(disks)


def test_window_ranking_from_daily_top_ten_matches_full_ranking(spark):
    rng = random.Random(3)
    readings_df = make_df(
        spark, [failed(rng.randrange(30), "A", rng.randrange(40)) for _ in range(900)]
    )
    daily_df = failures.collect_failed_disks(failures.count_disk_failures(readings_df))
    expected, actual = (
        collect_sorted_rows(
            failures.flatten_ranking(
                failures.rank_windows(df, ALL_WINDOWS), WINDOW_KEYS
            )
        )
        for df in (daily_df, failures.rank_days(daily_df))
    )
    assert actual == expected


def test_ranking_rejects_windows_not_aligned_to_midnight(spark):
    with pytest.raises(ValueError, match="midnight"):
        failures.build_failure_ranking(
            make_df(spark, FAILURES), Windows((3,), day_timestamp(1.5))
        )


def test_ranking_message_round_trips_as_nested_json(spark):
    readings_df = make_df(
        spark, [failed(1, 'q"\\\n', 7), failed(1, "é", 7), failed(1, "]]", 5)]
    )
    entries_df = failures.collect_entries(
        failures.build_failure_ranking(readings_df, ONE_DAY), WINDOW_KEYS
    )
    rankings_df = result_messages.with_topic(entries_df, "query2", (1,))
    encoded_df = result_messages.encode_rankings(rankings_df)

    ((topic, payload, key),) = collect_sorted_rows(encoded_df)
    assert (topic, key) == ("query2_day", str(day_millis(1)))
    assert json.loads(payload) == [
        day_millis(1),
        [[7, 2, [["M", 'q"\\\n'], ["M", "é"]]], [5, 1, [["M", "]]"]]]],
    ]
    assert (
        result_messages.decode_rankings(encoded_df).collect() == rankings_df.collect()
    )


def test_statistics_message_encodes_unquoted_nan_and_preserves_precision(spark):
    readings_df = make_df(
        spark,
        [
            make_reading(1),
            *(make_reading(40, degrees=degrees) for degrees in (1, 1, 2)),
        ],
    )
    stats_df = result_messages.with_topic(
        compute_temperature_stats(readings_df, Windows((7,))), "query1", (7,)
    )
    encoded_df = result_messages.encode_statistics(stats_df)

    assert collect_sorted_rows(encoded_df)[0] == (
        "query1_7days",
        f"[{day_millis(-1)},1000,1,30.0,NaN]",
        f"{day_millis(-1)}/1000",
    )
    single_reading_stats, multi_reading_stats = collect_sorted_rows(
        result_messages.decode_statistics(encoded_df)
    )
    assert math.isnan(single_reading_stats[-1])
    assert multi_reading_stats == collect_sorted_rows(stats_df)[1]
