"""Tests for windowing and temperature statistics, using inputs small enough to verify by hand."""

import math
import statistics
from datetime import datetime

import pytest

from platterwatch.operators.temperature import compute_temperature_stats
from platterwatch.operators.windows import Windows
from tests.builders import (
    day_timestamp,
    make_df,
    day_millis,
    make_reading,
    collect_sorted_rows,
)

READINGS = [
    make_reading(1, degrees=10),
    *(make_reading(2, degrees=degrees) for degrees in (20, 22, 24)),
    make_reading(day_timestamp(5, microseconds=-1), degrees=30),
    *(make_reading(11, vault=1020, degrees=25) for _ in range(2)),
    *(make_reading(2, vault=vault, degrees=99) for vault in (999, 1021)),
]


def test_windows_align_to_epoch_and_weight_days_by_reading_count(spark):
    expected = [
        (1, day_millis(1), 1000, 1, 10.0, math.nan),
        (1, day_millis(2), 1000, 3, 22.0, 2.0),
        (1, day_millis(4), 1000, 1, 30.0, math.nan),
        (1, day_millis(11), 1020, 2, 25.0, 0.0),
        (3, day_millis(-1), 1000, 1, 10.0, math.nan),
        (3, day_millis(2), 1000, 4, 24.0, 4.320494),
        (3, day_millis(11), 1020, 2, 25.0, 0.0),
        (23, day_millis(-12), 1000, 5, 21.2, 7.293833),
        (23, day_millis(11), 1020, 2, 25.0, 0.0),
    ]
    actual = collect_sorted_rows(compute_temperature_stats(make_df(spark, READINGS)))
    assert actual == [pytest.approx(row, abs=1e-6, nan_ok=True) for row in expected]


def test_windows_extend_before_and_after_custom_origin(spark):
    stats_df = compute_temperature_stats(
        make_df(spark, READINGS),
        Windows((3,), datetime(2023, 4, 4, 6)),
        vaults=(1000, 1000),
    )
    assert collect_sorted_rows(stats_df, "ts", "count") == [
        (day_millis(-1.75), 1),
        (day_millis(1.25), 3),
        (day_millis(4.25), 1),
    ]


def test_reading_is_assigned_to_all_overlapping_sliding_windows(spark):
    stats_df = compute_temperature_stats(
        make_df(spark, [make_reading(-20_000, vault=5)]),
        Windows((3,), slide_days=1),
        vaults=None,
    )
    assert collect_sorted_rows(stats_df, "ts") == [
        (day_millis(day),) for day in (-20_002, -20_001, -20_000)
    ]


@pytest.mark.parametrize(
    "values", [[2**31 - 1] * 40 + [2**31 - 2], [-(2**31), 2**31 - 1] * 20]
)
def test_extreme_values_do_not_cause_overflow_or_catastrophic_cancellation(
    spark, values
):
    readings_df = make_df(spark, [make_reading(degrees=value) for value in values])
    (row,) = collect_sorted_rows(
        compute_temperature_stats(readings_df, Windows((1,))),
        "mean_s194",
        "stddev_s194",
    )
    assert row == pytest.approx(
        (statistics.mean(values), statistics.stdev(values)), rel=1e-14
    )


def test_stats_are_identical_regardless_of_partitioning(spark):
    readings_df = make_df(
        spark,
        [make_reading(1 + index % 5, degrees=index * 37 % 61) for index in range(300)],
    )
    assert collect_sorted_rows(
        compute_temperature_stats(readings_df.repartition(7))
    ) == collect_sorted_rows(compute_temperature_stats(readings_df.coalesce(1)))


@pytest.mark.parametrize(
    "options",
    [
        {"days": ()},
        {"days": (0,)},
        {"days": (1.5,)},
        {"days": (3, 3)},
        {"slide_days": 2},
    ],
)
def test_invalid_window_options_raise(options):
    with pytest.raises(ValueError):
        Windows(**options)
