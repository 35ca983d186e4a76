"""Test boundary conditions of the batch analyses and the accuracy of approximate aggregations."""

import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from platterwatch.operators import (
    arrival,
    disk_history,
    fleet,
    heat,
    outliers,
    population,
    reliability,
)
from platterwatch.plans.quality import approx_delivery_latency
from tests.builders import (
    day_timestamp,
    failed,
    make_df,
    make_reading,
    collect_sorted_rows,
)
from tests.comparing import connect


def april_date(day: int) -> date:
    return day_timestamp(day).date()


def test_z_score_of_exactly_three_is_not_an_outlier(spark):
    peers = [29, 29, 30, 31, 31]
    temperatures_by_vault = {
        1: [*peers, 33],
        2: [*peers, 34],
        3: [*peers[1:], 99],
        4: [30] * 9 + [99],
    }
    rows = [
        make_reading(vault=vault, degrees=degrees)
        for vault, values in temperatures_by_vault.items()
        for degrees in values
    ]
    assert collect_sorted_rows(
        outliers.find_temperature_outliers(make_df(spark, rows + rows)),
        "vault_id",
        "z_score",
    ) == [(2, 4.0)]


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    values = [0] * 60 + [4**power for power in range(1, 16)]
    rows = [make_reading(degrees=degrees) for degrees in values] + [
        make_reading(vault=1, degrees=7)
    ]
    stats_df = outliers.compute_sigma_clipped_stats(make_df(spark, rows))
    expected = [(1, 1, 7, 0, 0), (1000, 60, 0, 15, 15)]
    assert (
        collect_sorted_rows(
            stats_df, "vault_id", "count", "mean_s194", "removed", "rounds"
        )
        == expected
    )


def test_exact_five_degree_rise_alerts_despite_floating_point_error(spark):
    assert 49 / 3 - 34 / 3 < 5
    temperatures_by_day = {1: [90], 2: [11, 11, 12], 9: [16, 16, 17], 17: [60]}
    shifts_df = heat.detect_temperature_shifts(
        make_df(
            spark,
            [
                make_reading(day, degrees=value)
                for day in temperatures_by_day
                for value in temperatures_by_day[day]
            ],
        )
    )
    assert collect_sorted_rows(shifts_df, "event_date", "alert") == [
        (april_date(day), day == 9) for day in temperatures_by_day
    ]


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_vault_change_closes_validity_interval_even_within_one_hour(
    spark, crowded_above
):
    minutes_and_vaults = [
        (-5, 1),
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 3),
        (4, 2),
        (5, 1),
        (6000, 1),
    ]
    rows = [
        make_reading(day_timestamp(2, minutes=minutes), vault=vault)
        for minutes, vault in minutes_and_vaults
    ]
    superseded_row = make_reading(
        day_timestamp(2, minutes=3), vault=9, received_at=day_timestamp(1)
    )
    history_df = disk_history.build_vault_history(
        make_df(spark, [*rows, superseded_row]), crowded_above
    )
    start_times = [day_timestamp(2, minutes=minutes) for minutes in (-5, 1, 2, 4, 5)]
    expected = list(
        zip(start_times, [*start_times[1:], None], [1, 2, 3, 2, 1], [2, 1, 2, 1, 2])
    )
    assert (
        collect_sorted_rows(
            history_df, "valid_from", "valid_to", "vault_id", "readings"
        )
        == expected
    )


def test_interpolates_seven_day_gaps_but_not_eight_day_gaps(spark):
    series_df = disk_history.interpolate_daily_temperatures(
        make_df(
            spark,
            [
                make_reading(1, degrees=20),
                make_reading(9, degrees=36),
                make_reading(18),
            ],
        )
    )
    expected_interpolation = [
        (april_date(day), 18 + 2 * day, 1 < day < 9) for day in range(1, 10)
    ]
    assert collect_sorted_rows(series_df, "event_date", "temperature", "filled") == [
        *expected_interpolation,
        (april_date(18), 30, False),
    ]


def test_consistency_check_compares_hours_across_days_with_nulls(spark):
    rows = [
        *(
            make_reading(day, "BACKWARDS", hours=hours)
            for day, hours in [(1, 50), (2, None), (3, 40), (3, 10), (4, 45)]
        ),
        *(
            make_reading(day, "UNDEAD", failure=day == 2)
            for day in (1, 2, 2.5, 3, 3.5, 9)
        ),
        *(make_reading(1, "TWINS", model=model) for model in ("M", "m", "M", None)),
        *(
            make_reading(day, "FINE", model=model)
            for day, model in [(1, "M"), (2, None)]
        ),
    ]
    expected = [("BACKWARDS", 1, 0, 1), ("TWINS", 2, 0, 0), ("UNDEAD", 1, 2, 0)]
    assert (
        collect_sorted_rows(disk_history.find_inconsistent_disks(make_df(spark, rows)))
        == expected
    )


def test_reporting_gaps_exclude_days_without_fleet_readings(spark):
    serials_by_day = {-9000: "ABCD", 1: "ABCD", 2: "AB", 3: "A", 6: "ABCD"}
    rows = [
        make_reading(day, serial)
        for day in serials_by_day
        for serial in serials_by_day[day]
    ] + [make_reading(5, vault=1), make_reading(7, vault=2)]
    assert collect_sorted_rows(fleet.find_reporting_gaps(make_df(spark, rows))) == [
        (1000, april_date(3), 1, 4.0),
        (1000, april_date(5), 0, 4.0),
    ]


def test_watermark_excludes_readings_with_same_arrival_time(spark):
    rows = [
        make_reading(day_timestamp(2, hours=6), received_at=day_timestamp(3)),
        make_reading(1, received_at=day_timestamp(3)),
        failed(1, received_at=day_timestamp(3, microseconds=1)),
    ]
    late_drops_df = arrival.lateness_losses(
        make_df(spark, rows), window_days=(1, 23), delay_hours=(6, 7)
    )
    assert collect_sorted_rows(late_drops_df) == [
        (1, 6, 3, 1, 1),
        (1, 7, 3, 0, 0),
        (23, 6, 3, 0, 0),
        (23, 7, 3, 0, 0),
    ]


def test_age_quartiles_count_each_disk_once_without_interpolation(spark):
    rows = [
        make_reading(1, serial, hours=hours)
        for serial, hours in zip("AABCDE", (1, 10, 20, 30, 40, 50))
    ]
    quartiles_df = population.compute_age_quartiles(make_df(spark, rows)).drop(
        "window_days", "ts", "vault_id"
    )
    assert collect_sorted_rows(quartiles_df) == [(5, 10, 20, 30, 40, 50)] * 3


def test_warning_signs_are_combined_across_days(spark):
    rows = [
        make_reading(1, "A", s5=1),
        failed(2, "A", s198=2),
        make_reading(1, "B", s5=3, s187=None),
        make_reading(1, "C", s5=-1),
    ]
    lift_df = reliability.compute_warning_sign_lift(make_df(spark, rows))
    assert collect_sorted_rows(lift_df) == [
        ("s198", 1, 1, 3.0),
        ("s5", 2, 1, 1.5),
        ("s5+s198", 1, 1, 3.0),
    ]


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    readings_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(id % 100) event_time",
        "1 vault_id",
        "string(id) serial_number",
    )
    sketches_df = population.build_daily_disk_sketches(readings_df)
    assert len(sketches_df.first().sketch) < 20_000
    assert population.estimate_active_disks(
        sketches_df
    ).first().approx_disks == pytest.approx(300_000, rel=0.03)


def assert_quantiles_within_rank_error(summary: tuple, delays: np.ndarray) -> None:
    _, num_readings, *estimates, max_delay = summary
    assert (num_readings, max_delay) == (len(delays), delays.max())
    for quantile, estimate in zip((0.5, 0.99, 0.999), estimates):
        tolerance = 0.0002 * num_readings + 1
        assert estimate in delays
        assert (
            (delays < estimate).sum() + 1 - tolerance
            <= quantile * num_readings
            <= (delays <= estimate).sum() + tolerance
        )


def test_latency_percentiles_are_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    with connect(data_dir) as connection:
        delays_pdf = pa.table(
            connection.sql(
                "SELECT received_at::DATE AS day, "
                "epoch_us(received_at) // 1000 - epoch_us(event_time) // 1000 AS delay "
                "FROM disk_readings WHERE event_time IS NOT NULL"
            )
        ).to_pandas()
    summaries = collect_sorted_rows(approx_delivery_latency(spark, data_dir))
    for summary, (day, group) in zip(summaries, delays_pdf.groupby("day"), strict=True):
        assert summary[0] == day
        assert_quantiles_within_rank_error(summary, group.delay.to_numpy())


def test_latency_allows_negative_delays_and_excludes_null_event_times(spark):
    delays = random.Random(1).sample(range(-500, 500), 301)
    rows = [
        make_reading(
            day_timestamp(5, milliseconds=-delay), received_at=day_timestamp(5)
        )
        for delay in delays
    ] + [make_reading(None)]
    (summary,) = collect_sorted_rows(arrival.delivery_latency(make_df(spark, rows)))
    assert_quantiles_within_rank_error(summary, np.array(delays))
