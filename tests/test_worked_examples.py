"""Test reports against small, hand-computed examples covering ties, nulls and boundary conditions."""

import json
import math
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platterwatch.jobs.intake import IngestCounts
from platterwatch.jobs.reconciliation import reconcile_runs
from platterwatch.operators.latency import (
    compute_latency_percentiles,
    compute_result_latencies,
)
from platterwatch.plans import fleet, heat, quality, rankings, reliability, results
from tests.builders import (
    to_arrow_table,
    day_timestamp,
    cleaned_payload,
    failed,
    make_df,
    message,
    day_millis,
    make_raw_payload,
    make_reading,
    make_record,
    collect_sorted_rows,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that writes input rows to Parquet, runs a query on them and returns the sorted result."""

    def run_query(query, disk_readings=None, **tables) -> list[tuple]:
        for name, rows in (
            {"disk_readings": disk_readings} if disk_readings else tables
        ).items():
            pq.write_table(to_arrow_table(rows), tmp_path / f"{name}.parquet")
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def day(day_number: int) -> date:
    return day_timestamp(day_number).date()


def make_csv_export_rows(*records: list[str]) -> list[dict]:
    lines = enumerate([make_record(serial="HEADER"), *records], start=1)
    return [
        {
            "line_id": n,
            "file_name": "a.csv",
            "line_no": n,
            "line_text": ",".join(fields),
        }
        for n, fields in lines
    ]


def make_ranking_payload(ts: int, *entries: tuple[int, int, str]) -> str:
    return json.dumps(
        [
            ts,
            [
                [vault, count, [["M", serial] for serial in disks]]
                for vault, count, disks in entries
            ],
        ]
    )


def test_feed_quality_counts_duplicates_on_arrival_date(answer):
    day1_payloads = [
        make_raw_payload(1),
        make_raw_payload(1, failure="2"),
        None,
        make_raw_payload(1, failure=" -1 ", degrees=""),
    ]
    day2_payloads = [
        make_raw_payload(1),
        make_raw_payload(2),
        json.dumps(make_record(failure="1")[:25]),
    ]
    messages = [
        message(payload, received=received_day)
        for received_day, payloads in ((1.999, day1_payloads), (2, day2_payloads))
        for payload in payloads
    ]
    expected = [(day(1), 4, 2, 1, 1, 1), (day(2), 3, 2, 1, 0, 0)]
    assert answer(quality.daily_feed_quality, raw_messages=messages) == expected


def test_feeds_match_only_when_value_sets_are_equal(answer):
    raw = [
        ("RAW", 30),
        ("SAME", 30),
        ("SAME", 30),
        ("MORE", 30),
        ("MORE", 31),
        ("OTHER", 30),
    ]
    cleaned = [("CLEAN", 30), ("SAME", 30), ("MORE", 30), ("OTHER", 29)]
    assert answer(
        quality.reconcile_feeds,
        raw_messages=[
            message(make_raw_payload(serial=serial, model="M", degrees=f"{value}.9"))
            for serial, value in raw
        ],
        clean_messages=[
            message(cleaned_payload(serial=serial, degrees=value))
            for serial, value in cleaned
        ],
    ) == [(day(1), 1, 1, 1, 2)]


def test_smart_attribute_profile_uses_strict_numeric_parsing(answer):
    records = [
        [*make_record(), value] for value in ("-0.5", "9999999999", "", " 1", "1e3")
    ]
    profile = answer(
        quality.smart_attribute_profile,
        csv_lines=make_csv_export_rows(
            *records, make_record(), make_record(serial="bad")
        ),
    )
    assert profile[0][1:] == (5, 6, 6, 0, None, None, None)
    assert profile[-1][1:] == (26, 5, 1, 2, -0.5, 9_999_999_999, 4_999_999_999.25)


def test_temperature_subtotals_compute_median_per_grouping_level(answer):
    samples = [(1, "A", 10), (1, "A", 20), (1, "B", 60), (2, "A", 30), (2, None, 99)]
    rows = [
        make_reading(2, vault=vault, model=model, degrees=value)
        for vault, model, value in samples
    ]
    stats_by_group = {
        row[1:4]: row[4:] for row in answer(heat.fleet_temperature_subtotals, rows)
    }
    assert len(stats_by_group) == 8 and math.isnan(stats_by_group["vault", 2, None][2])
    assert stats_by_group["model", None, "A"] == (3, 20, 10, 20)
    assert stats_by_group["vault", 1, None] == (3, 30, math.sqrt(700), 20)
    assert stats_by_group["fleet", None, None] == (
        4,
        30,
        pytest.approx(math.sqrt(1400 / 3)),
        25,
    )


def test_hottest_disks_break_ties_by_serial_and_report_earliest_peak(answer):
    rows = [
        make_reading(event_day, "Z", degrees=value)
        for event_day, value in ((2, -9), (4, -1), (3, -1), (5, 80))
    ]
    rows += [make_reading(2, serial, degrees=-5) for serial in "aJIHGFEDCBA"]
    expected = [
        (1, "Z", -1, day_timestamp(3)),
        *(
            (rank, serial, -5, day_timestamp(2))
            for rank, serial in enumerate("ABCDEFGHI", 2)
        ),
    ]
    assert [row[2:] for row in answer(heat.hottest_disks, rows)] == [
        *expected,
        (1, "Z", 80, day_timestamp(5)),
    ]


def test_vault_health_deduplicates_readings_and_counts_failures_with_null_temperature(
    answer,
):
    rows = [make_reading(1, "A", degrees=45)] * 2 + [
        make_reading(1, "B", degrees=44),
        make_reading(1, None, degrees=61),
    ]
    rows += [failed(1, "B", degrees=None), make_reading(2, None, degrees=None)]
    expected = [
        (day(1), 1000, 4, 2, 1, 1, 50, 61),
        (day(2), 1000, 1, 0, 0, 0, None, None),
    ]
    assert answer(fleet.vault_daily_health, rows) == expected


def test_fleet_turnover_keeps_disks_in_service_across_gaps_and_has_no_exits_on_last_day(
    answer,
):
    rows = [
        make_reading(1, "GAP"),
        make_reading(4, "GAP"),
        failed(1, "BAD"),
        make_reading(2, "BAD"),
    ]
    rows += [make_reading(2, "GONE"), failed(4, "NEW")]
    expected = [
        (day(1), 2, 2, 2, 0, 0),
        (day(2), 2, 3, 1, 1, 1),
        (day(4), 2, 2, 1, 0, 0),
    ]
    assert answer(fleet.daily_fleet_turnover, rows) == expected


def test_model_failure_rates_count_at_most_one_failure_per_disk_day(answer):
    rows = [
        make_reading(1),
        failed(2, degrees=None),
        failed(2.5),
        make_reading(1, "B"),
        make_reading(2, "B"),
        make_reading(1, model="m"),
    ]
    assert answer(reliability.model_failure_rates, rows) == [
        ("M", 2, 4, 1, 9125),
        ("m", 1, 1, 0, 0),
    ]


def test_expected_vault_failures_use_per_model_failure_rates(answer):
    rows = [
        failed(1, vault=1),
        *(make_reading(n, "B", 2) for n in (1, 2, 3)),
        make_reading(1, "C", 3, model="SOUND"),
    ]
    expected = [(1, 1, 1, 0.25, 4), (2, 3, 0, 0.75, 0), (3, 1, 0, 0, None)]
    assert answer(reliability.vault_excess_failures, rows) == expected


def test_temperature_and_age_buckets_round_down_from_daily_max(answer):
    rows = [
        make_reading(1, degrees=-1, hours=-1),
        make_reading(2, degrees=34, hours=8759),
    ]
    rows += [
        failed(3, degrees=20, hours=8760),
        make_reading(3, degrees=35, hours=5),
        make_reading(4, degrees=39, hours=9000),
    ]
    expected = [(-5, -1, 1, 0, 0), (30, 0, 1, 0, 0), (35, 1, 2, 1, 18_250)]
    assert answer(reliability.failure_rate_by_heat_and_age, rows) == expected


def test_pre_failure_profile_covers_14_days_before_first_failure(answer):
    rows = [
        make_reading(5.9, degrees=90, s5=1),
        make_reading(6, degrees=20),
        make_reading(17, degrees=40, s188=1),
    ]
    rows += [
        make_reading(19.9, degrees=None, s5=7),
        failed(20, degrees=99, s5=50),
        failed(25),
        failed(1, "SUDDEN"),
    ]
    expected = [
        ("A", day(20), 3, 30, 40, 7, 3),
        ("SUDDEN", day(1), 0, None, None, None, None),
    ]
    assert answer(reliability.pre_failure_profile, rows) == expected


def test_survival_at_risk_interval_excludes_entry_and_includes_exit(answer):
    lifetimes = [
        (1, 10, True),
        (1, 10, False),
        (1, 30, False),
        (5, 20, True),
        (10, 40, True),
        (7, 7, True),
    ]
    rows = [
        make_reading(1, str(n), hours=entry_hours)
        for n, (entry_hours, _, _) in enumerate(lifetimes)
    ]
    rows += [
        make_reading(2, str(n), hours=exit_hours, failure=has_failed)
        for n, (_, exit_hours, has_failed) in enumerate(lifetimes)
    ]
    expected = [
        ("M", 10, 4, 1, 0.75),
        ("M", 20, 3, 1, pytest.approx(0.5)),
        ("M", 40, 1, 1, 0),
    ]
    assert answer(reliability.model_survival_curves, rows) == expected


def test_ranking_streak_resets_after_day_without_rankings(answer):
    rows = [
        failed(event_day, vault=vault)
        for event_day, vault in ((1, 2), (1, 1), (2, 2), (2, 2), (4, 2))
    ]
    assert answer(rankings.ranking_movement, rows) == [
        (day(1), 1, 1, 1, None, 1, 1),
        (day(1), 2, 2, 1, None, 1, 1),
        (day(2), 1, 2, 2, 2, 2, 2),
        (day(4), 1, 2, 1, None, 1, 3),
    ]


def test_ranked_vault_is_compared_with_fleet_on_earliest_peak_failure_day(answer):
    rows = [
        failed(2, degrees=30),
        make_reading(2, degrees=40),
        make_reading(2, degrees=50),
        failed(3, degrees=90),
    ]
    rows += [make_reading(2, vault=7, degrees=20), failed(2, vault=8, degrees=None)]
    assert answer(rankings.ranked_vault_temperatures, rows) == [
        (day_millis(2), 1, 1000, day(2), 1, 3, 40, 10, 35)
    ]


def test_detects_stuck_sensor_after_seven_reporting_days_with_constant_value(answer):
    rows = [
        make_reading(n, serial)
        for n in (1, 2, 3, 4, 5, 6, 9)
        for serial in ("STUCK", "MOVES")
    ]
    rows += [
        make_reading(7, "STUCK", degrees=None),
        make_reading(4.5, "MOVES", degrees=31),
    ]
    rows += [make_reading(n, "SHORT") for n in range(1, 7)]
    assert answer(fleet.stuck_temperature_sensors, rows) == [
        ("STUCK", day(1), day(9), 7, 30)
    ]


def test_disk_replacements_match_fifo_reference_implementation(answer):
    rng = random.Random(2)
    arrivals = sorted(
        (rng.choice([1, rng.randint(1, 12)]), f"S{n}", rng.randrange(3))
        for n in range(90)
    )
    failures = sorted(
        (arrival_day + rng.randrange(4), serial, rng.randrange(3))
        for arrival_day, serial, _ in arrivals[::2]
    )
    rows = [
        make_reading(arrival_day, serial, vault + vault_offset)
        for arrival_day, serial, vault in arrivals
        for vault_offset in (0, 5)
    ]
    rows += [
        failed(failure_day + day_offset, serial, vault)
        for failure_day, serial, vault in failures
        for day_offset in (0.5, 9)
    ]
    rows += [
        failed(1, "lower"),
        failed(1, "S1\n"),
        failed(None, "S1"),
        failed(1, "S1", None),
    ]
    expected = []
    for failure_day, serial, vault in failures:
        replacement = next(
            (
                arrival
                for arrival in arrivals
                if arrival[0] > failure_day and arrival[2] == vault
            ),
            None,
        )
        arrivals = [arrival for arrival in arrivals if arrival != replacement]
        expected.append(
            (
                serial,
                vault,
                day(failure_day),
                *(
                    (replacement[1], day(replacement[0]), replacement[0] - failure_day)
                    if replacement
                    else [None] * 3
                ),
            )
        )
    assert 0 < sum(row[3] is None for row in expected) < len(expected)
    assert answer(reliability.disk_replacement_times, rows) == sorted(expected)


def test_reconciles_multi_day_results_against_latest_daily_results(spark):
    day2_ms, day3_ms = day_millis(2), day_millis(3)
    statistics = [
        ("day", [day2_ms, 1, 1, 99, math.nan]),
        ("day", [day2_ms, 1, 1, 10, math.nan]),
        ("day", [day3_ms, 1, 2, 25, math.sqrt(50)]),
        ("3days", [day2_ms, 1, 3, 20, 10.000_000_9]),
        ("day", [day2_ms, 2, 1, 30, math.nan]),
        ("3days", [day2_ms, 2, 1, 30.000_002, math.nan]),
        ("day", [day2_ms, 3, 1, 30, math.nan]),
        ("3days", [day2_ms, 4, 1, 30, math.nan]),
        ("day", [day2_ms, 4, 0, 30, math.nan]),
        ("day ", [day2_ms, 4, 1, 30, math.nan]),
    ]
    messages = [
        message(json.dumps(payload), f"query1_{window}")
        for window, payload in statistics
    ]
    messages += [
        message(
            make_ranking_payload(day2_ms, (9, 1, "A"), (8, 1, "B"), (7, 1, "C")),
            "query2_day",
        ),
        message(
            make_ranking_payload(day3_ms, (7, 2, "DE"), (1, 1, "F"), (9, 1, "G")),
            "query2_day",
        ),
        message(
            make_ranking_payload(
                day2_ms, (7, 2, "ED"), (9, 1, "A"), (8, 1, "B"), (1, 1, "F")
            ),
            "query2_3days",
        ),
        message("[", "query2_3days"),
    ]
    reconciliation_df, ingest_counts = reconcile_runs(
        make_df(spark, messages).selectExpr("*", "1L AS run_id")
    )
    assert ingest_counts == IngestCounts(received=14, rejected=3)
    assert collect_sorted_rows(
        reconciliation_df.filter("topic LIKE '%3days'").drop("run_id", "topic", "ts")
    ) == [
        (1, 3, 3, "equal"),
        (2, 1, 1, "different"),
        (3, None, 1, "unpublished"),
        (4, 1, None, "no_days"),
        (None, 5, 5, "equal"),
    ]


def test_latency_is_measured_from_window_closing_reading_and_reports_tail_percentiles(
    spark,
):
    arrivals = [(1, 10), (2.4, 11), (3.5, 12), (2.5, 13)]
    readings_df = make_df(
        spark,
        [
            make_reading(event_day, received_at=day_timestamp(received_day))
            for event_day, received_day in arrivals
        ],
    )
    delays_ms = [10] * 1996 + [500] * 2 + [9000]
    publish_times = [
        *(day_timestamp(12, milliseconds=delay_ms) for delay_ms in delays_ms),
        day_timestamp(20, milliseconds=700),
    ]
    window_ends_ms = [day_millis(2)] * len(delays_ms) + [day_millis(4)]
    published_df = spark.createDataFrame(
        pa.table(
            {
                "topic": ["t"] * 2000,
                "received_at": publish_times,
                "end_ms": window_ends_ms,
            }
        )
    )
    latencies_df = compute_result_latencies(
        readings_df, published_df, timedelta(hours=12), ended_ms=day_millis(20)
    )
    assert collect_sorted_rows(compute_latency_percentiles(latencies_df)) == [
        ("t", 2000, 4, 10, 500, 9000)
    ]
