"""Tests that queries at reading or disk-day granularity scale their partition count with input size."""

import pytest

from platterwatch.plans import fleet, heat, reliability
from platterwatch.sources import sizing
from tests import awkward
from tests.comparing import assert_same_rows

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_partitions_scale_with_row_count_without_modifying_caller_session(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_conf = spark.conf.getAll
    for row_count, expected_partitions in ((300, 30), (3001, 301)):
        tuned_session = sizing.get_tuned_session(spark.range(row_count))
        assert (
            tuned_session.range(row_count)
            .selectExpr("id % 7")
            .distinct()
            .rdd.getNumPartitions()
            == expected_partitions
        )
        assert (
            tuned_session.conf.get("spark.sql.session.timeZone")
            == original_conf["spark.sql.session.timeZone"]
        )
    assert spark.conf.getAll == original_conf


def test_tuning_preserves_sufficient_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "5000")
    assert sizing.get_tuned_session(session.range(0)) is session
    assert sizing.get_tuned_session(session.range(10)) is session
    assert (
        sizing.get_tuned_session(session.range(3000)).conf.get(SHUFFLE_PARTITIONS_KEY)
        == "5000"
    )


@pytest.mark.parametrize(
    "query",
    [
        fleet.power_on_hours_quartiles,
        fleet.vault_reporting_gaps,
        heat.hottest_disks,
        fleet.stuck_temperature_sensors,
        fleet.daily_fleet_turnover,
        fleet.disk_consistency_audit,
        fleet.filled_disk_series,
        reliability.disk_anomaly_scores,
        reliability.failure_rate_by_heat_and_age,
        reliability.model_failure_rates,
        reliability.vault_excess_failures,
        fleet.vault_daily_health,
        heat.clipped_temperature_stats,
        heat.impute_missing_temperatures,
        heat.temperature_outliers,
        reliability.failure_odds_model,
    ],
)
def test_query_scales_partitions_for_large_input_without_changing_results(
    spark, tmp_path, monkeypatch, query
):
    tables_dir = awkward.write_tables(tmp_path)
    expected = query(spark, tables_dir).toArrow()
    monkeypatch.setattr(
        sizing,
        "ROWS_PER_TASK",
        spark.read.parquet(f"{tables_dir}/disk_readings.parquet").count() // 20,
    )
    result_df = query(spark, tables_dir)
    assert int(result_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)) >= 20
    assert int(result_df.sparkSession.conf.get("spark.sql.files.minPartitionNum")) >= 20
    assert assert_same_rows(result_df.toArrow(), expected) > 0
