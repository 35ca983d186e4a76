"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from platterwatch.plans import fleet, heat, quality, rankings, reliability, temperature
from platterwatch.sources.versioned import store


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        df = (
            query
            if isinstance(query, DataFrame)
            else query(spark, f"{data_root}/sf0.001")
        )
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_temperature_stats_push_down_filters_and_aggregate_before_exploding_windows(
    plan_of,
):
    plan = plan_of(temperature.temperature_stats)
    operators = get_plan_operators(plan)
    assert "GreaterThanOrEqual(vault_id,1000)" in plan and "s5_reallocated" not in plan
    assert operators.count("Scan") == 1
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Generate")
    )


def test_ranking_pushes_down_failure_filter_and_limits_before_window_shuffle_and_disk_aggregation(
    plan_of,
):
    plan = plan_of(rankings.failure_ranking)
    operators = get_plan_operators(plan)
    reversed_ranking_ops = operators[: operators.index("ObjectHashAggregate")][::-1]
    window_shuffle_index = reversed_ranking_ops.index(
        "Exchange", reversed_ranking_ops.index("Window")
    )
    assert "EqualTo(failure,true)" in plan
    assert reversed_ranking_ops.count("Window") == operators.count("Window")
    assert reversed_ranking_ops[window_shuffle_index + 1] == "WindowGroupLimit"


@pytest.mark.parametrize(
    ("query", "feeds"),
    [(quality.reconcile_feeds, 2), (rankings.aligned_failure_ranking, 1)],
)
def test_each_message_is_parsed_once(spark, data_root, capsys, query, feeds):
    result_df = query(spark, f"{data_root}/sf0.01")
    result_df.collect()
    result_df.explain()
    final_plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    assert final_plan.count("from_json(") == feeds


@pytest.mark.parametrize(
    "query",
    [
        fleet.daily_fleet_turnover,
        fleet.disk_consistency_audit,
        fleet.filled_disk_series,
        fleet.power_on_hours_quartiles,
        fleet.vault_daily_health,
        heat.clipped_temperature_stats,
        heat.fleet_temperature_subtotals,
        heat.hottest_disks,
        quality.daily_feed_quality,
        reliability.model_survival_curves,
    ],
)
def test_every_scan_is_aggregated_before_shuffle(plan_of, query):
    operators = get_plan_operators(plan_of(query))
    scan_indices = [index for index, op in enumerate(operators) if op == "Scan"]
    # The audit scans disk models separately, which is cheaper than carrying them through the timelines.
    assert len(scan_indices) == (2 if query is fleet.disk_consistency_audit else 1)
    assert all(
        operators[operators.index("Exchange", index) - 1].endswith("Aggregate")
        for index in scan_indices
    )
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]


def test_stored_table_supports_partition_pruning(spark, plan_of, tmp_path):
    stored_df = store(
        spark.range(6).selectExpr("id", "id % 3 AS part"), str(tmp_path), "part"
    )
    assert re.search(
        r"PartitionFilters: \[.*part#\d+L = 1", plan_of(stored_df.where("part = 1"))
    )
