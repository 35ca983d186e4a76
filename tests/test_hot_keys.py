"""Tests for code paths that only run on large tables with skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from platterwatch.operators import lookups
from platterwatch.plans import heat, quality, reliability
from platterwatch.streaming import ingest
from tests import awkward
from tests.builders import message, make_raw_payload, collect_sorted_rows
from tests.comparing import assert_same_rows


def lower_broadcast_limits(monkeypatch) -> None:
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "HEAVY_KEYS", 3)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_matches_plain_join_and_spreads_hot_keys_across_tasks(
    spark, monkeypatch, setting, how
):
    lower_broadcast_limits(monkeypatch)
    setting("spark.sql.adaptive.enabled", "false")
    # Keys 1, -1 and null are equally skewed, but only key 1 has a match in the lookup table.
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "id", "array(1, -1, null, id)[int(id % 4)] AS key"
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "string(id) AS value")
    joined_df = lookups.look_up(skewed_df, lookup_df, ["key"], how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    task_counts_df = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .groupBy("key", "task")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] == 2000 / 8


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10_000)
    for length, is_shuffled in ((10, False), (2000, True)):
        lookup_df = spark.range(10).withColumn("value", repeat(lit("x"), length))
        lookups.look_up(spark.range(100), lookup_df, ["id"]).explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled


@pytest.mark.parametrize(
    "query",
    [
        heat.impute_missing_temperatures,
        heat.temperature_outliers,
        quality.lateness_losses,
        reliability.disk_anomaly_scores,
        reliability.pre_failure_profile,
        reliability.remaining_disk_life,
    ],
)
def test_query_result_is_unchanged_when_lookups_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, query
):
    tables_dir = awkward.write_tables(tmp_path)
    expected = query(spark, tables_dir).toArrow()
    lower_broadcast_limits(monkeypatch)
    assert assert_same_rows(query(spark, tables_dir).toArrow(), expected) > 0


def test_imputation_scans_readings_once_when_lookups_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, capsys
):
    lower_broadcast_limits(monkeypatch)
    heat.impute_missing_temperatures(spark, awkward.write_tables(tmp_path)).explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert sum("reading_id" in scan for scan in scans) == 1
    assert len(scans) <= 7


def test_landing_splits_skewed_partition_and_coalesces_small_partition(
    spark, feed, setting, tmp_path
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    # A skewed date is split by map task, so each input file needs its own task regardless of the core count.
    setting("spark.sql.files.minPartitionNum", "4")
    for part in range(4):
        skewed_messages = [
            message(make_raw_payload(9, serial=f"S{part}-{disk}"))
            for disk in range(2000)
        ]
        feed.deliver([*skewed_messages, message(make_raw_payload(1))])
    ingest.landing_job(spark, feed.settings(), feed.target).catch_up()

    file_counts = [
        len(list(partition.glob("*.parquet")))
        for partition in sorted(tmp_path.glob("target/event_date=*"))
    ]
    assert file_counts == [1, 4]
