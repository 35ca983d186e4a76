"""Tests for table storage, table maintenance jobs and topic addresses."""

import itertools
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from platterwatch.jobs import retention, upserts
from platterwatch.sources import parquet, scratch, topics
from platterwatch.sources.keyed import KeyedTable
from platterwatch.sources.versioned import VersionedTable, store
from platterwatch.streaming.job import StreamSettings
from tests.builders import (
    day_timestamp,
    failed,
    make_df,
    message,
    make_raw_payload,
    make_reading,
    collect_sorted_rows,
)


def create_counters_df(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS counters (part, n)"
    )


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("n").cast("int").alias("n"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "part")
    table.merge(create_counters_df(spark, (1, 10), (2, 20)), add_up)
    original_locations = table.locations()
    table.merge(create_counters_df(spark, (2, 1), (3, 30)), add_up)

    reopened = VersionedTable(spark, str(tmp_path), "part")
    assert collect_sorted_rows(reopened.read()) == [(1, 10), (2, 21), (3, 30)]
    assert [
        name
        for name in original_locations
        if original_locations[name] == reopened.locations()[name]
    ] == ["part=1"]


def test_failed_merge_leaves_table_unchanged_and_retry_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "part")
    table.replace(create_counters_df(spark, (1, 10), (2, 20)))
    updates_df = create_counters_df(spark, (1, 1), (2, 2))

    def merge_with_error(rows):
        return add_up(rows).withColumn(
            "n", when(col("part") == 2, raise_error("lost")).otherwise(col("n"))
        )

    with pytest.raises(Exception, match="lost"):
        table.merge(updates_df, merge_with_error, load_id="a")
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
    for _ in range(2):
        VersionedTable(spark, str(tmp_path), "part").merge(
            updates_df, add_up, load_id="a"
        )
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, 22)]


def test_write_conflict_raises_and_preserves_concurrent_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(create_counters_df(spark, (1, 1)))

    def merge_with_concurrent_write(rows):
        VersionedTable(spark, str(tmp_path)).replace(create_counters_df(spark, (1, 99)))
        return add_up(rows)

    with pytest.raises(RuntimeError, match="another job"):
        table.merge(create_counters_df(spark, (1, 1)), merge_with_concurrent_write)
    assert collect_sorted_rows(table.read()) == [(1, 99)]


def test_cleanup_removes_only_old_versions_written_by_same_instance(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    VersionedTable(spark, str(tmp_path)).replace(create_counters_df(spark, (1, 0)))
    (previous_run_dir,) = tmp_path.glob("version=*")
    table = VersionedTable(spark, str(tmp_path))
    for count in range(1, 15):
        table.replace(create_counters_df(spark, (1, count)))

    assert collect_sorted_rows(table.read()) == [(1, 14)]
    assert (
        len(table.superseded()) == 11
        and str(tmp_path / "_superseded" / previous_run_dir.name) in table.superseded()
    )
    assert (tmp_path / "notes.txt").exists()


def test_missing_table_or_mismatched_partition_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()
    VersionedTable(spark, str(tmp_path), "part").replace(
        create_counters_df(spark, (1, 1))
    )
    with pytest.raises(ValueError, match="divided by part"):
        VersionedTable(spark, str(tmp_path), "n").replace_partitions(
            create_counters_df(spark, (1, 1))
        )


def test_keyed_table_upsert_is_idempotent_and_compacts_above_max_loads(spark, tmp_path):
    load_counts = []
    for batch_id in range(5):
        for _attempt in range(2):
            table = KeyedTable(spark, str(tmp_path), add_up, max_loads=3)
            table.upsert(
                create_counters_df(spark, (0, 1), (batch_id + 1, 10)),
                f"batch-{batch_id}",
            )
        load_counts.extend(map(len, table.stored.locations().values()))
    assert load_counts == [1, 2, 3, 1, 2]
    assert collect_sorted_rows(table.read()) == [
        (0, 5),
        *((key, 10) for key in range(1, 6)),
    ]


def test_keyed_table_compaction_rewrites_only_partitions_with_multiple_loads(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), add_up, "part")
    table.upsert(create_counters_df(spark, (1, 10), (2, 20)))
    table.upsert(create_counters_df(spark, (2, 1)))
    original_locations = table.stored.locations()
    expected = [(1, 10), (2, 21)]
    assert collect_sorted_rows(table.read()) == expected

    table.compact()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.stored.read())
        == expected
    )
    assert [
        name
        for name in original_locations
        if original_locations[name] == table.stored.locations()[name]
    ] == ["part=1"]


def test_compaction_drops_partition_when_all_keys_are_deleted(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda rows: add_up(rows).filter("n > 0"),
        "part",
        max_loads=1,
    )
    table.upsert(create_counters_df(spark, (1, 10), (2, 20)))
    table.upsert(create_counters_df(spark, (2, -20)))
    assert list(table.stored.locations()) == ["part=1"]


def test_retried_batch_appends_only_missing_partitions(spark, tmp_path):
    counters_df = create_counters_df(spark, (1, 10), (2, 20))
    parquet.append_once(
        counters_df.filter("part = 1"), str(tmp_path), "first", col("part")
    )
    for batch_key in ("first", "first", "second"):
        parquet.append_once(counters_df, str(tmp_path), batch_key, col("part"))
    assert collect_sorted_rows(
        parquet.read_files(spark, str(tmp_path), counters_df.schema)
    ) == [(1, 10), (1, 10), (2, 20), (2, 20)]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["1", "2"]


def test_upsert_keeps_latest_correction_regardless_of_load_order(spark, tmp_path):
    loads = [
        [
            make_reading(1, degrees=10, reading_id=9),
            make_reading(2, degrees=20, reading_id=8),
            make_reading(None),
            make_reading(1, None),
        ],
        [
            make_reading(
                1, degrees=degrees, received_at=day_timestamp(5), reading_id=reading_id
            )
            for reading_id, degrees in ((2, None), (1, 11))
        ],
    ]
    for index, ordered_loads in enumerate(itertools.permutations(loads)):
        table = upserts.CurrentReadings(spark, str(tmp_path / str(index)))
        for load in (*ordered_loads, ordered_loads[0]):
            table.apply(make_df(spark, load))
        current_rows = collect_sorted_rows(
            table.read(), "event_time", "reading_id", "s194_temperature_celsius"
        )
        assert current_rows == [(day_timestamp(1), 2, None), (day_timestamp(2), 8, 20)]


def test_late_readings_update_only_their_date_partition_exactly_once(spark, tmp_path):
    daily_stats = upserts.DailyTemperature(spark, str(tmp_path))
    daily_stats.apply(
        make_df(
            spark,
            [
                make_reading(1, degrees=20),
                make_reading(1, degrees=22),
                make_reading(2),
                make_reading(2),
            ],
        ),
        "monday",
    )
    unaffected_locations = daily_stats.table.locations()["event_date=2023-04-02"]
    for _ in range(2):
        daily_stats.apply(
            make_df(spark, [make_reading(1, degrees=24, received_at=day_timestamp(9))]),
            "tuesday",
        )

    assert collect_sorted_rows(daily_stats.read().drop("ts", "vault_id")) == [
        (2, 30.0, 0.0, day_timestamp(2)),
        (3, 22.0, 2.0, day_timestamp(9)),
    ]
    assert (
        daily_stats.table.locations()["event_date=2023-04-02"] == unaffected_locations
    )


def test_restate_overwrites_only_changed_date_partitions(spark, tmp_path):
    late_failures = [
        failed(1, serial, 2, received_at=day_timestamp(2)) for serial in "AB"
    ]
    readings_df = make_df(
        spark,
        [
            failed(1, vault=1, received_at=day_timestamp(2, microseconds=-1)),
            *late_failures,
            failed(2, vault=3),
        ],
    )
    rankings = upserts.DailyRankings(spark, str(tmp_path))
    rankings.publish(readings_df)
    unaffected_locations = rankings.table.locations()["event_date=2023-04-02"]

    assert collect_sorted_rows(rankings.restate(readings_df).drop("event_date")) == [
        (1, 1, 1, 2, 1),
        (2, None, None, 1, 2),
    ]
    assert collect_sorted_rows(rankings.table.read(), "vault_id", "place") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert rankings.table.locations()["event_date=2023-04-02"] == unaffected_locations
    assert rankings.restate(readings_df).isEmpty()


def test_compaction_retains_unsummarised_readings_and_is_idempotent(spark, tmp_path):
    expected_retained = [make_reading(11), make_reading(None), make_reading(1, None)]
    readings_df = make_df(
        spark,
        [
            make_reading(1, degrees=None, hours=None),
            failed(day_timestamp(11, microseconds=-1), degrees=40),
            *expected_retained,
        ],
    )
    for _ in range(2):
        summaries_df, retained_df = retention.compact(readings_df, str(tmp_path))
        assert collect_sorted_rows(summaries_df.drop("ts")) == [
            ("A", 2, 1, 40, 40, 40.0, 100)
        ]
        assert collect_sorted_rows(retained_df) == collect_sorted_rows(
            make_df(spark, expected_retained)
        )


def test_scratch_folders_are_created_under_configured_shared_folder(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    first_dir, second_dir = (
        scratch.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(second_dir).parent == Path(shared_dir)


def test_scratch_folder_creation_raises_on_cluster_without_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_kafka_source_starts_from_earliest_offset():
    assert topics.kafka_source_options(
        topics.subscription_address("kafka://one:9092,two:9092", ["a", "b"]), 500
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="topic"):
        topics.kafka_source_options("kafka://one:9092")


def test_kafka_properties_propagate_to_sources_and_sinks_with_per_job_consumer_group():
    broker_url = topics.with_properties(
        "kafka://one:9092",
        {"group.id": "fleet", "ssl.truststore.location": "/a b/c?&="},
    )
    common_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.ssl.truststore.location": "/a b/c?&=",
    }
    assert topics.kafka_options(broker_url) == {
        **common_options,
        "kafka.group.id": "fleet",
    }
    source = (
        StreamSettings(topics.subscription_address(broker_url, ["a"]), "state")
        .part("ranking")
        .source
    )
    job_options = {
        "kafka.group.id": "fleet-ranking",
        "subscribe": "a",
        "startingOffsets": "earliest",
    }
    assert topics.kafka_source_options(source) == {**common_options, **job_options}


def test_kafka_records_convert_to_and_from_messages(spark):
    records_df = spark.sql(
        "SELECT 'raw' topic, partition, 7L `offset`, timestamp_seconds(0) timestamp, binary(NULL) key, "
        "encode('[\"é\"]', 'UTF-8') value FROM VALUES (0), (1) AS records (partition)"
    )
    messages_df = topics.from_kafka_records(records_df)
    assert collect_sorted_rows(messages_df, "message_id", "payload") == [
        (7, '["é"]'),
        (2**48 + 7, '["é"]'),
    ]
    assert topics.to_kafka_records(messages_df).first().asDict() == {
        "topic": "raw",
        "value": '["é"]',
    }


def test_publish_by_day_sends_daily_batches_with_stable_keys_across_retries(
    spark, monkeypatch
):
    sent_batches = []
    monkeypatch.setattr(
        topics,
        "publish_batch",
        lambda rows, *_: sent_batches.append(
            collect_sorted_rows(rows, "payload", "key")
        ),
    )
    payloads_df = spark.sql(
        "SELECT * FROM VALUES ('b', 10), ('a', 9), ('b', 10) AS lines (payload, day)"
    )
    for _ in range(2):
        topics.publish_by_day(payloads_df, "kafka://one:9092/raw", "monday")
    assert [[payload for payload, _ in batch] for batch in sent_batches] == [
        ["a"],
        ["b", "b"],
    ] * 2
    assert (
        sent_batches[:2] == sent_batches[2:]
        and len({key for batch in sent_batches for _, key in batch}) == 3
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_plain_parquet_reader_sees_only_last_successful_write(
    spark, tmp_path, partition_by
):
    (tmp_path / "_notes.txt").write_text("not the table's")
    store(create_counters_df(spark, (1, 10), (2, 20)), str(tmp_path), partition_by)
    store(create_counters_df(spark, (1, 11)), str(tmp_path), partition_by)
    with pytest.raises(Exception, match="lost"):
        store(
            spark.range(9).selectExpr("1 part", "if(id < 8, 1, raise_error('lost')) n"),
            str(tmp_path),
            partition_by,
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "part", "n") == [
        (1, 11)
    ]
    assert (tmp_path / "_notes.txt").exists()


def test_commit_interrupted_before_file_moves_is_recovered_on_open(
    spark, tmp_path, monkeypatch
):
    store(create_counters_df(spark, (1, 10)), str(tmp_path), "part")
    table = VersionedTable(spark, str(tmp_path), "part")
    assert table.version == 1
    monkeypatch.setattr(table, "_adopt", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        table.replace(create_counters_df(spark, (2, 20)))
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path), "part").read()) == [
        (2, 20)
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "part", "n") == [
        (2, 20)
    ]


def test_duplicate_load_writes_no_rows(spark, tmp_path):
    first_load = [make_reading(1), make_reading(2)]
    second_load = [make_reading(3)]
    for load in (first_load, second_load, first_load[::-1]):
        upserts.CurrentReadings(spark, str(tmp_path)).apply(make_df(spark, load))
    assert spark.read.parquet(str(tmp_path)).count() == 3
