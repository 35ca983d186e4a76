"""Ingestion jobs that clean readings, deduplicate them and write them to a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from platterwatch.functions.days import event_date
from platterwatch.operators.reading_messages import cleaned_fields, encode_cleaned
from platterwatch.schemas import READING_FIELDS, TEMPERATURE
from platterwatch.sources import topics
from platterwatch.streaming.inputs import stream_readings
from platterwatch.streaming.job import (
    StreamJob,
    StreamSettings,
    cached_batch_writer,
    table_writer,
)

READINGS_TABLE_SCHEMA = (
    "message_id bigint, event_time timestamp, serial_number string, model string, failure boolean, "
    f"vault_id int, {TEMPERATURE} int, event_date date"
)

# Tracking the state store's row count for progress reports costs a read before every write.
_NO_STATE_ROW_TRACKING_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def cleaning_job(
    spark: SparkSession, settings: StreamSettings, target: str
) -> StreamJob:
    """Build a job that validates the raw topic and publishes its valid readings to the cleaned topic ``target``."""
    readings_df = stream_readings(spark, settings, "raw")
    cleaned_df = encode_cleaned(readings_df, topics.forwarding_key(readings_df))
    return StreamJob(
        spark, "cleaner", settings, topics.topic_writer(cleaned_df, target)
    )


def deduplication_job(
    spark: SparkSession, settings: StreamSettings, target: str
) -> StreamJob:
    """Build a job that deduplicates the cleaned topic into ``target``, however far apart the duplicates arrive.

    This keeps one small state entry per reading indefinitely. ``dropDuplicates`` would shuffle every copy of a
    reading to one task, whereas an aggregation combines them before the shuffle. A reading is new if and only if
    the first and last batches that contained it are the same.
    """
    new_readings_df = (
        stream_readings(spark, settings, "cleaned")
        .withColumn("batch_time", current_timestamp())
        .groupBy(*cleaned_fields())
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    topics.ensure_exists(spark, target)
    bus, topic = topics.split_address(target)
    messages_df = encode_cleaned(new_readings_df).withColumn("topic", lit(topic))
    writer = cached_batch_writer(
        messages_df,
        settings,
        lambda df, batch_key: topics.publish_batch(df, bus, batch_key),
    )
    return StreamJob(
        spark,
        "deduplicator",
        settings,
        writer.outputMode("update"),
        _NO_STATE_ROW_TRACKING_CONFIG,
    )


def landing_job(
    spark: SparkSession, settings: StreamSettings, target: str
) -> StreamJob:
    """Build a job that appends the raw topic's valid readings, however late, to a table partitioned by event date."""
    readings_df = stream_readings(spark, settings, "raw").select(
        "message_id", *READING_FIELDS, event_date()
    )
    # Rebalance to avoid small files: otherwise every task writes one for each date it has a late reading for.
    writer = table_writer(
        readings_df.hint("rebalance", "event_date"), target
    ).partitionBy("event_date")
    return StreamJob(spark, "landing", settings, writer)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``landing_job``. Filters on ``event_date`` prune partitions."""
    return spark.read.schema(READINGS_TABLE_SCHEMA).parquet(path)
