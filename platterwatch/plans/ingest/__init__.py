"""Ingestion queries: publishing, cleaning, deduplication, upserts and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, size

from platterwatch.functions.records import parse_json_fields
from platterwatch.jobs import csv_runs, republish, retention, upserts
from platterwatch.operators import cleaning, feed_quality
from platterwatch.operators.arrival import split_by_arrival
from platterwatch.operators.reading_messages import cleaned_fields, judge_cleaned
from platterwatch.plans.tables import Tables
from platterwatch.sources import topics
from platterwatch.sources.scratch import create_scratch_folder
from platterwatch.streaming import ingest


def publish_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV export lines with a valid date to the raw topic and return the topic's messages."""
    topic = f"{create_scratch_folder(spark, 'bus')}/raw"
    csv_runs.publish_exports(spark, Tables(spark, data_dir).csv_files(), topic)
    messages = topics.read_messages(spark, topic).withColumn(
        "fields", parse_json_fields(col("payload"))
    )
    return messages.select(
        "payload",
        size("fields").alias("field_count"),
        concat_ws("|", "fields").alias("joined_fields"),
    )


def decode_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven named string fields from each raw message that has them, without validation."""
    return cleaning.extract_named_fields(
        Tables(spark, data_dir).messages("raw_messages")
    )


def decode_cleaned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six typed fields from each usable message in the cleaned topic, without revalidating them."""
    return (
        Tables(spark, data_dir)
        .cleaned_readings()
        .select("message_id", *cleaned_fields())
    )


def clean_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw topic and return the republished readings."""
    settings, topic = Tables(spark, data_dir).new_stream("raw_messages")
    ingest.cleaning_job(spark, settings, topic).catch_up()
    return _read_cleaned(spark, topic)


def stream_deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned topic and return the remaining readings."""
    settings, topic = Tables(spark, data_dir).new_stream("clean_messages")
    ingest.deduplication_job(spark, settings, topic).catch_up()
    return _read_cleaned(spark, topic)


def load_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw topic into a typed table partitioned by event date and summarise it per day and vault."""
    settings, table = Tables(spark, data_dir).new_stream("raw_messages")
    ingest.landing_job(spark, settings, table).catch_up()
    return feed_quality.summarise_landed_readings(ingest.read_landed(spark, table))


def upsert_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into a table batch by batch, so that corrections replace earlier versions."""
    table = upserts.CurrentReadings(
        spark, create_scratch_folder(spark, "current-readings")
    )
    for batch_id, batch in split_by_arrival(Tables(spark, data_dir).archive()).items():
        table.apply(batch, batch_id)
    table.table.compact()
    return table.read()


def compact_old_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact readings in closed 23-day windows into one summary per disk and window, and return the summaries."""
    summaries, _retained = retention.compact(
        Tables(spark, data_dir).archive(), create_scratch_folder(spark, "compacted")
    )
    return summaries


def _read_cleaned(spark: SparkSession, topic: str) -> DataFrame:
    return judge_cleaned(topics.read_messages(spark, topic)).select(*cleaned_fields())
