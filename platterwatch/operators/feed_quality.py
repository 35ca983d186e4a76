"""Data quality checks on the feeds: data loss, duplicates, reconciliation and profiling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    when,
)

from platterwatch.functions.days import arrival_date, millis_to_timestamp, utc_date
from platterwatch.functions.fields import parse_decimal
from platterwatch.operators.cleaning import UNDECODABLE
from platterwatch.operators.common import latest
from platterwatch.operators.reading_messages import cleaned_fields
from platterwatch.schemas import TEMPERATURE

# A reading is keyed by its disk and its timestamp in milliseconds, the precision all feeds share.
_KEY_COLUMNS = ("timestamp", "serial_number")
_VALUE_COLUMNS = ("model", "failure", "vault_id", TEMPERATURE)

FIRST_ATTRIBUTE_INDEX = 5


def build_daily_scorecard(validated: DataFrame) -> DataFrame:
    """Count the raw topic's total, valid and resent messages, and valid and rejected failures, per arrival day.

    For each disk and event time, one valid message on the first arrival day is the original and the rest are
    resends. Counts per key and day are therefore enough, with no need to sort a key's messages.
    """
    is_valid = col("reason").isNull()
    keys = [
        when(is_valid, col(name)).alias(name)
        for name in ("serial_number", "event_time")
    ]
    per_key = validated.groupBy(*keys, arrival_date()).agg(
        count("*").alias("messages"),
        count_if(is_valid).alias("valid"),
        count_if(is_valid & col("failure")).alias("valid_failures"),
        count_if(~col("reason").isin(*UNDECODABLE) & col("failure")).alias(
            "lost_failures"
        ),
    )
    first_day = F.min("arrival_date").over(
        Window.partitionBy("serial_number", "event_time")
    )
    original_count = ((col("valid") > 0) & (col("arrival_date") == first_day)).cast(
        "int"
    )
    count_columns = ("messages", "valid", "resent", "valid_failures", "lost_failures")
    return (
        per_key.withColumn("resent", col("valid") - original_count)
        .groupBy("arrival_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def reconcile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count the readings that appear in only one feed, match in both, or conflict, per event day.

    The feeds are unioned and grouped rather than joined, so duplicates on both sides cannot cause join fan-out.
    """
    unioned = raw.select(*cleaned_fields(), lit(True).alias("is_raw")).unionByName(
        cleaned.select(*cleaned_fields(), lit(False).alias("is_raw"))
    )
    in_raw = col("in_raw")
    in_clean = col("in_clean")
    is_match = col("same")
    return (
        unioned.groupBy(*_KEY_COLUMNS, *_VALUE_COLUMNS)
        .agg(
            bool_or("is_raw").alias("in_raw"), bool_or(~col("is_raw")).alias("in_clean")
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            bool_or(in_raw).alias("in_raw"),
            bool_or(in_clean).alias("in_clean"),
            bool_and(in_raw & in_clean).alias("same"),
        )
        .groupBy(utc_date(millis_to_timestamp("timestamp")).alias("event_date"))
        .agg(
            count_if(~in_clean).alias("raw_only"),
            count_if(~in_raw).alias("clean_only"),
            count_if(is_match).alias("agreeing"),
            count_if(in_raw & in_clean & ~is_match).alias("conflicting"),
        )
    )


def merge_feeds(csv: DataFrame, raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Merge the feeds into one reading per disk and timestamp, with its source ``feed`` and total ``copies``.

    The feed closest to the source takes priority: CSV exports, then the raw topic, then the cleaned topic.
    Within a feed, the latest line or message is kept.
    """

    def tag_feed(
        readings: DataFrame, feed: str, priority: int, position_column: str
    ) -> DataFrame:
        arrival_columns = ["received_at"] if "received_at" in readings.columns else []
        tags = [
            lit(feed).alias("feed"),
            lit(priority).alias("trust"),
            col(position_column).alias("position"),
        ]
        return readings.select(*cleaned_fields(), *arrival_columns, *tags)

    unioned = (
        tag_feed(cleaned, "clean", 1, "message_id")
        .unionByName(tag_feed(raw, "raw", 2, "message_id"))
        .unionByName(tag_feed(csv, "csv", 3, "line_id"), allowMissingColumns=True)
    )
    deduplicated = latest(
        unioned,
        _KEY_COLUMNS,
        ("trust", "received_at", "position"),
        count("*").alias("copies"),
    )
    return deduplicated.select(*_KEY_COLUMNS, *_VALUE_COLUMNS, "feed", "copies")


def profile_attributes(records: DataFrame) -> DataFrame:
    """Profile the completeness, range and mean of the health attributes in ``fields``, per model and position."""
    values = (
        records.select("model", posexplode("fields").alias("field_no", "text"))
        .filter(col("field_no") >= FIRST_ATTRIBUTE_INDEX)
        .withColumn("number", when(col("text") != "", parse_decimal(col("text"))))
    )
    return values.groupBy("model", "field_no").agg(
        count("*").alias("present"),
        count_if(col("text") == "").alias("empty_values"),
        count("number").alias("numeric_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        avg("number").alias("mean_value"),
    )


def summarise_landed_readings(landed: DataFrame) -> DataFrame:
    """Compute reading, disk and failure counts and the temperature range per ``event_date`` and vault."""
    return landed.groupBy("event_date", "vault_id").agg(
        count("*").alias("readings"),
        count_distinct("serial_number").alias("disks"),
        count_if("failure").alias("failures"),
        F.min(TEMPERATURE).alias("min_s194"),
        F.max(TEMPERATURE).alias("max_s194"),
    )
