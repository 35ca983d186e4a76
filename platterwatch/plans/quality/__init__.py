"""Data quality queries: rejected records, duplicates, feed mismatches, latency and attribute coverage."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import arrival, cleaning, feed_quality
from platterwatch.plans.tables import Tables


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily raw topic scorecard: rejects, duplicates, and failures that cleaning excludes from the rankings."""
    return feed_quality.build_daily_scorecard(
        cleaning.judge_raw(Tables(spark, data_dir).messages("raw_messages"))
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and cleaned topics by day to find missing or mismatched readings."""
    tables = Tables(spark, data_dir)
    raw_readings = cleaning.valid(cleaning.judge_raw(tables.messages("raw_messages")))
    return feed_quality.reconcile(raw_readings, tables.cleaned_readings())


def smart_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and value range of each SMART attribute per model in the CSV exports."""
    return feed_quality.profile_attributes(
        cleaning.valid(cleaning.validate_lines(Tables(spark, data_dir).csv_lines()))
    )


def lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and failures dropped as late at each watermark delay, to help tune the streaming jobs."""
    return arrival.lateness_losses(Tables(spark, data_dir).archive())


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reading volume and approximate tail latency from event time to arrival."""
    return arrival.delivery_latency(Tables(spark, data_dir).archive())
