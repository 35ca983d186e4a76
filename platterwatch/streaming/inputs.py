"""Streaming sources of cleaned readings for each feed type."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.feeds import get_feed
from platterwatch.operators import cleaning
from platterwatch.sources import parquet
from platterwatch.streaming.job import StreamSettings


def stream_readings(
    spark: SparkSession, settings: StreamSettings, feed: str
) -> DataFrame:
    """Stream a feed's valid readings. Invalid ones are dropped and counted in the job's progress metrics."""
    feed_type = get_feed(feed)
    return cleaning.drop_and_count_invalid(
        feed_type.judge(feed_type.stream(spark, settings.source, settings.batch_limit))
    )


def stream_archive(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Stream all typed readings from an archive folder, including incomplete ones."""
    return parquet.stream_archive(spark, settings.source, settings.batch_limit)
