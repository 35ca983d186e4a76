"""End-to-end result latency, computed from input and output message timestamps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, unix_millis

from platterwatch.functions.days import DAY_MS, floor_to, to_micros
from platterwatch.operators.histograms import (
    build_histogram,
    quantile,
    with_cumulative_weights,
)


def compute_result_latencies(
    readings: DataFrame,
    results: DataFrame,
    delay: timedelta = timedelta(0),
    ended_ms: int | None = None,
) -> DataFrame:
    """Add ``latency_ms`` to ``results``, which must have ``received_at`` and a day-aligned window end, ``end_ms``.

    A result is due when the first reading arrives with an event time at or after the window end plus ``delay``,
    or otherwise when the input ended. Readings are aggregated to one row per day before the join.
    """
    day = floor_to(unix_millis("event_time") - to_micros(delay) // 1000, DAY_MS).alias(
        "end_ms"
    )
    arrivals = readings.select(
        day, unix_millis("received_at").alias("due_ms")
    ).unionByName(results.select("end_ms"), allowMissingColumns=True)
    first_arrivals = arrivals.groupBy("end_ms").agg(F.min("due_ms").alias("due_ms"))
    earliest_due_ms = F.min("due_ms").over(Window.orderBy(desc("end_ms")))
    due_times = first_arrivals.withColumn(
        "due_ms", coalesce(earliest_due_ms, lit(ended_ms))
    )
    latency = unix_millis("received_at") - col("due_ms")
    return results.join(due_times, "end_ms").select(
        *results.columns, latency.alias("latency_ms")
    )


def compute_latency_percentiles(latencies: DataFrame) -> DataFrame:
    """Compute the exact p50, p99.9 and maximum of ``latency_ms`` per ``topic``, with sample counts.

    Results emitted in the same batch share a latency, so ``distinct_latencies`` indicates the tail's resolution.
    """
    bins = build_histogram(
        latencies.dropna(subset="latency_ms"), ["topic"], "latency_ms"
    )
    return (
        with_cumulative_weights(bins, ["topic"], "latency_ms")
        .groupBy("topic")
        .agg(
            F.sum("weight").alias("latency_samples"),
            count("*").alias("distinct_latencies"),
            quantile("latency_ms", 1, 2).alias("p50_latency_ms"),
            quantile("latency_ms", 999, 1000).alias("p999_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
