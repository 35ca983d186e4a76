"""Sessionise disk readings into activity spans and detect inactivity between and after them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lead,
    struct,
    unix_micros,
    when,
)

from platterwatch.functions.days import to_micros, period_start_micros
from platterwatch.operators.common import filter_not_null

INACTIVITY_THRESHOLD = timedelta(hours=72)


def build_activity_spans(
    readings: DataFrame, threshold: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Aggregate readings to the first and last event time per disk and tumbling window of length ``threshold``.

    A gap longer than ``threshold`` cannot fit inside one window, so this pre-aggregation preserves all such gaps.
    """
    period = period_start_micros("event_time", threshold).alias("period")
    return (
        filter_not_null(readings, "serial_number", "event_time")
        .groupBy("serial_number", period)
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max(when(col("failure"), col("event_time"))).alias("last_failure"),
        )
        .drop("period")
    )


def merge_spans(
    spans: DataFrame, threshold: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Merge spans that overlap or are at most ``threshold`` apart. ``resumed_at`` is the start of the next span."""
    disk_window = Window.partitionBy("serial_number").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        disk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = unix_micros("first_seen") - unix_micros(previous_end) > to_micros(
        threshold
    )
    return (
        spans.withColumn("after_silence", is_new_span)
        .withColumn("span", count_if("after_silence").over(disk_window))
        .groupBy("serial_number", "span")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("last_failure").alias("last_failure"),
        )
        .withColumn("resumed_at", lead("first_seen").over(disk_window))
        .drop("span")
    )


def build_inactivity_alerts(
    spans: DataFrame, now_micros: int, threshold: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Collect per-disk ``alerts`` from merged ``spans``: any gaps longer than ``threshold`` as of ``now_micros``."""
    has_gap = col("resumed_at").isNotNull() | (
        unix_micros("last_seen") < now_micros - to_micros(threshold)
    )
    after_failure = (
        col("last_failure").eqNullSafe(col("last_seen")).alias("after_failure")
    )
    alert = when(has_gap, struct("last_seen", "resumed_at", after_failure))
    return spans.groupBy("serial_number").agg(collect_list(alert).alias("alerts"))
