"""Retention job that rolls up readings from closed windows into summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    timestamp_millis,
    unix_millis,
)

from platterwatch.functions.days import DAY_MS, floor_to
from platterwatch.schemas import HOURS, TEMPERATURE
from platterwatch.sources.versioned import store


def compact(
    readings: DataFrame, target: str, window_days: int = 23
) -> tuple[DataFrame, DataFrame]:
    """Split an archive into the tables ``<target>/summaries`` and ``<target>/kept``, and return both.

    Readings before the latest reading's window are aggregated per disk and window. All other readings, including
    those with a null serial number or event time, are retained as is. The archive is not modified, and the job fails
    if the two tables do not reconcile with its row count.
    """
    window_start = floor_to(unix_millis("event_time"), window_days * DAY_MS)
    latest_window_start, input_count = readings.agg(
        F.max(window_start), count("*")
    ).first()
    event_time = col("event_time")
    is_compactable = (
        col("serial_number").isNotNull()
        & event_time.isNotNull()
        & (event_time < timestamp_millis(lit(latest_window_start or 0)))
    )
    rollup_df = (
        readings.filter(is_compactable)
        .groupBy(window_start.alias("ts"), "serial_number")
        .agg(
            count("*").alias("readings"),
            count_if("failure").alias("failures"),
            F.min(TEMPERATURE).alias("min_s194"),
            F.max(TEMPERATURE).alias("max_s194"),
            avg(TEMPERATURE).alias("mean_s194"),
            F.max(HOURS).alias("max_hours"),
        )
    )
    summaries_df = store(rollup_df, f"{target}/summaries")
    retained_df = store(readings.filter(~is_compactable), f"{target}/kept")

    reconciled_count = (
        summaries_df.agg(F.sum("readings")).first()[0] or 0
    ) + retained_df.count()
    if reconciled_count != input_count:
        raise RuntimeError(
            f"the tables in {target} account for {reconciled_count} of {input_count} readings"
        )
    return summaries_df, retained_df
