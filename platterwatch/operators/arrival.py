"""Arrival-time analysis: delivery latency, late-data drops, and splitting a table by arrival time."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from platterwatch.functions.days import DAY_MS, HOUR_MS, arrival_date, floor_to
from platterwatch.operators.common import filter_not_null
from platterwatch.operators.lookups import look_up
from platterwatch.sources.scratch import materialize

_LATENCY_PERCENTILES = {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}


def arrival_slice(df: DataFrame, num_slices: int) -> Column:
    """Return each row's zero-based slice index, splitting the ``received_at`` range into equal-width slices."""
    origin_ms, width_ms = _slice_origin_and_width(df, num_slices)
    return floor((unix_millis("received_at") - origin_ms) / width_ms)


def split_by_arrival(df: DataFrame, num_batches: int = 3) -> dict[str, DataFrame]:
    """Split ``df`` into consecutive batches by ``received_at``, keyed by time range in epoch milliseconds."""
    origin_ms, width_ms = _slice_origin_and_width(df, num_batches)

    def received_since(millis: int) -> Column:
        return col("received_at") >= timestamp_millis(lit(millis))

    starts = range(origin_ms, origin_ms + num_batches * width_ms, width_ms)
    return {
        f"{start}-{start + width_ms}": df.filter(
            received_since(start) & ~received_since(start + width_ms)
        )
        for start in starts
    }


def _slice_origin_and_width(df: DataFrame, num_slices: int) -> tuple[int, int]:
    arrival_ms = unix_millis("received_at")
    min_ms, max_ms = (
        bound or 0 for bound in df.agg(F.min(arrival_ms), F.max(arrival_ms)).first()
    )
    return min_ms, (max_ms - min_ms) // num_slices + 1


def delivery_latency(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the reading count and the percentiles and maximum of event-to-arrival latency per arrival day.

    Percentiles come from a mergeable sketch, with a rank error of at most ``1 / accuracy``.
    """
    latency_ms = unix_millis("received_at") - unix_millis("event_time")
    percentiles = percentile_approx(
        latency_ms, list(_LATENCY_PERCENTILES.values()), accuracy
    )
    return (
        filter_not_null(readings, "event_time")
        .groupBy(arrival_date())
        .agg(
            count("*").alias("readings"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_LATENCY_PERCENTILES)
            ),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def lateness_losses(
    readings: DataFrame,
    window_days: Sequence[int] = (1, 3, 23),
    delay_hours: Sequence[int] = (0, 6, 24, 72),
) -> DataFrame:
    """Count the readings and failures a stream would drop as late, for each window size and watermark delay.

    A reading is dropped if a strictly earlier arrival had already advanced the maximum event time to its
    window's end plus the delay. Tracking the watermark row by row would require a global sort. Each event day
    has a single deadline per setting, so a deadline lookup table and one aggregation pass are enough.
    """
    dated = filter_not_null(readings, "event_time").withColumn(
        "day_ms", floor_to(unix_millis("event_time"), DAY_MS)
    )
    settings = [(days, hours) for days in window_days for hours in delay_hours]
    deadlines = materialize(_deadlines(dated, settings), "deadlines")
    outcomes = []
    for index, (days, hours) in enumerate(settings):
        is_late = col("received_at") > col(f"deadline_{index}")
        outcomes.append(
            struct(
                lit(days).alias("window_days"),
                lit(hours).alias("delay_hours"),
                count("*").alias("readings"),
                count_if(is_late).alias("lost_readings"),
                count_if(is_late & col("failure")).alias("lost_failures"),
            )
        )
    return (
        look_up(dated, deadlines, ["day_ms"])
        .agg(array(*outcomes).alias("outcomes"))
        .select(inline("outcomes"))
    )


def _deadlines(readings: DataFrame, settings: Sequence[tuple[int, int]]) -> DataFrame:
    """Find the first arrival whose event time reaches the window end plus the delay, per event day and setting.

    These thresholds fall on whole hours, so readings can be pre-aggregated to a few rows per calendar day.
    """
    bucket_ms = math.gcd(24, *(hours for _, hours in settings)) * HOUR_MS
    buckets = readings.groupBy(
        "day_ms", floor_to(unix_millis("event_time"), bucket_ms).alias("tick_ms")
    ).agg(F.min("received_at").alias("arrived"))
    day = col("day_ms")
    thresholds = [
        floor_to(day, days * DAY_MS) + (days * DAY_MS + hours * HOUR_MS)
        for days, hours in settings
    ]
    points = buckets.select(
        "day_ms",
        "arrived",
        posexplode(array(*thresholds, "tick_ms")).alias("index", "at_ms"),
    )
    arrival = when(col("index") == len(settings), col("arrived"))
    first_arrivals = points.withColumn(
        "reached", F.min(arrival).over(Window.orderBy(desc("at_ms")))
    )
    return first_arrivals.groupBy("day_ms").agg(
        *(
            F.min(when(col("index") == i, col("reached"))).alias(f"deadline_{i}")
            for i in range(len(settings))
        )
    )
