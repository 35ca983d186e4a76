"""Disk counts and age distributions per window and vault."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_millis,
)

from platterwatch.functions.days import DAY_MS, day_start_ms, event_date, floor_to
from platterwatch.operators.common import filter_not_null
from platterwatch.operators.histograms import (
    build_histogram,
    quantile,
    with_cumulative_weights,
)
from platterwatch.operators.windows import ALL_WINDOWS, WINDOW_KEYS, Windows
from platterwatch.schemas import HOURS

# 2^14 registers: at most 8 KB per sketch, and a standard error below 1%.
_SKETCH_LOG_SIZE = 14


def build_daily_disk_sketches(readings: DataFrame) -> DataFrame:
    """Count ``readings`` and build a HyperLogLog ``sketch`` of serial numbers per day and vault."""
    return (
        filter_not_null(readings, "event_time", "vault_id")
        .filter(col("serial_number") != "")
        .groupBy(event_date(), "vault_id")
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("serial_number", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_active_disks(
    sketches: DataFrame, windows: Windows = ALL_WINDOWS
) -> DataFrame:
    """Merge daily sketches into reading counts and approximate distinct disk counts per window and vault."""
    windows.require_whole_days()
    return (
        windows.assign(sketches, day_start_ms("event_date"))
        .groupBy(*WINDOW_KEYS, "vault_id")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_disks"),
        )
    )


def compute_age_quartiles(
    readings: DataFrame, windows: Windows = ALL_WINDOWS
) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of disk age per window and vault, counting each disk once."""
    valid_readings = filter_not_null(
        readings, "event_time", "vault_id", "serial_number", HOURS
    )
    keys = [*WINDOW_KEYS, "vault_id"]
    day = floor_to(unix_millis("event_time"), DAY_MS, windows.origin_ms).alias("day_ts")
    daily_ages = valid_readings.groupBy(day, "vault_id", "serial_number").agg(
        F.max(HOURS).alias(HOURS)
    )
    ages = (
        windows.assign(daily_ages, col("day_ts"))
        .groupBy(*keys, "serial_number")
        .agg(F.max(HOURS).alias("hours"))
    )
    return (
        with_cumulative_weights(build_histogram(ages, keys, "hours"), keys, "hours")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("disks"),
            F.min("hours").alias("min_hours"),
            *(
                quantile("hours", percent, 100).alias(f"p{percent}_hours")
                for percent in (25, 50, 75)
            ),
            F.max("hours").alias("max_hours"),
        )
    )
