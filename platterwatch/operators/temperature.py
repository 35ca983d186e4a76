"""Temperature statistics per vault and window: count, mean and sample standard deviation.

Readings are pre-aggregated map-side to one row of exact moments per vault and day. Longer
windows roll up those rows, so extra window sizes and very large vaults add little cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from platterwatch.functions.days import DAY_MS, event_ms, floor_to
from platterwatch.functions.moments import (
    merge_moments,
    aggregate_moments,
    temperature_summary,
)
from platterwatch.operators.windows import ALL_WINDOWS, WINDOW_KEYS, Windows
from platterwatch.schemas import TEMPERATURE

VaultRange = tuple[int, int] | None

# Default range of vault IDs for temperature monitoring (inclusive).
MONITORED_VAULTS = (1000, 1020)


def filter_vaults(
    readings: DataFrame, vaults: VaultRange = MONITORED_VAULTS
) -> DataFrame:
    """Filter readings to an inclusive range of vault IDs; ``None`` disables the filter."""
    return (
        readings
        if vaults is None
        else readings.filter(col("vault_id").between(*vaults))
    )


def compute_daily_moments(readings: DataFrame, origin_ms: int = 0) -> DataFrame:
    """Compute temperature moments per vault and day. ``day_ts`` is the day's start, aligned to ``origin_ms``."""
    day_start = floor_to(event_ms(readings), DAY_MS, origin_ms).alias("day_ts")
    return readings.groupBy(day_start, "vault_id").agg(*aggregate_moments(TEMPERATURE))


def roll_up(daily_moments: DataFrame, windows: Windows) -> DataFrame:
    """Merge daily moments into statistics per window and vault, including a ``days_reported`` count."""
    return (
        windows.assign(daily_moments, col("day_ts"))
        .groupBy(*WINDOW_KEYS, "vault_id")
        .agg(count("*").alias("days_reported"), *merge_moments())
        .select(*WINDOW_KEYS, "vault_id", "days_reported", *temperature_summary())
    )


def compute_temperature_stats(
    readings: DataFrame,
    windows: Windows = ALL_WINDOWS,
    vaults: VaultRange = MONITORED_VAULTS,
) -> DataFrame:
    """Compute temperature count, mean and standard deviation for each window and vault with clean readings."""
    return roll_up(
        compute_daily_moments(filter_vaults(readings, vaults), windows.origin_ms),
        windows,
    ).drop("days_reported")
