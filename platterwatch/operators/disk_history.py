"""Per-disk history: vault assignments, temperatures and consistency checks.

A placeholder serial number can account for a large share of all readings. To avoid skew, no window here
spans all raw readings of such a hot key: they are pre-aggregated to one row per day, or partitioned by hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    unix_millis,
    when,
)

from platterwatch.functions.days import HOUR_MS, event_date, floor_to
from platterwatch.operators.common import filter_not_null, latest, deduplicate_readings
from platterwatch.operators.lookups import top_by_weight, look_up
from platterwatch.schemas import ERROR_COUNTERS, HOURS, REALLOCATED, TEMPERATURE
from platterwatch.sources.scratch import materialize

_INTERVAL_COLUMNS = ("serial_number", "valid_from", "valid_to", "vault_id", "readings")


def build_vault_history(
    readings: DataFrame, skew_threshold: int = 500_000
) -> DataFrame:
    """Build each disk's vault history as SCD Type 2 intervals from ``valid_from`` to ``valid_to`` (null if current).

    Readings with the same timestamp are deduplicated to the last delivered. A non-skewed disk takes one shuffle
    and one sort. The most frequent serial numbers are partitioned by hour if they exceed ``skew_threshold`` readings.
    """
    keys = ("serial_number", "valid_from")
    version = ("received_at", "reading_id")
    filtered = filter_not_null(
        readings, "serial_number", "event_time", "vault_id"
    ).select(
        "serial_number",
        col("event_time").alias("valid_from"),
        *version,
        "vault_id",
        lit(1).alias("readings"),
    )
    # Both paths give the same intervals, so sampling about a thousand rows per hot key is enough to detect skew.
    fraction = 1000 / max(skew_threshold, 1000)
    top_counts = top_by_weight(
        filtered.sample(fraction, seed=0).groupBy("serial_number").count(), "count"
    ).collect()
    hot_keys = [
        serial for serial, count in top_counts if count > fraction * skew_threshold
    ]
    is_hot_key = col("serial_number").isin(hot_keys)

    version_window = Window.partitionBy("serial_number").orderBy("valid_from", *version)
    is_replaced = lead("valid_from").over(version_window).eqNullSafe(col("valid_from"))
    deduplicated = (
        filtered.filter(~is_hot_key)
        .withColumn("is_replaced", is_replaced)
        .filter(~col("is_replaced"))
    )
    intervals = _merge_consecutive_intervals(deduplicated, ["serial_number"]).select(
        *_INTERVAL_COLUMNS
    )
    return (
        intervals.union(
            _build_intervals_by_hour(latest(filtered.filter(is_hot_key), keys, version))
        )
        if hot_keys
        else intervals
    )


def _build_intervals_by_hour(readings: DataFrame) -> DataFrame:
    """Build intervals within each hour, then merge them across hours using at most three rows per hour."""
    bucketed = readings.withColumn(
        "slice", floor_to(unix_millis("valid_from"), HOUR_MS)
    )
    hourly = materialize(
        _merge_consecutive_intervals(bucketed, ["serial_number", "slice"]),
        "sliced-stays",
    )

    # An interval with neighbours on both sides within its hour is already complete. The first of these is kept
    # as a placeholder with a null vault, so that the hour's boundary intervals do not merge with each other.
    is_inner = (col("run") > 1) & col("valid_to").isNotNull()
    boundaries = hourly.filter(~is_inner | (col("run") == 2)).withColumn(
        "vault_id", when(~is_inner, col("vault_id"))
    )
    merged = filter_not_null(
        _merge_consecutive_intervals(boundaries, ["serial_number"]), "vault_id"
    )
    return merged.select(*_INTERVAL_COLUMNS).union(
        hourly.filter(is_inner).select(*_INTERVAL_COLUMNS)
    )


def _merge_consecutive_intervals(
    intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge consecutive intervals in the same vault within each group, numbering the results in ``run``."""
    time_window = Window.partitionBy(*keys).orderBy("valid_from")
    is_same_vault = coalesce(
        col("vault_id") == lag("vault_id").over(time_window), lit(False)
    )
    return (
        intervals.withColumn("moved", ~is_same_vault)
        .withColumn("run", count_if("moved").over(time_window))
        .groupBy(*keys, "run", "vault_id")
        .agg(
            F.min("valid_from").alias("valid_from"), F.sum("readings").alias("readings")
        )
        .withColumn("valid_to", lead("valid_from").over(time_window))
    )


def interpolate_daily_temperatures(
    readings: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Compute each disk's daily mean temperature, linearly interpolating gaps of up to ``max_gap_days``.

    Interpolated rows are flagged as ``filled``.
    """
    disk_window = Window.partitionBy("serial_number").orderBy("event_date")
    daily = (
        filter_not_null(readings, "serial_number", "event_time", TEMPERATURE)
        .groupBy("serial_number", event_date())
        .agg(avg(TEMPERATURE).alias("mean"))
        .withColumns(
            {
                "days_to_next": datediff(
                    lead("event_date").over(disk_window), "event_date"
                ),
                "next_mean": lead("mean").over(disk_window),
            }
        )
    )
    gap_days = col("days_to_next") - 1
    steps = sequence(lit(0), when(gap_days <= max_gap_days, gap_days).otherwise(0))
    step, mean = col("step"), col("mean")
    interpolated = mean + (col("next_mean") - mean) * step / col("days_to_next")
    return daily.withColumn("step", explode(steps)).select(
        "serial_number",
        date_add("event_date", step).alias("event_date"),
        when(step > 0, interpolated).otherwise(mean).alias("temperature"),
        (step > 0).alias("filled"),
    )


def find_inconsistent_disks(readings: DataFrame) -> DataFrame:
    """Find disks with multiple models, readings after their first failure, or decreasing power-on hours."""
    filtered = filter_not_null(readings, "serial_number", "event_time")
    disk_window = Window.partitionBy("serial_number").orderBy("event_date")
    preceding_window = disk_window.rowsBetween(Window.unboundedPreceding, -1)
    anomaly_counts = (
        filtered.groupBy("serial_number", event_date())
        .agg(F.max(HOURS).alias("hours"), bool_or("failure").alias("failed"))
        .select(
            "serial_number",
            bool_or("failed").over(preceding_window).alias("after_failure"),
            (
                col("hours") < last("hours", ignorenulls=True).over(preceding_window)
            ).alias("dropped"),
        )
        .groupBy("serial_number")
        .agg(
            count_if("after_failure").alias("days_after_failure"),
            count_if("dropped").alias("hour_drops"),
        )
    )
    model_counts = filtered.groupBy("serial_number").agg(
        count_distinct("model").alias("models")
    )
    return model_counts.join(anomaly_counts, "serial_number").filter(
        (col("models") > 1) | (col("days_after_failure") > 0) | (col("hour_drops") > 0)
    )


def find_stuck_sensors(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive reporting days on which a disk's temperature was constant.

    A working sensor varies by a degree or two with ambient temperature. A stuck one flattens its vault's
    statistics and masks overheating. Days without a temperature neither count towards a run nor end it.
    """
    disk_window = Window.partitionBy("serial_number").orderBy("event_date")
    constant_temperature = when(
        F.min(TEMPERATURE) == F.max(TEMPERATURE), F.min(TEMPERATURE)
    )
    daily = (
        filter_not_null(readings, "serial_number", "event_time", TEMPERATURE)
        .groupBy("serial_number", event_date())
        .agg(constant_temperature.alias("stuck_s194"))
        .withColumn(
            "changed",
            ~col("stuck_s194").eqNullSafe(lag("stuck_s194").over(disk_window)),
        )
        .withColumn("spell", count_if("changed").over(disk_window))
    )
    return (
        filter_not_null(daily, "stuck_s194")
        .groupBy("serial_number", "spell", "stuck_s194")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .select("serial_number", "first_date", "last_date", "days", "stuck_s194")
    )


def build_pre_failure_profile(
    readings: DataFrame, lookback_days: int = 14
) -> DataFrame:
    """Summarise each failed disk's temperatures and error counters in the days before its first failure."""
    dated = filter_not_null(readings, "serial_number", "event_time").withColumn(
        "event_date", event_date()
    )
    first_failures = materialize(
        dated.filter("failure")
        .groupBy("serial_number")
        .agg(F.min("event_date").alias("failed_on")),
        "failed-disks",
    )
    days_before = datediff("failed_on", "event_date")
    lookback_readings = deduplicate_readings(
        look_up(dated, first_failures, ["serial_number"]).filter(
            days_before.between(1, lookback_days)
        ),
        "serial_number",
        days_before.alias("days_before"),
        TEMPERATURE,
        REALLOCATED,
        has_any_error().alias("warned"),
    )
    profiles = lookback_readings.groupBy("serial_number").agg(
        count_distinct("days_before").alias("days_seen"),
        avg(TEMPERATURE).alias("mean_s194"),
        F.max(TEMPERATURE).alias("max_s194"),
        (F.max(REALLOCATED) - F.min(REALLOCATED)).alias("s5_growth"),
        F.max(when(col("warned"), col("days_before"))).alias("warning_days"),
    )
    return first_failures.join(profiles, "serial_number", "left").fillna(
        {"days_seen": 0}
    )


def has_any_error() -> Column:
    """Return a boolean column that is true when any error counter of a reading is above zero."""
    return greatest(*ERROR_COUNTERS.values()) > 0
