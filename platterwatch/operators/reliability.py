"""Failure rates by model, vault, temperature, age and warning signs.

Exposure is measured in disk days, so duplicate readings do not inflate the rates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from platterwatch.functions.days import event_date, floor_to
from platterwatch.operators.common import filter_not_null
from platterwatch.schemas import ERROR_COUNTERS, HOURS, TEMPERATURE
from platterwatch.sources.scratch import materialize

HOURS_PER_YEAR = 8760
_PERCENT_DAYS_PER_YEAR = 36_500.0


def build_disk_days(
    readings: DataFrame, *keys: str, extras: tuple[Column, ...] = ()
) -> DataFrame:
    """Aggregate readings to one row per ``keys``, disk and day, with a ``failed`` flag."""
    return (
        filter_not_null(readings, *keys, "serial_number", "event_time")
        .groupBy(*keys, "serial_number", event_date())
        .agg(bool_or("failure").alias("failed"), *extras)
    )


def _exposure_aggregates() -> list[Column]:
    return [count("*").alias("disk_days"), count_if("failed").alias("failures")]


def _exposure_rollup_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("disk_days", "failures")]


def _with_annual_rate(exposure: DataFrame) -> DataFrame:
    return exposure.withColumn(
        "annual_rate_percent",
        _PERCENT_DAYS_PER_YEAR * col("failures") / col("disk_days"),
    )


def compute_model_failure_rates(readings: DataFrame) -> DataFrame:
    """Compute the disk count, disk days, failures and annualised failure rate per model."""
    per_disk = (
        build_disk_days(readings, "model")
        .groupBy("model", "serial_number")
        .agg(*_exposure_aggregates())
    )
    return _with_annual_rate(
        per_disk.groupBy("model").agg(
            count("*").alias("disks"), *_exposure_rollup_aggregates()
        )
    )


def compute_rates_by_temperature_and_age(
    readings: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Compute the annualised failure rate by daily maximum temperature band and disk age in years."""
    extras = (F.max(TEMPERATURE).alias("degrees"), F.max(HOURS).alias("hours"))
    disk_days = build_disk_days(
        filter_not_null(readings, TEMPERATURE, HOURS), extras=extras
    )
    band = floor_to(col("degrees"), band_degrees).alias("temperature_band")
    age = floor(col("hours") / HOURS_PER_YEAR).cast("int").alias("age_years")
    return _with_annual_rate(disk_days.groupBy(band, age).agg(*_exposure_aggregates()))


def compute_vault_excess_failures(readings: DataFrame) -> DataFrame:
    """Compare each vault's observed failures with those expected from the fleet-wide rates of its disk models."""
    exposure = (
        build_disk_days(readings, "vault_id", "model")
        .groupBy("vault_id", "model")
        .agg(*_exposure_aggregates())
    )
    exposure = materialize(exposure, "model-mix")
    rates = exposure.groupBy("model").agg(
        (F.sum("failures") / F.sum("disk_days")).alias("rate")
    )
    return (
        exposure.join(rates, "model")
        .groupBy("vault_id")
        .agg(
            *_exposure_rollup_aggregates(),
            F.sum(col("disk_days") * col("rate")).alias("expected_failures"),
        )
        .withColumn("failure_ratio", try_divide("failures", "expected_failures"))
    )


def compute_warning_sign_lift(readings: DataFrame) -> DataFrame:
    """For each set of error counters, compute the count, failures and ``lift`` of disks with errors on all of them.

    Each disk's warning signs are encoded as a bitmask. Disks are counted per mask first, so only those few
    rows are exploded into subsets. The empty set matches every disk and gives the baseline failure rate.
    """
    bits = {sign: 1 << position for position, sign in enumerate(ERROR_COUNTERS)}
    warning_mask = sum(
        when(col(ERROR_COUNTERS[sign]) > 0, bit).otherwise(0)
        for sign, bit in bits.items()
    )
    subset = col("subset")
    counts = (
        filter_not_null(readings, "serial_number")
        .groupBy("serial_number")
        .agg(bit_or(warning_mask).alias("shown"), bool_or("failure").alias("failed"))
        .groupBy("shown")
        .agg(count("*").alias("disks"), count_if("failed").alias("failed_disks"))
        .withColumn("subset", explode(sequence(lit(0), "shown")))
        .filter(subset.bitwiseAND(col("shown")) == subset)
        .groupBy("subset")
        .agg(F.sum("disks").alias("disks"), F.sum("failed_disks").alias("failed_disks"))
    )
    failure_rate = col("failed_disks") / col("disks")
    signs = concat_ws(
        "+", *(when(subset.bitwiseAND(bit) > 0, sign) for sign, bit in bits.items())
    )
    return (
        counts.withColumn(
            "lift",
            try_divide(
                failure_rate, first(failure_rate).over(Window.orderBy("subset"))
            ),
        )
        .filter(subset > 0)
        .select(signs.alias("signs"), "disks", "failed_disks", "lift")
    )
