"""Survival analysis of disk lifetimes in power-on hours: Kaplan-Meier curves and Weibull fits.

A disk is observed from the age at which it is first seen (entry) until it fails or is last seen (exit).
Both estimators account for this left truncation and right censoring. They use only the entry, exit and
failure counts at each age, so a disk model needs at most one row per hour of age, regardless of disk count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    ln,
    posexplode,
    product,
    try_divide,
    when,
)

from platterwatch.operators.common import filter_not_null
from platterwatch.schemas import HOURS
from platterwatch.sources.scratch import materialize

SHAPE_RANGE = (0.1, 10.0)

_GRID_STEPS = 32
_GRID_PASSES = 3


def build_life_table(readings: DataFrame) -> DataFrame:
    """Count ``entries``, ``exits`` and ``failures`` per model and age in ``hours``, for disks with positive exposure."""
    disks = (
        filter_not_null(readings, "model", "serial_number")
        .filter(col(HOURS) > 0)
        .groupBy("model", "serial_number")
        .agg(
            F.min(HOURS).alias("entry"),
            coalesce(F.min(when(col("failure"), col(HOURS))), F.max(HOURS)).alias(
                "exit"
            ),
            bool_or("failure").alias("failed"),
        )
        .filter(col("exit") > col("entry"))
    )
    is_exit = col("end") == 1
    return (
        disks.select(
            "model", "failed", posexplode(array("entry", "exit")).alias("end", "hours")
        )
        .groupBy("model", "hours")
        .agg(
            count_if(~is_exit).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_exit & col("failed")).alias("failures"),
        )
    )


def estimate_survival_curves(life_table: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate for each model at every observed failure age."""
    age_window = Window.partitionBy("model").orderBy("hours")
    at_risk = F.sum(col("entries") - col("exits")).over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        life_table.select("model", "hours", at_risk.alias("at_risk"), "failures")
        .filter(col("failures") > 0)
        .withColumn(
            "survival", product(1 - col("failures") / col("at_risk")).over(age_window)
        )
    )


def fit_weibull(life_table: DataFrame, min_failures: int = 2) -> DataFrame:
    """Fit each model's Weibull ``shape`` and ``scale_hours`` by maximum likelihood. Shapes above 1 indicate wear-out.

    For a given shape the optimal scale has a closed form, and the profile log-likelihood is concave in the
    shape. All models are solved together by grid refinement: each pass keeps the interval in which the
    derivative changes sign, and the root is linearly interpolated within the final interval.
    """
    life_table = materialize(life_table, "life-table")
    log_age = ln("hours")
    fits = (
        life_table.groupBy("model")
        .agg(
            F.sum("exits").alias("disks"),
            F.sum("failures").alias("failures"),
            try_divide(F.sum(col("failures") * log_age), F.sum("failures")).alias(
                "failure_log_age"
            ),
        )
        .filter(col("failures") >= min_failures)
    )
    group_keys = fits.columns
    net_exits_by_age = life_table.select(
        "model", log_age, col("exits") - col("entries")
    ).toDF("of_model", "log_age", "net_exits")
    join_condition = col("of_model").eqNullSafe(col("model"))
    low, high, shape, slope = map(col, ("low", "high", "shape", "slope"))
    exposure = col("net_exits") * exp(shape * col("log_age"))

    fits = fits.withColumns({"low": lit(SHAPE_RANGE[0]), "high": lit(SHAPE_RANGE[1])})
    for _ in range(_GRID_PASSES):
        grid = array(
            *(low + (high - low) * (step / _GRID_STEPS) for step in range(_GRID_STEPS)),
            high
        )
        weighted_log_age = try_divide(F.sum(exposure * col("log_age")), F.sum(exposure))
        fits = (
            net_exits_by_age.join(fits, join_condition)
            .withColumn("shape", explode(grid))
            .groupBy(*group_keys, "shape")
            .agg((1 / shape + col("failure_log_age") - weighted_log_age).alias("slope"))
            .groupBy(*group_keys)
            .agg(
                coalesce(F.max(when(slope >= 0, shape)), F.min(shape)).alias("low"),
                coalesce(F.min(when(slope < 0, shape)), F.max(shape)).alias("high"),
                F.min(when(slope >= 0, slope)).alias("rise"),
                F.max(when(slope < 0, slope)).alias("fall"),
            )
        )

    interpolation_fraction = coalesce(col("rise") / (col("rise") - col("fall")), lit(0))
    return (
        net_exits_by_age.join(
            fits.withColumn("shape", low + (high - low) * interpolation_fraction),
            join_condition,
        )
        .groupBy("model", "disks", "failures", "shape")
        .agg(F.pow(F.sum(exposure) / col("failures"), 1 / shape).alias("scale_hours"))
    )
