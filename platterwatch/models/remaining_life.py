"""Estimate the remaining useful life of surviving disks and the number of spares required."""

import math
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from platterwatch.functions.days import utc_date
from platterwatch.models.lifetimes import build_life_table, fit_weibull
from platterwatch.operators.common import filter_not_null
from platterwatch.operators.histograms import build_histogram, with_cumulative_weights
from platterwatch.operators.lookups import look_up
from platterwatch.schemas import HOURS
from platterwatch.sources.scratch import materialize

_PERCENTILES = (10, 50, 90)


def estimate_remaining_life(
    readings: DataFrame,
    horizon_days: int = 30,
    active_days: int = 7,
    prior_failures: float = 5,
    as_of: date | None = None,
) -> DataFrame:
    """Estimate median remaining hours, an 80% interval and failure probability for each disk that has never failed.

    Lifetimes are Weibull, conditional on survival to the disk's current age. Each model's curve is shrunk towards the
    fleet's with a prior weight of ``prior_failures`` failures; ``model_weight`` is the weight given to its own data.
    ``failure_chance`` covers ``horizon_days`` of operation. A disk of unknown age is treated as new. Estimates are
    null if the fleet has no failures.

    A disk ``is_active`` if it was ``last_seen`` in the ``active_days`` up to ``as_of``. To tolerate bad timestamps,
    ``as_of`` defaults to the latest date when at least 1% of these disks, and at least two, were still reporting.
    """
    fleet_curve, model_curves = _fit_lifetime_curves(readings, prior_failures)
    disks = materialize(_get_surviving_disks(readings), "working-disks")
    as_of = _infer_as_of_date(disks) if as_of is None else lit(as_of)
    disks = look_up(disks, model_curves, ["model"], "left").withColumn(
        "curve", coalesce("curve", fleet_curve)
    )
    shape = col("curve.shape")
    scale = col("curve.scale_hours")
    age = greatest("hours", lit(0)).cast("double")

    def cumulative_hazard(hours: Column) -> Column:
        return F.pow(hours / scale, shape)

    def remaining_hours_at(percentile: int) -> Column:
        failure_age = scale * F.pow(
            cumulative_hazard(age) - math.log(1 - percentile / 100), 1 / shape
        )
        return (failure_age - age).alias(f"remaining_p{percentile}_hours")

    return disks.select(
        "serial_number",
        "model",
        "hours",
        "last_seen",
        (datediff(as_of, utc_date("last_seen")) < active_days).alias("is_active"),
        coalesce("model_weight", lit(0.0)).alias("model_weight"),
        *map(remaining_hours_at, _PERCENTILES),
        (
            -expm1(cumulative_hazard(age) - cumulative_hazard(age + 24 * horizon_days))
        ).alias("failure_chance"),
    )


def _fit_lifetime_curves(
    readings: DataFrame, prior_failures: float
) -> tuple[Column, DataFrame]:
    """Return the fleet-wide curve, and the ``curve`` and ``model_weight`` of each model with positive exposure.

    The shape is a weighted geometric mean of the model and fleet shapes. The scale is the maximum likelihood estimate
    for that shape, treating the prior failures as pseudo-observations with a lifetime equal to the fleet scale.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("entries", "exits", "failures")]
    life_table = materialize(build_life_table(readings), "ages")
    with_fleet_totals = life_table.groupingSets(
        [["model", "hours"], ["hours"]], "model", "hours"
    ).agg(*count_aggs)
    fits = materialize(fit_weibull(with_fleet_totals, min_failures=1), "weibull-fits")
    fleet_fit = fits.filter(col("model").isNull()).select(
        "shape", "scale_hours"
    ).first() or (None, None)
    fleet_shape, fleet_scale = (lit(value).cast("double") for value in fleet_fit)

    model_weight = col("failures") / (col("failures") + prior_failures)
    shape = coalesce("shape", fleet_shape)
    shapes = fits.select(
        "model",
        (fleet_shape * F.pow(col("shape") / fleet_shape, model_weight)).alias("shape"),
    )
    exposure = F.sum(
        (col("exits") - col("entries")) * F.pow(col("hours") / fleet_scale, shape)
    )
    totals = life_table.join(shapes, "model", "left").groupBy(
        "model", shape.alias("shape")
    )
    totals = totals.agg(exposure.alias("exposure"), F.sum("failures").alias("failures"))
    scale = fleet_scale * F.pow(
        (col("exposure") + prior_failures) / (col("failures") + prior_failures),
        1 / shape,
    )
    curve = struct("shape", scale.alias("scale_hours")).alias("curve")
    model_curves = materialize(
        totals.select("model", curve, model_weight.alias("model_weight")), "curves"
    )
    return (
        struct(fleet_shape.alias("shape"), fleet_scale.alias("scale_hours")),
        model_curves,
    )


def _get_surviving_disks(readings: DataFrame) -> DataFrame:
    return (
        filter_not_null(readings, "serial_number", "event_time")
        .groupBy("serial_number")
        .agg(
            F.max(
                when(col("model").isNotNull(), struct("event_time", "model"))
            ).model.alias("model"),
            F.max(HOURS).alias("hours"),
            F.max("event_time").alias("last_seen"),
            count_if("failure").alias("failures"),
        )
        .filter(col("failures") == 0)
        .drop("failures")
    )


def _infer_as_of_date(disks: DataFrame) -> Column:
    last_seen_histogram = with_cumulative_weights(
        build_histogram(disks.select(utc_date("last_seen").alias("day")), [], "day"),
        [],
        "day",
    )
    disk_count = col("size")
    reporting_count = col("size") - col("upto") + col("weight")
    min_reporting_count = least(disk_count, greatest(disk_count / 100, lit(2)))
    return lit(
        last_seen_histogram.filter(reporting_count >= min_reporting_count)
        .agg(F.max("day"))
        .first()[0]
    ).cast("date")


def estimate_spares(
    life_estimates: DataFrame, service_level: float = 0.95
) -> DataFrame:
    """Compute expected failures and required spares per model from the output of ``estimate_remaining_life``.

    ``working_disks`` counts active disks. ``silent_disks`` counts inactive ones, assumed removed and needing no spare.
    Failures are assumed independent, so their count is approximately normal. ``spares`` is its quantile at
    ``service_level``. Correlated failures of many disks are reflected only through their average rate.
    """
    failure_prob = col("failure_chance") * col("is_active").cast("int")
    active_count = count_if("is_active")
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(
        F.sum(failure_prob * (1 - failure_prob))
    )
    return (
        filter_not_null(life_estimates, "failure_chance")
        .groupBy("model")
        .agg(
            active_count.alias("working_disks"),
            (count("*") - active_count).alias("silent_disks"),
            F.sum(failure_prob).alias("expected_failures"),
            least(ceil(F.sum(failure_prob) + safety_stock), active_count).alias(
                "spares"
            ),
        )
    )
