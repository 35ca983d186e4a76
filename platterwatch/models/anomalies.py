"""Unsupervised anomaly scores for each disk-day, relative to its disk model.

An attribute's surprisal is -log10 of its empirical tail probability: the fraction of the model's disk-days that are
at least as extreme. A value of 2 means one day in a hundred. The score is the sum of the surprisals, as in ECOD
(Li et al., 2022). Error counters are zero-inflated and long-tailed, which makes z-scores unsuitable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    least,
    lit,
    log10,
    log2,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from platterwatch.functions.days import event_date
from platterwatch.operators.common import filter_not_null
from platterwatch.operators.histograms import build_histogram, with_cumulative_weights
from platterwatch.operators.lookups import look_up
from platterwatch.schemas import ERROR_COUNTERS, PLAUSIBLE_CELSIUS, TEMPERATURE
from platterwatch.sources.scratch import materialize

# Temperature is scored on both tails, the other attributes on the upper tail only.
ATTRIBUTES = ("temperature", *ERROR_COUNTERS, "error_growth")

_CODES_PER_ATTRIBUTE = 128


def score_anomalies(readings: DataFrame, prior_days: float = 10) -> DataFrame:
    """Return an anomaly ``score`` per disk and day, with its largest contributor as ``top_attribute``.

    Each model's tail probabilities are shrunk towards the fleet's with a prior weight of ``prior_days`` disk-days.
    ``model_weight`` is the weight given to the model's own data, or 0 for an unknown model.
    """
    disk_days = materialize(_bin_disk_days(readings), "binned-disk-days")
    surprisal_tables = materialize(
        _build_surprisal_tables(disk_days, prior_days), "surprise-tables"
    )
    surprisals = [
        coalesce(
            get("surprises", _encode_attribute_bin(lit(index), col(name))), lit(0.0)
        ).alias(name)
        for index, name in enumerate(ATTRIBUTES)
    ]
    scored = look_up(
        disk_days.withColumns(_null_safe_model_keys()),
        surprisal_tables,
        list(_null_safe_model_keys()),
        "left",
    )
    model_weight = coalesce("model_weight", lit(0.0)).alias("model_weight")
    scored = scored.select(
        "serial_number", "event_date", "model", model_weight, *surprisals
    )
    max_surprisal = greatest(*ATTRIBUTES)
    top_attribute = coalesce(
        *(when(col(name) == max_surprisal, name) for name in ATTRIBUTES)
    )
    score_columns = {
        "score": sum(map(col, ATTRIBUTES)),
        "top_attribute": when(max_surprisal > 0, top_attribute),
    }
    return scored.withColumns(score_columns).drop(*ATTRIBUTES)


def _bin_disk_days(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per disk and day, binning temperature by whole degrees and counts on a log2 scale."""
    metrics = {
        "temperature": TEMPERATURE,
        **{
            counter: col(name).cast("double")
            for counter, name in ERROR_COUNTERS.items()
        },
    }
    # max() on a string column requires a sort, so defer max(model) until it can share the window's sort.
    disk_days = (
        filter_not_null(readings, "serial_number", "event_time")
        .groupBy("serial_number", event_date(), "model")
        .agg(*(F.max(value).alias(name) for name, value in metrics.items()))
        .repartition("serial_number")
        .groupBy("serial_number", "event_date")
        .agg(*(F.max(name).alias(name) for name in ("model", *metrics)))
    )
    disk_window = Window.partitionBy("serial_number").orderBy("event_date")
    error_growth = sum(
        greatest(col(counter) - lag(counter).over(disk_window), lit(0))
        for counter in ERROR_COUNTERS
    )

    def clamp(value: Column, low: int, high: int) -> Column:
        return when(value < low, low).when(value > high, high).otherwise(value)

    def to_log2_bin(count: Column) -> Column:
        return when(count > 0, ceil(log2(count + 1))).when(count <= 0, 0).cast("int")

    return disk_days.withColumns(
        {
            "temperature": clamp(
                col("temperature"), PLAUSIBLE_CELSIUS[0] - 1, PLAUSIBLE_CELSIUS[1] + 1
            ),
            **{counter: to_log2_bin(col(counter)) for counter in ERROR_COUNTERS},
            "error_growth": to_log2_bin(error_growth),
        }
    )


def _null_safe_model_keys() -> dict[str, Column]:
    """Return null-safe join keys for ``model``, so that null models match each other."""
    return {
        "is_known": col("model").isNotNull(),
        "model_name": coalesce("model", lit("")),
    }


def _build_surprisal_tables(disk_days: DataFrame, prior_days: float) -> DataFrame:
    """Build a fixed-size lookup array per model with the surprisal of each observed (attribute, bin) pair."""
    unpivoted = filter_not_null(
        disk_days.select(
            "model", posexplode(array(*ATTRIBUTES)).alias("attribute", "bin")
        ),
        "bin",
    )
    histogram = build_histogram(unpivoted, ["model", "attribute"], "bin")
    total = col("size")
    lower_tail_count = col("upto")
    upper_tail_count = total - lower_tail_count + col("weight")
    fleet_tails = with_cumulative_weights(
        histogram.groupBy("attribute", "bin").agg(F.sum("weight").alias("weight")),
        ["attribute"],
        "bin",
    )
    fleet_tails = fleet_tails.select(
        "attribute",
        "bin",
        (lower_tail_count / total).alias("fleet_low"),
        (upper_tail_count / total).alias("fleet_high"),
    )

    model_weight = when(
        col("model").isNotNull(), total / (total + prior_days)
    ).otherwise(0.0)
    lower_tail_prob = model_weight * lower_tail_count / total + (
        1 - model_weight
    ) * col("fleet_low")
    upper_tail_prob = model_weight * upper_tail_count / total + (
        1 - model_weight
    ) * col("fleet_high")
    tail_prob = when(
        col("attribute") == 0, 2 * least(lower_tail_prob, upper_tail_prob)
    ).otherwise(upper_tail_prob)
    # Round so that floating-point error in a probability of 1 does not produce a nonzero surprisal.
    entry = struct(
        _encode_attribute_bin(col("attribute"), col("bin")),
        F.round(log10(1 / least(tail_prob, lit(1.0))), 12),
    )
    codes = sequence(lit(0), lit(len(ATTRIBUTES) * _CODES_PER_ATTRIBUTE - 1))
    return (
        with_cumulative_weights(histogram, ["model", "attribute"], "bin")
        .join(fleet_tails, ["attribute", "bin"])
        .groupBy("model")
        .agg(
            F.max(model_weight).alias("model_weight"),
            map_from_entries(collect_list(entry)).alias("by_code"),
        )
        .withColumns(
            {
                **_null_safe_model_keys(),
                "surprises": transform(codes, lambda code: col("by_code")[code]),
            }
        )
        .drop("model", "by_code")
    )


def _encode_attribute_bin(attribute: Column, bin_number: Column) -> Column:
    return attribute * _CODES_PER_ATTRIBUTE + bin_number
