"""Per-vault temperature outlier detection and sigma-clipped statistics.

Whether a reading is an outlier depends only on its group and its integer temperature. The checks therefore
run on histograms, in exact arithmetic, at a cost independent of vault size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    inline,
    lit,
    size,
    struct,
    transform,
    unix_millis,
    when,
)

from platterwatch.functions.days import event_date
from platterwatch.functions.moments import (
    EXACT_DECIMAL_TYPE,
    exceeds_z_score,
    sample_stddev,
    temperature_summary,
)
from platterwatch.operators.common import filter_not_null, deduplicate_readings
from platterwatch.operators.histograms import build_histogram, with_moments
from platterwatch.operators.lookups import look_up
from platterwatch.operators.windows import THREE_DAYS, WINDOW_KEYS, Windows
from platterwatch.schemas import TEMPERATURE
from platterwatch.sources.scratch import materialize

_MOMENT_TYPES = {
    "count": "bigint",
    "total": "bigint",
    "total_squares": EXACT_DECIMAL_TYPE,
}


def find_temperature_outliers(
    readings: DataFrame, z_threshold: int = 3, min_peers: int = 5
) -> DataFrame:
    """Return readings whose ``z_score`` within their vault and day exceeds ``z_threshold`` in absolute value.

    The baseline is leave-one-out, so an extreme value cannot mask itself.
    """
    valid_readings = filter_not_null(
        readings, "event_time", "vault_id", TEMPERATURE
    ).withColumn("event_date", event_date())
    keys = ["event_date", "vault_id"]
    bins = with_moments(
        build_histogram(
            deduplicate_readings(valid_readings, *keys, TEMPERATURE), keys, TEMPERATURE
        ),
        TEMPERATURE,
    )

    value = col(TEMPERATURE).cast("long")
    own_moments = {"count": 1, "total": value, "total_squares": value * value}
    peer_moments = bins.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy(*keys)) - own_moments[name]
            for name in own_moments
        }
    )
    count, total, total_squares = map(col, own_moments)
    stddev = sample_stddev(count, total, total_squares)
    outlier_bins = peer_moments.filter(
        (count >= min_peers)
        & (stddev > 0)
        & exceeds_z_score(value, count, total, total_squares, z_threshold)
    ).select(*keys, TEMPERATURE, ((value - total / count) / stddev).alias("z_score"))

    outliers = look_up(
        valid_readings, materialize(outlier_bins, "far-values"), [*keys, TEMPERATURE]
    )
    return deduplicate_readings(
        outliers, *keys, "serial_number", TEMPERATURE, "z_score"
    )


def compute_sigma_clipped_stats(
    readings: DataFrame, windows: Windows = THREE_DAYS, z_threshold: int = 3
) -> DataFrame:
    """Compute statistics per window and vault, iteratively removing outliers until convergence.

    Each iteration either converges or removes at least one bin. A fold with one step per bin therefore
    always converges, and all iterations run in a single stage.
    """
    valid_readings = filter_not_null(readings, "event_time", "vault_id", TEMPERATURE)
    keys = [*WINDOW_KEYS, "vault_id"]
    bins = with_moments(
        build_histogram(
            windows.assign(valid_readings, unix_millis("event_time")), keys, TEMPERATURE
        ),
        TEMPERATURE,
    )
    groups = bins.groupBy(*keys).agg(
        F.sum("count").alias("readings"),
        collect_list(struct(col(TEMPERATURE).alias("value"), *_MOMENT_TYPES)).alias(
            "bins"
        ),
    )

    def clip_once(state: Column, _bin: Column) -> Column:
        sums = [state["sums"][name] for name in _MOMENT_TYPES]
        inliers = F.filter(
            state["bins"],
            lambda bin_: ~exceeds_z_score(bin_["value"], *sums, z_threshold),
        )
        return when(state["settled"], state).otherwise(
            _evaluate_once(
                inliers, lambda remaining_bins: _next_clip_state(state, remaining_bins)
            )
        )

    initial_state = _clip_state(col("bins"), lit(0), lit(False))
    clipped = groups.select(
        *keys, "readings", inline(array(aggregate("bins", initial_state, clip_once)))
    )
    return clipped.select(*keys, "readings", "sums.*", "passes").select(
        *keys,
        *temperature_summary(),
        (col("readings") - col("count")).alias("removed"),
        col("passes").alias("rounds"),
    )


def _next_clip_state(state: Column, remaining_bins: Column) -> Column:
    converged = size(remaining_bins) == size(state["bins"])
    return _clip_state(
        remaining_bins, state["passes"] + (~converged).cast("int"), converged
    )


def _clip_state(bins: Column, iterations: Column, converged: Column) -> Column:
    sums = [
        aggregate(bins[name], lit(0).cast(dtype), lambda acc, x: acc + x).alias(name)
        for name, dtype in _MOMENT_TYPES.items()
    ]
    return struct(
        bins.alias("bins"),
        struct(*sums).alias("sums"),
        iterations.alias("passes"),
        converged.alias("settled"),
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
