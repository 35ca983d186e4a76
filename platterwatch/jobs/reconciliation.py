"""Reconciliation of a run's published multi-day results against rollups of its daily results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    desc,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from platterwatch.jobs.intake import IngestTracker, IngestCounts
from platterwatch.operators.common import latest, top_n_per_group
from platterwatch.operators.failures import collect_entries, explode_entries
from platterwatch.operators.result_messages import (
    RANKING_PREFIX,
    STATISTICS_PREFIX,
    validate_results,
    topic_name,
    with_topic,
)
from platterwatch.operators.windows import LONG_WINDOWS, WINDOW_KEYS, Windows
from platterwatch.schemas import RANKING_SIZE
from platterwatch.sources.scratch import materialize

# Absolute tolerance for comparing means and standard deviations.
TOLERANCE = 1e-6

_RUN_WINDOW_KEYS = ["run_id", *WINDOW_KEYS]
_RESULT_KEYS = ["run_id", "topic", "ts"]


def reconcile_runs(
    messages_df: DataFrame, windows: Windows = LONG_WINDOWS
) -> tuple[DataFrame, IngestCounts]:
    """Reconcile the result messages of each ``run_id``, and count those that are invalid or from other topics.

    Republished results are deduplicated to the latest version. The output has one row per multi-day window (and per vault
    for statistics), with the ``published_total`` and ``merged_total`` of its readings or ranked failures. ``status`` is
    equal, different, unpublished (only daily results exist) or no_days (no daily results exist).
    """
    expected_topics = [
        topic_name(prefix, size)
        for prefix in (STATISTICS_PREFIX, RANKING_PREFIX)
        for size in (1, *windows.days)
    ]
    rejection_reason = when(~col("topic").isin(expected_topics), "other_topic").when(
        col("statistics.count") < 1, "no_readings"
    )
    tracker = IngestTracker(
        validate_results(messages_df).withColumn(
            "reason", coalesce("reason", rejection_reason)
        )
    )
    version_cols = ["received_at", "message_id"]
    ts = coalesce("statistics.ts", "ranking.ts").alias("ts")
    stats_struct = struct(
        "statistics.count", "statistics.mean_s194", "statistics.stddev_s194"
    ).alias("figures")
    results_df = tracker.valid.select(
        "run_id",
        "topic",
        ts,
        "statistics.vault_id",
        *version_cols,
        stats_struct,
        "ranking.entries"
    )
    latest_df = materialize(
        latest(results_df, [*_RESULT_KEYS, "vault_id"], version_cols), "current-results"
    )
    return (
        _reconcile_statistics(latest_df, windows).union(
            _reconcile_rankings(latest_df, windows)
        ),
        tracker.counts(),
    )


def _split_daily_and_multi_day(
    latest_df: DataFrame, prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Split the results for a topic prefix into daily (with ``ts`` renamed to ``day``) and multi-day DataFrames."""
    matching_df = latest_df.filter(col("topic").startswith(prefix))
    is_daily = col("topic") == topic_name(prefix, 1)
    return matching_df.filter(is_daily).withColumnRenamed(
        "ts", "day"
    ), matching_df.filter(~is_daily)


def _reconcile_statistics(latest_df: DataFrame, windows: Windows) -> DataFrame:
    daily_df, published_df = _split_daily_and_multi_day(latest_df, STATISTICS_PREFIX)
    count = col("count")
    mean = col("mean_s194")
    stddev = col("stddev_s194")
    windowed_df = windows.assign(
        daily_df.select("run_id", "vault_id", "day", "figures.*"), col("day")
    )
    window_spec = Window.partitionBy(*_RUN_WINDOW_KEYS, "vault_id")
    windowed_df = windowed_df.withColumn(
        "pooled", F.sum(count * mean).over(window_spec) / F.sum(count).over(window_spec)
    )
    squared_deviations = (
        when(count > 1, (count - 1) * stddev**2).otherwise(0.0)
        + count * (mean - col("pooled")) ** 2
    )
    combined_stddev = coalesce(
        sqrt(try_divide(F.sum(squared_deviations), F.sum(count) - 1)), lit(float("nan"))
    )
    agg_exprs = (
        F.sum(count).alias("count"),
        F.max("pooled").alias("mean_s194"),
        combined_stddev.alias("stddev_s194"),
    )
    merged_df = windowed_df.groupBy(*_RUN_WINDOW_KEYS, "vault_id").agg(
        struct(*agg_exprs).alias("merged")
    )

    def is_close(field: str) -> Column:
        published_value = col("figures")[field]
        merged_value = col("merged")[field]
        return (published_value == merged_value) | (
            F.abs(published_value - merged_value) <= TOLERANCE
        )

    joined_df = published_df.join(
        with_topic(merged_df, STATISTICS_PREFIX, windows.days),
        [*_RESULT_KEYS, "vault_id"],
        "full",
    )
    is_equal = is_close("count") & is_close("mean_s194") & is_close("stddev_s194")
    return _classify_comparisons(
        joined_df, col("figures.count"), col("merged.count"), is_equal
    )


def _reconcile_rankings(latest_df: DataFrame, windows: Windows) -> DataFrame:
    daily_df, published_df = _split_daily_and_multi_day(latest_df, RANKING_PREFIX)
    entries_df = explode_entries(daily_df, ["run_id", "day"]).withColumnRenamed(
        "place", "position"
    )
    order_by = [desc("failures"), "day", "position"]
    peak_days_df = top_n_per_group(
        windows.assign(entries_df, col("day")),
        [*_RUN_WINDOW_KEYS, "vault_id"],
        order_by,
        1,
    )
    merged_df = collect_entries(
        top_n_per_group(peak_days_df, _RUN_WINDOW_KEYS, order_by, RANKING_SIZE),
        _RUN_WINDOW_KEYS,
    ).withColumnRenamed("entries", "merged")

    def sum_failures(entries_col: str) -> Column:
        return aggregate(
            col(entries_col).failures, lit(0).cast("long"), lambda acc, x: acc + x
        )

    def normalize_disks(entries_col: str) -> Column:
        return transform(
            entries_col,
            lambda entry: entry.withField(
                "disks", sort_array(array_distinct(entry.disks))
            ),
        )

    joined_df = published_df.join(
        with_topic(merged_df, RANKING_PREFIX, windows.days), _RESULT_KEYS, "full"
    )
    return _classify_comparisons(
        joined_df,
        sum_failures("entries"),
        sum_failures("merged"),
        normalize_disks("entries") == normalize_disks("merged"),
    )


def _classify_comparisons(
    joined_df: DataFrame,
    published_total: Column,
    merged_total: Column,
    is_equal: Column,
) -> DataFrame:
    status = (
        when(published_total.isNull(), "unpublished")
        .when(merged_total.isNull(), "no_days")
        .when(is_equal, "equal")
    )
    total_cols = published_total.alias("published_total"), merged_total.alias(
        "merged_total"
    )
    return joined_df.select(
        *_RESULT_KEYS,
        "vault_id",
        *total_cols,
        status.otherwise("different").alias("status")
    )
