"""Failure ranking analysis: trends over time, temperature statistics and the effect of late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, when

from platterwatch.functions.days import event_date, utc_date
from platterwatch.functions.moments import aggregate_moments, temperature_summary
from platterwatch.operators.failures import (
    count_daily_failures,
    rank_days,
    rank_windows,
)
from platterwatch.operators.windows import THREE_DAYS, WINDOW_KEYS, Windows
from platterwatch.schemas import TEMPERATURE
from platterwatch.sources.scratch import materialize

_RANKING_COLUMNS = ("event_date", "place", "vault_id", "failures")


def build_daily_ranking(readings: DataFrame) -> DataFrame:
    """Return each day's top vaults by failure count, without the disk lists."""
    return rank_days(count_daily_failures(readings)).select(*_RANKING_COLUMNS)


def filter_on_time(readings: DataFrame) -> DataFrame:
    """Keep readings received before the end of their UTC event day."""
    return readings.filter(utc_date("received_at") <= utc_date("event_time"))


def with_ranking_trends(ranking: DataFrame) -> DataFrame:
    """Add each vault's previous-day rank, current streak and cumulative days ranked to the daily rankings."""
    vault_window = Window.partitionBy("vault_id").orderBy("event_date")
    ranked_yesterday = datediff("event_date", lag("event_date").over(vault_window)) == 1
    trends = ranking.withColumns(
        {
            "previous_place": when(ranked_yesterday, lag("place").over(vault_window)),
            "days_ranked": count("*").over(vault_window),
            "streak_start": when(ranked_yesterday, None).otherwise(col("event_date")),
        }
    )
    streak = datediff("event_date", F.max("streak_start").over(vault_window)) + 1
    return trends.select(
        *_RANKING_COLUMNS,
        "previous_place",
        streak.cast("long").alias("streak_days"),
        "days_ranked",
    )


def diff_rankings(first: DataFrame, final: DataFrame) -> DataFrame:
    """Return the days and vaults whose rank or failure count differs between two versions of the daily rankings."""
    join_keys = ["event_date", "vault_id"]
    before, after = (
        version.select(
            *join_keys,
            *(col(name).alias(f"{label}_{name}") for name in ("place", "failures")),
        )
        for label, version in (("first", first), ("final", final))
    )
    same_rank = col("first_place").eqNullSafe(col("final_place"))
    same_failures = col("first_failures").eqNullSafe(col("final_failures"))
    return before.join(after, join_keys, "full").filter(~(same_rank & same_failures))


def build_ranking_with_temperatures(
    readings: DataFrame, windows: Windows = THREE_DAYS
) -> DataFrame:
    """Rank vaults by failures, adding each vault's temperature statistics and the fleet mean on its peak day."""
    failures = count_if("failure").alias("failures")
    daily_stats = readings.groupBy(event_date(), "vault_id").agg(
        failures, *aggregate_moments(TEMPERATURE)
    )
    daily_stats = materialize(daily_stats, "vault-days")
    fleet_means = daily_stats.groupBy("event_date").agg(
        (F.sum("total") / F.sum("count")).alias("fleet_mean_s194")
    )
    return (
        rank_windows(daily_stats.filter(col("failures") > 0), windows)
        .join(fleet_means, "event_date")
        .withColumnRenamed("event_date", "peak_date")
        .select(
            *WINDOW_KEYS,
            "place",
            "vault_id",
            "peak_date",
            "failures",
            *temperature_summary(),
            "fleet_mean_s194",
        )
    )
