"""Ranking of vaults by peak daily failure count.

A vault's score in a window is its highest count of failure readings on one UTC day, not the sum over
days, because concurrent failures are what threatens a vault's redundancy. Ties are broken by earlier day,
then by lower vault id, so rankings are deterministic regardless of input order.

Ranks are computed from counts alone. The failed disks are collected afterwards, and only for the ranked
days, so a task only builds the disk lists that appear in the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    posexplode,
    sort_array,
    struct,
)

from platterwatch.functions.days import (
    DAY_MS,
    day_start_ms,
    event_date,
    event_ms,
    floor_to,
)
from platterwatch.functions.disks import (
    collect_sorted_disks,
    format_disks,
    format_failures,
)
from platterwatch.operators.common import filter_not_null, top_n_per_group
from platterwatch.operators.windows import ALL_WINDOWS, WINDOW_KEYS, Windows
from platterwatch.schemas import RANKING_SIZE

VAULT_DAY_KEYS = ("event_date", "vault_id")
DISK_KEYS = ("model", "serial_number")


def count_disk_failures(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``failures`` per day, vault and failed disk."""
    return count_daily_failures(readings, [*keys, *DISK_KEYS])


def count_daily_failures(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``failures`` per day and vault, without deduplicating repeated reports.

    Message timestamps may be outside the supported date range, so messages also get their day start as ``day_ts``.
    """
    day_columns = {"event_date": event_date()}
    if "timestamp" in readings.columns:
        day_columns["day_ts"] = floor_to(event_ms(readings), DAY_MS)
    dated = filter_not_null(
        readings.filter("failure").withColumns(day_columns), *day_columns, "vault_id"
    )
    return dated.groupBy(*keys, *day_columns, "vault_id").agg(
        count("*").alias("failures")
    )


def _day_column(daily: DataFrame) -> str:
    return "day_ts" if "day_ts" in daily.columns else "event_date"


def add_up(counts: DataFrame) -> DataFrame:
    """Sum ``failures``, grouping by all other columns."""
    return counts.groupBy(*counts.drop("failures").columns).agg(
        F.sum("failures").alias("failures")
    )


def sum_failures_by_vault(disks: DataFrame) -> DataFrame:
    """Roll up the output of ``count_disk_failures`` to the grain of ``count_daily_failures``."""
    return add_up(disks.drop(*DISK_KEYS))


def collect_failed_disks(
    disks: DataFrame, vault_days: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``count_disk_failures`` into ``failures`` and sorted ``disks`` per day and vault.

    If ``vault_days`` is given (a ranking, for example), aggregate for each of its rows and keep its other columns.
    """
    if vault_days is not None:
        vault_days = vault_days.drop("failures")
        disks = disks.join(
            vault_days, [name for name in vault_days.columns if name in disks.columns]
        )
    keys = disks.drop("failures", *DISK_KEYS).columns
    return disks.groupBy(*keys).agg(
        F.sum("failures").alias("failures"), collect_sorted_disks().alias("disks")
    )


def assign_days_to_windows(daily: DataFrame, windows: Windows) -> DataFrame:
    """Emit each row once for every window that contains its ``event_date``."""
    windows.require_whole_days()
    return windows.assign(
        daily,
        col("day_ts") if "day_ts" in daily.columns else day_start_ms("event_date"),
    )


def find_peak_days(daily: DataFrame, keys: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """Find each vault's day with the most failures per group of ``keys``, breaking ties by earliest day."""
    return top_n_per_group(
        daily, [*keys, "vault_id"], [desc("failures"), _day_column(daily)], 1
    ).drop("place")


def rank_vaults(
    peaks: DataFrame, keys: Sequence[str] = WINDOW_KEYS, places: int = RANKING_SIZE
) -> DataFrame:
    """Return the top vaults by failure count per group of ``keys``. Expects one row per vault in each group."""
    return top_n_per_group(
        peaks, keys, [desc("failures"), _day_column(peaks), "vault_id"], places
    )


def rank_days(daily: DataFrame, places: int = RANKING_SIZE) -> DataFrame:
    """Rank vaults within each day."""
    return rank_vaults(daily, ["event_date"], places)


def rank_windows(
    daily: DataFrame, windows: Windows, places: int = RANKING_SIZE
) -> DataFrame:
    """Rank vaults within each window, from daily failure counts or daily rankings of the same size.

    Daily rankings suffice: a vault outside the top N on its peak day is also outside the window's top N.
    """
    return rank_vaults(
        find_peak_days(assign_days_to_windows(daily, windows)), places=places
    )


def build_failure_ranking(
    readings: DataFrame, windows: Windows = ALL_WINDOWS, places: int = RANKING_SIZE
) -> DataFrame:
    """Return one row per window and ``place``, with the vault, its peak ``event_date``, ``failures`` and ``disks``."""
    return build_ranking_from_disks(count_disk_failures(readings), windows, places)


def build_ranking_from_disks(
    disks: DataFrame, windows: Windows = ALL_WINDOWS, places: int = RANKING_SIZE
) -> DataFrame:
    """Build the failure ranking from the output of ``count_disk_failures``."""
    ranking = collect_failed_disks(
        disks, rank_windows(sum_failures_by_vault(disks), windows, places)
    )
    return ranking.select(
        *WINDOW_KEYS, "place", "vault_id", "event_date", "failures", "disks"
    )


def collect_entries(ranking: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each ranking into one row with a small array of ``entries``, ordered by rank."""
    entry = struct("vault_id", "failures", "disks").alias("entry")
    return ranking.groupBy(*keys).agg(
        sort_array(collect_list(struct("place", entry))).entry.alias("entries")
    )


def explode_entries(rankings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the ``entries`` arrays into one row per rank."""
    exploded = rankings.select(*keys, posexplode("entries").alias("index", "entry"))
    return exploded.select(*keys, (col("index") + 1).alias("place"), "entry.*")


def pivot_rankings(rankings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot ``entries`` into the columns ``vault_id1, failures1, ...``, leaving unused ranks null."""
    columns = []
    for rank in range(1, RANKING_SIZE + 1):
        entry = get("entries", rank - 1)
        columns += [
            entry.vault_id.alias(f"vault_id{rank}"),
            format_failures(entry).alias(f"failures{rank}"),
        ]
    return rankings.select(*keys, *columns)


def flatten_ranking(ranking: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one flat row per rank, with the disks formatted as a string."""
    return ranking.select(
        *keys, "place", "vault_id", "failures", format_disks("disks").alias("disks")
    )
