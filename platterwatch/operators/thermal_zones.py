"""Detect zones of vaults that share cooling, based on the correlation of their daily temperatures."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from platterwatch.operators.common import spread_by
from platterwatch.operators.components import connected_components
from platterwatch.operators.heat import aggregate_daily_temperatures
from platterwatch.sources.scratch import materialize

# Added to the distance threshold so that floating-point error cannot prune a valid block pair.
_ROUNDING_TOLERANCE = 1e-6


def find_thermal_zones(
    readings: DataFrame,
    min_correlation: float = 0.9,
    min_days: int = 14,
    block_vaults: int = 1024,
) -> DataFrame:
    """Return each vault's ``zone_id`` and ``zone_size``. A zone is a connected component of strongly correlated vaults.

    Readings are scanned once to build a short time series per vault. Series that are too short or constant cannot have
    edges and are excluded from comparison. The rest are range-partitioned into blocks of about ``block_vaults`` similar
    series. Block pairs that are provably too far apart are pruned, and each remaining pair (a tile) is compared by
    matrix multiplication. A tile emits at most one edge per vault, preserving connectivity without listing all pairs.
    """
    daily_means = sort_array(
        collect_list(struct(unix_date("event_date").alias("day"), "mean_s194"))
    )
    by_vault = aggregate_daily_temperatures(readings).groupBy("vault_id")
    series = materialize(
        by_vault.agg(
            daily_means.day.alias("days"), daily_means.mean_s194.alias("means")
        ),
        "series",
    )
    eligible = series.where(
        (size("days") >= min_days) & (array_min("means") < array_max("means"))
    )
    tiles = _replicate_to_candidate_blocks(
        eligible, max(1, math.ceil(eligible.count() / block_vaults)), min_correlation
    )
    find_edges = _make_edge_finder(min_correlation, min_days)
    edges = (
        spread_by(tiles, "tile")
        .groupBy("tile")
        .applyInPandas(find_edges, "node bigint, other bigint")
    )
    zones = connected_components(series.select(col("vault_id").alias("node")), edges)
    return zones.toDF("vault_id", "zone_id", "zone_size")


def _replicate_to_candidate_blocks(
    series: DataFrame, blocks: int, min_correlation: float
) -> DataFrame:
    """Replicate each series once per block that may contain a correlated series.

    After centring and L2 normalisation, two series over the same days with correlation r are sqrt(2 - 2r) apart. A
    block pair is pruned if its bounding spheres are further apart than that. Series over different days are correlated
    on their overlap, where no per-series bound applies, so their blocks are never pruned.
    """
    unit_vector = col("unit")
    signs = transform(unit_vector, lambda value: value > 0)
    partitioned = _with_normalised_series(series).repartitionByRange(
        blocks, "days", signs, "vault_id"
    )
    series = materialize(
        partitioned.withColumn("block", spark_partition_id().cast("long")), "blocks"
    )

    centres = series.groupBy("block").agg(
        min_by(struct("days", "unit"), "vault_id").alias("centre")
    )
    centre_distance = when(
        col("days") == col("centre.days"),
        _euclidean_distance(unit_vector, col("centre.unit")),
    ).otherwise(math.inf)
    bounding_spheres = (
        series.join(centres, "block")
        .groupBy("block", "centre")
        .agg(F.max(centre_distance).alias("radius"))
    )
    min_distance = (
        _euclidean_distance(col("centre.unit"), col("other.unit"))
        - col("radius")
        - col("other_radius")
    )
    is_candidate = (col("centre.days") != col("other.days")) | (
        min_distance <= math.sqrt(2 - 2 * min_correlation) + _ROUNDING_TOLERANCE
    )
    block_pairs = (
        bounding_spheres.withColumn(
            "partner", explode(sequence(lit(0), lit(blocks - 1)))
        )
        .join(bounding_spheres.toDF("partner", "other", "other_radius"), "partner")
        .where(is_candidate)
        .select(
            "block",
            (least("block", "partner") * blocks + greatest("block", "partner")).alias(
                "tile"
            ),
        )
    )
    return series.drop("unit").join(block_pairs, "block")


def _with_normalised_series(series: DataFrame) -> DataFrame:
    def normalise(col_name: str, norm: Column) -> Column:
        return transform(col_name, lambda value: try_divide(value, norm))

    def subtract_mean(total: Column) -> Column:
        return transform(
            "means", lambda mean: mean - get("means", 0) - total / size("means")
        )

    deviations = aggregate(
        "means",
        lit(0.0),
        lambda acc, mean: acc + (mean - get("means", 0)),
        subtract_mean,
    )
    unit_vector = aggregate(
        "unit",
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda acc: normalise("unit", sqrt(acc)),
    )
    return series.withColumn("unit", deviations).withColumn("unit", unit_vector)


def _euclidean_distance(vector: Column, other: Column) -> Column:
    return aggregate(
        zip_with(vector, other, lambda x, y: (x - y) * (x - y)),
        lit(0.0),
        lambda acc, x: acc + x,
        sqrt,
    )


def _make_edge_finder(
    min_correlation: float, min_days: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-tile pandas function. Closures are serialised by value, so executors do not need this package."""

    def build_matrix(tile: pd.DataFrame) -> np.ndarray:
        days, col_indices = np.unique(
            np.concatenate(tile.days.to_numpy()), return_inverse=True
        )
        matrix = np.full((len(tile), len(days)), np.nan)
        matrix[np.repeat(np.arange(len(tile)), tile.days.map(len)), col_indices] = (
            np.concatenate(tile.means.to_numpy())
        )
        return matrix - np.nanmedian(matrix, axis=1, keepdims=True)

    def compute_candidate_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Prefilter all pairs by correlation over shared days, with a rounding tolerance to avoid false negatives."""
        has_x = np.isfinite(left).astype(float)
        has_y = np.isfinite(right).astype(float).T
        x, y = np.nan_to_num(left), np.nan_to_num(right).T
        num_days = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        squares_x = num_days * (x * x @ has_y)
        squares_y = num_days * (has_x @ (y * y))
        denominator = np.sqrt(np.abs((squares_x - sum_x**2) * (squares_y - sum_y**2)))
        tolerance = 1e-6 * np.sqrt(squares_x * squares_y)
        return (num_days >= min_days) & (
            num_days * (x @ y) - sum_x * sum_y + tolerance
            > min_correlation * denominator
        )

    def subtract_mean(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        # Subtract the first shared day's value so that a constant series is exactly zero, with no rounding error.
        baseline = np.take_along_axis(
            values, mask.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(mask, values - baseline, 0.0)
        return np.where(
            mask,
            shifted
            - shifted.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True),
            0.0,
        )

    def is_correlated(reference: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        overlap_mask = ~np.isnan(candidates) & ~np.isnan(reference)
        x = subtract_mean(np.broadcast_to(reference, candidates.shape), overlap_mask)
        y = subtract_mean(candidates, overlap_mask)
        denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        return (denominator > 0) & (
            (x * y).sum(axis=1) >= min_correlation * denominator
        )

    def find_edges(tile: pd.DataFrame) -> pd.DataFrame:
        series = build_matrix(tile)
        vault_ids = tile.vault_id.to_numpy()
        block_ids = tile.block.to_numpy()
        left_rows = np.flatnonzero(block_ids == block_ids.min())
        right_rows = np.flatnonzero(block_ids == block_ids.max())
        zone_ids = vault_ids.copy()
        candidate_mask = compute_candidate_mask(
            series[left_rows], series[right_rows]
        ) & (left_rows[:, None] != right_rows)
        has_candidates = candidate_mask.any(axis=1)
        for row, is_candidate in zip(
            left_rows[has_candidates], candidate_mask[has_candidates]
        ):
            unmerged_rows = right_rows[
                is_candidate & (zone_ids[right_rows] != zone_ids[row])
            ]
            if unmerged_rows.size:
                zones_to_merge = np.append(
                    zone_ids[
                        unmerged_rows[is_correlated(series[row], series[unmerged_rows])]
                    ],
                    zone_ids[row],
                )
                zone_ids[np.isin(zone_ids, zones_to_merge)] = zones_to_merge.min()
        return pd.DataFrame({"node": vault_ids, "other": zone_ids})[
            vault_ids != zone_ids
        ]

    return find_edges
