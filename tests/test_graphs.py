"""Tests for connected components and their use in vault exchange groups and thermal zones."""

import itertools
import random
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from platterwatch.operators import thermal_zones as zoning
from platterwatch.operators import vault_exchange
from platterwatch.operators.components import connected_components
from platterwatch.operators.thermal_zones import find_thermal_zones
from platterwatch.operators.vault_exchange import find_exchange_groups
from tests.builders import make_df, make_reading, collect_sorted_rows


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(
    "shape", ["ordered chain", "shuffled chain", "sparse", "no edges"]
)
def test_connected_components_match_brute_force(spark, shape):
    rng = random.Random(5)
    nodes = list(range(-40, 60))
    edges = {
        "ordered chain": list(itertools.pairwise(nodes)),
        "shuffled chain": list(itertools.pairwise(rng.sample(nodes, 90))),
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)] * 2,
        "no edges": [(3, 3)],
    }[shape]
    components_df = connected_components(
        spark.range(-40, 60).toDF("node"),
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["node", "other"])),
    )
    assert collect_sorted_rows(components_df) == brute_force_components(nodes, edges)


def test_high_fanout_serial_number_links_all_its_vaults(spark):
    linked_vaults = [*range(-100, 900), 2**62, -(2**63)]
    rows = [make_reading(1, "UNKNOWN", vault) for vault in linked_vaults]
    rows += [make_reading(None, "MOVED", 63), make_reading(2, "MOVED", 5000)]
    rows += [
        make_reading(1, serial, vault) for serial in ("", None) for vault in (0, 6000)
    ]
    group_size = len(linked_vaults) + 1
    expected = [
        (vault, -(2**63), group_size, group_size - 2 + (vault == 63))
        for vault in linked_vaults
    ]
    expected += [(5000, -(2**63), group_size, 1), (6000, 6000, 1, 0)]
    assert collect_sorted_rows(find_exchange_groups(make_df(spark, rows))) == sorted(
        expected
    )


@pytest.mark.parametrize("roaming_above", [1, 3, 100])
def test_neighbour_counts_match_brute_force_for_any_fanout_threshold(
    spark, roaming_above
):
    rng = random.Random(8)
    vaults_by_serial = {
        f"D{disk}": set(rng.sample(range(80), rng.choice([1, 2, 2, 3, 3, 4, 9, 25])))
        for disk in range(40)
    }
    rows = [
        make_reading(1, serial, vault)
        for serial, vaults in vaults_by_serial.items()
        for vault in vaults
    ]
    expected = [
        (
            vault,
            len(
                set().union(
                    *(vaults for vaults in vaults_by_serial.values() if vault in vaults)
                )
            )
            - 1,
        )
        for vault in sorted(set().union(*vaults_by_serial.values()))
    ]
    assert (
        collect_sorted_rows(
            find_exchange_groups(make_df(spark, rows * 2), roaming_above),
            "vault_id",
            "neighbours",
        )
        == expected
    )


@pytest.mark.parametrize("block_vaults", [4, 256])
def test_thermal_zones_match_pairwise_correlation_for_any_block_size(
    spark, block_vaults
):
    rng = np.random.default_rng(2)
    room_temps = rng.integers(20, 45, (6, 20))
    series = pd.DataFrame(
        {vault: room_temps[vault % 6] + rng.integers(0, 8, 20) for vault in range(50)}
    ).astype(float)
    series = series.mask(rng.random(series.shape) < 0.15)
    series[50], series[51] = 30.0, 31.0
    rows = [
        make_reading(int(day), vault=int(vault), degrees=int(value))
        for (day, vault), value in series.stack().items()
    ]

    correlations = series.corr(min_periods=14).stack()
    expected = brute_force_components(
        series.columns, correlations[correlations >= 0.9].index
    )
    assert 8 < len({zone for _, zone, _ in expected}) < 40
    assert (
        collect_sorted_rows(
            find_thermal_zones(make_df(spark, rows), block_vaults=block_vaults)
        )
        == expected
    )


def test_many_placeholder_serials_do_not_materialize_vault_pairs(spark, monkeypatch):
    incidence = np.random.default_rng(1).random((4000, 20)) < 0.5
    vaults, serials = np.nonzero(incidence)
    materialized = []
    original_materialize = vault_exchange.materialize
    monkeypatch.setattr(
        vault_exchange,
        "materialize",
        lambda *args: materialized.append(original_materialize(*args))
        or materialized[-1],
    )
    vault_serials = pa.table({"vault_id": vaults, "serial_number": serials.astype(str)})
    groups_df = find_exchange_groups(spark.createDataFrame(vault_serials))
    assert collect_sorted_rows(groups_df, "vault_id", "neighbours") == list(
        enumerate((incidence @ incidence.T).sum(axis=1) - 1)
    )
    assert max(df.count() for df in materialized) <= len(vaults)


def test_thermal_zones_prune_dissimilar_blocks_and_short_series(spark, monkeypatch):
    rng = np.random.default_rng(3)
    room_temps = rng.integers(0, 2, (4, 20)) * 30
    rows = [
        make_reading(day, vault=vault, degrees=int(room_temps[vault % 4, day]))
        for vault in range(80)
        for day in range(20)
    ]
    rows += [
        make_reading(day, vault=100, degrees=int(room_temps[0, day]))
        for day in range(13)
    ]
    tile_dfs = []
    original_spread_by = zoning.spread_by
    monkeypatch.setattr(
        zoning,
        "spread_by",
        lambda df, key: tile_dfs.append(df) or original_spread_by(df, key),
    )
    zones_df = find_thermal_zones(make_df(spark, rows), block_vaults=5)
    assert collect_sorted_rows(zones_df) == [
        *((vault, vault % 4, 20) for vault in range(80)),
        (100, 100, 1),
    ]
    assert (
        tile_dfs[0].count() < 80 * 16 / 2
        and tile_dfs[0].where("vault_id = 100").isEmpty()
    )


def test_vaults_with_zero_variance_on_overlapping_days_are_not_linked(spark):
    rows = [
        make_reading(day, vault=vault, degrees=degrees)
        for day in range(15)
        for vault in (1, 2)
        for degrees in (30, 30, 31)
    ]
    rows += [
        make_reading(20, vault=1, degrees=70),
        make_reading(21, vault=2, degrees=70),
    ]
    assert collect_sorted_rows(find_thermal_zones(make_df(spark, rows))) == [
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_extreme_values_on_non_overlapping_days_do_not_mask_correlation(spark):
    rows = [
        make_reading(day, vault=vault, degrees=30 + day % 3)
        for day in range(14)
        for vault in (1, 2)
    ]
    rows += [
        make_reading(100 * vault + day, vault=vault, degrees=2**31 - 1)
        for day in range(20)
        for vault in (1, 2)
    ]
    assert collect_sorted_rows(find_thermal_zones(make_df(spark, rows))) == [
        (1, 1, 2),
        (2, 1, 2),
    ]
