"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering, two similar sets share a shingle in their prefixes (Rong et al., "Efficient and Scalable
Processing of String Similarity Join", 2013). The first ordering is by ascending frequency across the corpus. Documents
that share a prefix shingle form a candidate *pool*, keyed by the first document containing that shingle. Within a pool,
a pair must also share a prefix shingle under each pseudorandom ordering before its sets are compared.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from platterwatch.llm.arrays import (
    to_binary_column,
    get_byte_buffers,
    find_marked_spans,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
)
from platterwatch.llm.batches import map_batches, map_texts
from platterwatch.llm.corpus import (
    select_documents,
    build_duplicate_index,
    select_texts,
)
from platterwatch.llm.groups import with_group_totals
from platterwatch.llm.hashing import is_space, mix64, shingle_hashes, span_hashes
from platterwatch.llm.sharing import estimate_shard_count, find_shared_features
from platterwatch.llm.workspace import Workspace
from platterwatch.operators.common import spread_by
from platterwatch.operators.components import connected_components
from platterwatch.operators.lookups import broadcast_if_small, look_up

_PAIRS_PER_BATCH = 10_000

# A tile holds the document rows compared together in one task. A solver maps a tile to its output pairs.
_Tile = list[dict[str, Any]]
_TileSolver = Callable[[_Tile], Iterable[tuple[int, int]]]


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. ``percent`` is the minimum Jaccard similarity of two documents' ``width``-word shingle sets.

    The other settings only affect performance. ``orders`` is the number of global orderings. A task compares at most
    two blocks at a time, each of about ``block_documents`` documents or ``block_shingles`` shingles.
    """

    percent: int = 75
    width: int = 5
    orders: int = 3
    block_documents: int = 512
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1 or self.orders < 2:
            raise ValueError(
                "percent must be from 1 to 100, width at least 1 and orders at least 2"
            )

    def suffices(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        return (100 + self.percent) * overlap >= self.percent * total_size


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and text
    ``digest``. Texts are ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit hashes.
    The full pair list is never materialised: tasks return spanning forests, and skip a pair only if it is already
    connected or cannot meet the threshold.

    A text shorter than one shingle is a single shingle. Null, empty and blank texts have none and never match. Rows
    with a null id are ignored. Rows that share an id are one document, using the text with the greatest SHA-256.
    """
    with Workspace(docs.sparkSession, "jaccard-components") as workspace:
        duplicate_index = build_duplicate_index(docs, workspace)
        distinct_docs = _store_distinct_texts(
            docs, duplicate_index, settings, workspace
        )
        nodes = distinct_docs.select(col("doc_id").alias("node"), "n_shingles")
        components = connected_components(
            nodes, _find_similarity_edges(distinct_docs, settings, workspace)
        ).drop("component_size")
        component_id = when(col("n_shingles") > 0, col("component")).otherwise(
            col("doc_id")
        )
        members = look_up(
            duplicate_index,
            workspace.store(components.withColumnRenamed("node", "first_copy")),
            ["first_copy"],
        )
        return workspace.result(
            members.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), "digest"
            )
        )


def jaccard_link_counts(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Count the other documents similar to each ``doc_id``, including exact duplicates, as ``n_links``.

    Documents and similarity are defined as in ``jaccard_components``. Tasks return counts rather than pairs, but every
    similar pair of distinct texts must be verified, so the cost is quadratic in the size of a near-duplicate cluster.
    """
    with Workspace(docs.sparkSession, "jaccard-links") as workspace:
        duplicate_index = build_duplicate_index(docs, workspace)
        distinct_docs = _store_distinct_texts(
            docs, duplicate_index, settings, workspace
        )
        copy_counts = duplicate_index.groupBy(col("first_copy").alias("doc_id")).agg(
            F.count("*").alias("copies")
        )
        pool_members = workspace.store(
            _build_candidate_pools(distinct_docs, settings, workspace)
        )
        pools_by_doc = pool_members.groupBy("doc_id").agg(
            collect_list(array("pool", "reach")).alias("pools")
        )
        shingle_sets = (
            _store_pool_shingle_sets(distinct_docs, pool_members, settings, workspace)
            .join(pools_by_doc, "doc_id")
            .join(copy_counts, "doc_id")
        )
        tiles = _tiles_across_blocks(
            pool_members.withColumn("component", col("doc_id")), workspace
        )
        match_counts = _map_tiles(
            tiles,
            shingle_sets,
            partial(_count_tile_matches, settings=settings),
            "doc_id",
            "n_links",
        )

        exact_match_count = (
            when(col("n_shingles") > 0, col("copies") - 1).otherwise(0).alias("n_links")
        )
        totals = (
            copy_counts.join(distinct_docs.drop("text"), "doc_id")
            .select("doc_id", exact_match_count)
            .union(match_counts)
        )
        totals = workspace.store(
            totals.groupBy(col("doc_id").alias("first_copy")).agg(
                F.sum("n_links").alias("n_links")
            )
        )
        return workspace.result(
            look_up(duplicate_index, totals, ["first_copy"]).select("doc_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row of ``docs`` for the smallest id in each ``jaccard_components`` cluster, preserving all columns."""
    return select_documents(
        docs, jaccard_components(docs, settings).filter("doc_id = component_id")
    )


def _store_distinct_texts(
    docs: DataFrame,
    duplicate_index: DataFrame,
    settings: JoinSettings,
    workspace: Workspace,
) -> DataFrame:
    distinct_docs = select_documents(
        select_texts(docs), duplicate_index.filter("doc_id = first_copy")
    )
    add_shingle_counts = partial(_with_shingle_counts, width=settings.width)
    return workspace.store(
        map_texts(
            distinct_docs,
            add_shingle_counts,
            "doc_id long, text string, n_shingles long",
        )
    )


def _store_pool_shingle_sets(
    docs: DataFrame,
    pool_members: DataFrame,
    settings: JoinSettings,
    workspace: Workspace,
) -> DataFrame:
    candidate_docs = docs.join(
        broadcast_if_small(pool_members.select("doc_id")), "doc_id", "semi"
    )
    return workspace.store(
        map_texts(
            candidate_docs,
            partial(_to_shingle_set_batch, width=settings.width),
            "doc_id long, shingles binary",
        )
    )


def _map_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, solver: _TileSolver, *output_columns: str
) -> DataFrame:
    """Co-locate each tile's shingle sets, apply ``solver`` and return its integer pairs as ``output_columns``."""

    def to_record_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(pairs, np.int64).reshape(-1, 2).T), output_columns
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[int, int]] = []
        for _, members in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("tile")
        ):
            pairs.extend(solver(list(members)))
            if len(pairs) >= _PAIRS_PER_BATCH:
                yield to_record_batch(pairs)
                pairs = []
        yield to_record_batch(pairs)

    members = tiles.select("tile", "pool", "doc_id", "component", "side", "reach").join(
        shingle_sets, "doc_id"
    )
    members = spread_by(members, "tile").sortWithinPartitions("tile", desc("reach"))
    return map_batches(
        members, process_partition, ", ".join(f"{name} long" for name in output_columns)
    )


def _find_similarity_edges(
    docs: DataFrame, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    """Return enough edges to connect every similar pair, directly or transitively.

    A large pool is first joined block by block, with its most representative member replicated to every block. This
    connects a near-duplicate cluster in linear time. Only members still disconnected are then compared across blocks.
    """
    pool_members = workspace.store(_build_candidate_pools(docs, settings, workspace))
    shingle_sets = _store_pool_shingle_sets(docs, pool_members, settings, workspace)

    def compute_edges(tiles: DataFrame) -> DataFrame:
        return workspace.store(
            _map_tiles(
                tiles,
                shingle_sets,
                partial(_connect_tile, settings=settings),
                "node",
                "other",
            )
        )

    edges = compute_edges(_tiles_within_blocks(pool_members))
    multi_block_pools = pool_members.filter("blocks > 1")
    if multi_block_pools.isEmpty():
        return edges
    multi_block_pools = workspace.store(
        connected_components(
            multi_block_pools.withColumn("node", col("doc_id")), edges
        ).drop("component_size")
    )
    return edges.union(
        compute_edges(_tiles_across_blocks(multi_block_pools, workspace))
    )


def _build_candidate_pools(
    docs: DataFrame, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    """Return the members of each ``pool``. ``reach`` is a member's suffix length, from its first shingle in the pool.

    Shingles are ordered by frequency, then by the first document containing them. ``reach`` is an upper bound on any
    overlap that starts in the pool, so members that cannot match even the pool's smallest set are pruned.
    """

    def extract_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = _shingle_sets(batch, settings.width)
        return shingles, offsets_to_row_indices(offsets)

    n_shards = estimate_shard_count(docs, docs.agg(F.sum("n_shingles")).first()[0] or 0)
    shared_counts = (
        find_shared_features(docs, extract_features, n_shards, workspace)
        .groupBy("doc_id", "holders", "first_holder")
        .count()
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("first_holder")
    )
    size = col("n_shingles")
    suffix_length = col("reach")
    members = workspace.store(
        shared_counts.withColumn("reach", F.sum("count").over(suffix_window))
        .join(docs.select("doc_id", "n_shingles"), "doc_id")
        .filter(100 * suffix_length >= settings.percent * size)
        .groupBy("doc_id", "n_shingles", col("first_holder").alias("pool"))
        .agg(F.max("reach").alias("reach"))
        .withColumn(
            "load",
            greatest(size / settings.block_shingles, lit(1 / settings.block_documents)),
        )
        .withColumn("load", col("load").cast("decimal(18, 8)"))
    )
    pool_members = with_group_totals(
        members,
        ["pool"],
        members=(F.sum, lit(1)),
        pool_load=(F.sum, "load"),
        smallest=(F.min, size),
        typical=(F.min, struct((size - suffix_length).alias("unusual"), "doc_id")),
    )
    return pool_members.filter(
        (col("members") > 1) & settings.suffices(suffix_length, size + col("smallest"))
    ).select(
        "pool",
        "doc_id",
        "reach",
        "load",
        ceil("pool_load").cast("long").alias("blocks"),
        (col("doc_id") == col("typical.doc_id")).alias("is_typical"),
    )


def _hash_block_id() -> Column:
    return pmod(xxhash64("doc_id"), "blocks")


def _tiles_within_blocks(pool_members: DataFrame) -> DataFrame:
    all_blocks = sequence(lit(0).cast("long"), col("blocks") - 1)
    block = explode(
        when(col("is_typical"), all_blocks).otherwise(array(_hash_block_id()))
    )
    tile_columns = {
        "tile": xxhash64("pool", "block"),
        "component": col("doc_id"),
        "side": lit(0),
    }
    return pool_members.withColumn("block", block).withColumns(tile_columns)


def _tiles_across_blocks(pool_members: DataFrame, workspace: Workspace) -> DataFrame:
    """Split each pool into new blocks and build one tile per block pair, skipping pairs within a single component.

    A component that fills at least half a block gets its own ``part``. Smaller components share the null ``part``.
    """
    with_load = with_group_totals(
        pool_members, ["pool", "component"], component_load=(F.sum, "load")
    )
    part = when(col("component_load") >= 0.5, col("component")).alias("part")
    members = workspace.store(
        with_load.select("pool", part, "doc_id", "component", "reach", "load")
    )
    parts = members.groupBy("pool", "part").agg(
        ceil(F.sum("load")).cast("long").alias("blocks")
    )
    part_pairs = parts.join(parts.toDF("pool", "other_part", "other_blocks"), "pool")
    part_pairs = part_pairs.filter(
        coalesce(col("part") != col("other_part"), lit(True))
    )
    part_pairs = part_pairs.withColumnsRenamed({"pool": "own_pool", "part": "own_part"})

    replicated = members.join(
        part_pairs,
        (col("pool") == col("own_pool")) & col("part").eqNullSafe(col("own_part")),
    )
    replicated = replicated.withColumn(
        "other_block", explode(sequence(lit(0).cast("long"), col("other_blocks") - 1))
    )
    block_key = struct("part", _hash_block_id().alias("block"))
    other_key = struct(
        col("other_part").alias("part"), col("other_block").alias("block")
    )
    side = when(block_key < other_key, -1).when(block_key > other_key, 1).otherwise(0)
    return replicated.withColumns(
        {
            "tile": xxhash64(
                "pool", least(block_key, other_key), greatest(block_key, other_key)
            ),
            "side": side,
        }
    )


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_byte_buffers(pc.ascii_lower(batch["text"]))
    words = find_marked_spans(~is_space(data), offsets)
    shingles, offsets = shingle_hashes(
        span_hashes(data, words.starts, words.lengths), words.offsets, width
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return shingles[is_first_occurrence[:-1]], lengths_to_offsets(
        row_sums(is_first_occurrence[:-1], offsets)
    )


def _with_shingle_counts(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    return batch.append_column(
        "n_shingles", pa.array(np.diff(_shingle_sets(batch, width)[1]))
    )


def _to_shingle_set_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "shingles": to_binary_column(*_shingle_sets(batch, width)),
        }
    )


def _connect_tile(tile: _Tile, settings: JoinSettings) -> set[tuple[int, int]]:
    """Merge the tile's components through similar pairs and return an edge from each to the smallest connected one."""
    components = np.array([row["component"] for row in tile])
    for member, candidates, is_similar in _iter_filtered_candidates(tile, settings):
        for candidate in candidates[
            components[candidates] != components[member]
        ].tolist():
            pair = components[member], components[candidate]
            if pair[0] != pair[1] and is_similar(candidate):
                components[components == max(pair)] = min(pair)
    return {
        (row["component"], merged)
        for row, merged in zip(tile, components.tolist())
        if row["component"] != merged
    }


def _count_tile_matches(tile: _Tile, settings: JoinSettings) -> list[tuple[int, int]]:
    """Count the documents similar to each member. A pair that qualifies in several pools counts only in the first."""
    earlier_pools = [
        {
            pool: suffix_length
            for pool, suffix_length in row["pools"]
            if pool < row["pool"]
        }
        for row in tile
    ]
    sizes = [len(row["shingles"]) // 8 for row in tile]
    counts = [0] * len(tile)

    def is_covered_by_earlier_pool(a: int, b: int) -> bool:
        overlap_bounds = (
            min(earlier_pools[a][pool], earlier_pools[b][pool])
            for pool in earlier_pools[a].keys() & earlier_pools[b].keys()
        )
        return settings.suffices(max(overlap_bounds, default=0), sizes[a] + sizes[b])

    for member, candidates, is_similar in _iter_filtered_candidates(tile, settings):
        for candidate in candidates.tolist():
            if not is_covered_by_earlier_pool(member, candidate) and is_similar(
                candidate
            ):
                counts[member] += tile[candidate]["copies"]
                counts[candidate] += tile[member]["copies"]
    return [(row["doc_id"], count) for row, count in zip(tile, counts) if count]


def _iter_filtered_candidates(
    tile: _Tile, settings: JoinSettings
) -> Iterator[tuple[int, np.ndarray, Callable[[int], bool]]]:
    """Yield each member's index, the earlier members that pass all filters, and an exact similarity predicate.

    Two members are compared only if their ``side`` values sum to zero.
    """
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sides, suffix_lengths = (
        np.array([row[name] for row in tile]) for name in ("side", "reach")
    )
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_ids, in_current_set = np.split(
        shingle_ids, np.cumsum(sizes[:-1])
    ), np.zeros(len(vocabulary), bool)

    def is_similar(member: int, candidate: int) -> bool:
        return settings.suffices(
            np.count_nonzero(in_current_set[shingle_ids[candidate]]),
            len(shingle_sets[member]) + len(shingle_sets[candidate]),
        )

    for member, candidates in enumerate(
        _iter_prefix_candidates(shingle_sets, settings)
    ):
        can_meet_threshold = settings.suffices(
            np.minimum(suffix_lengths[candidates], suffix_lengths[member]),
            sizes[candidates] + sizes[member],
        )
        in_current_set[shingle_ids[member]] = True
        yield member, candidates[
            can_meet_threshold & (sides[candidates] == -sides[member])
        ], partial(is_similar, member)
        in_current_set[shingle_ids[member]] = False


def _iter_prefix_candidates(
    shingle_sets: Sequence[np.ndarray], settings: JoinSettings
) -> Iterator[np.ndarray]:
    """For each set, yield the indices of earlier sets sharing a prefix shingle under every pseudorandom ordering."""
    seeds = mix64(np.arange(1, settings.orders, dtype=np.uint64))
    inverted_indexes: list[dict[int, int]] = [{} for _ in seeds]
    for member, shingles in enumerate(shingle_sets):
        prefix_length = len(shingles) * (100 - settings.percent) // 100 + 1
        member_bit = 1 << member
        candidate_mask = member_bit - 1
        for seed, inverted_index in zip(seeds, inverted_indexes):
            match_mask = 0
            for shingle in np.sort(mix64(shingles ^ seed))[:prefix_length].tolist():
                postings = inverted_index.get(shingle, 0)
                match_mask |= postings
                inverted_index[shingle] = postings | member_bit
            candidate_mask &= match_mask
        bitmap = np.frombuffer(
            candidate_mask.to_bytes(member // 8 + 1, "little"), np.uint8
        )
        yield np.flatnonzero(np.unpackbits(bitmap, bitorder="little"))
