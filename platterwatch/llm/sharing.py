"""Find the hashed features that occur in more than one document of a corpus.

Most features occur once, and one row per feature would be many times the size of the corpus. Features are instead
packed into binary columns, one *shuffle block* per text slice and shard, and only shared features are expanded to rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from platterwatch.llm.arrays import (
    to_binary_column,
    get_byte_buffers,
    to_list_column,
    expand_ranges,
    run_offsets,
)
from platterwatch.llm.batches import map_batches, map_shards, map_texts, slice_batch
from platterwatch.llm.groups import get_shuffle_partitions
from platterwatch.llm.hashing import mix64
from platterwatch.llm.workspace import Workspace

# Returns a batch's feature hashes and the row index of each.
FeatureExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

FEATURES_PER_SHARD = 2**20

# A key with at least this many occurrences in one slice is hot: its home shard gets one pre-aggregated count.
CROWD = 8

# Maximum shuffle blocks per slice. Higher shard counts use multiple shuffle stages to avoid tiny blocks.
FAN_OUT = 4096

_SHUFFLE_BLOCK_BYTES = 2**22
_SHUFFLE_BLOCK_DTYPES = {
    "targets": np.int32,
    "homes": np.int32,
    "tails": np.uint32,
    "doc_ids": np.int64,
    "weights": np.int32,
}
_SHUFFLE_BLOCK_SCHEMA = "shard long, " + ", ".join(
    f"{name} binary" for name in _SHUFFLE_BLOCK_DTYPES
)

# Keys with more document ids than this are split across multiple rows.
_IDS_PER_ROW = 1024


def estimate_shard_count(df: DataFrame, features: int) -> int:
    """Return the number of shards needed for an estimated feature count."""
    return max(get_shuffle_partitions(df), features // FEATURES_PER_SHARD)


def feature_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Build keys from each hash's home shard and low 32 bits. About one key in 4,000 has a collision."""
    return ((hashes >> 32) * np.uint64(shards) >> 32 << 32 | hashes & 0xFFFFFFFF).view(
        np.int64
    )


def find_shared_features(
    docs: DataFrame, features: FeatureExtractor, shards: int, workspace: Workspace
) -> DataFrame:
    """Return one row per occurrence of each key that appears in at least two documents.

    The columns are ``doc_id``, ``key``, ``holders`` (the key's occurrence count) and ``first_holder`` (its minimum
    document id). A key that is very frequent in a single document may also be included.

    To limit skew, a key's home shard receives fewer than ``CROWD`` entries for it per text slice. Occurrences of a hot
    key go to a shard salted by their minimum document id, and are joined to the totals on key and salted shard.
    Document ids are exploded only after that join, so it processes one row per array rather than per occurrence.
    """
    spans = [1]
    while spans[-1] * FAN_OUT < shards:
        spans.append(spans[-1] * FAN_OUT)
    pack_fn = partial(
        _pack_features, features=features, shards=shards, span=spans.pop()
    )
    blocks = map_texts(docs, pack_fn, _SHUFFLE_BLOCK_SCHEMA, _SHUFFLE_BLOCK_BYTES)
    for span in reversed(spans):
        rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
        blocks = map_batches(
            rebalanced,
            partial(_reroute_shuffle_blocks, span=span),
            _SHUFFLE_BLOCK_SCHEMA,
        )
    schema = "doc_ids array<long>, key long, holders long, first_holder long, waiting_in long"
    counts = workspace.store(
        map_shards(blocks, shards, partial(_count_features, shards=shards), schema)
    )
    is_hot = col("waiting_in").isNotNull()
    has_totals = col("holders").isNotNull()
    hot_totals = counts.filter(is_hot & has_totals).drop("doc_ids").distinct()
    hot_features = (
        counts.filter(~has_totals)
        .select("doc_ids", "key", "waiting_in")
        .join(hot_totals, ["key", "waiting_in"])
    )
    shared_features = counts.filter(~is_hot).unionByName(hot_features)
    return shared_features.select(
        explode("doc_ids").alias("doc_id"), "key", "holders", "first_holder"
    )


def _salted_shard(keys: np.ndarray, min_doc_ids: np.ndarray, shards: int) -> np.ndarray:
    return (
        feature_keys(
            mix64(mix64(keys.view(np.uint64)) + min_doc_ids.view(np.uint64)), shards
        )
        >> 32
    )


def _pack_features(
    batch: pa.RecordBatch, features: FeatureExtractor, shards: int, span: int
) -> pa.RecordBatch:
    extracted = [
        (chunk["doc_id"].to_numpy(), *features(chunk)) for chunk in slice_batch(batch)
    ]
    doc_ids = np.concatenate([ids[rows] for ids, _, rows in extracted])
    keys = feature_keys(np.concatenate([hashes for _, hashes, _ in extracted]), shards)

    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    hot_runs = np.flatnonzero(np.diff(runs) >= CROWD)
    sizes = runs[hot_runs + 1] - runs[hot_runs]
    hot_indices = order[expand_ranges(runs[hot_runs], sizes)]
    hot_keys = keys[order[runs[hot_runs]]]
    min_doc_ids = np.minimum.reduceat(doc_ids[hot_indices], np.cumsum(sizes) - sizes)

    keys = np.append(keys, hot_keys)
    doc_ids = np.append(doc_ids, min_doc_ids)
    weights = np.append(np.ones(len(order), np.int32), sizes)
    targets = keys >> 32
    weights[hot_indices], targets[hot_indices] = 0, np.repeat(
        _salted_shard(hot_keys, min_doc_ids, shards), sizes
    )
    return _build_shuffle_blocks(span, targets, keys >> 32, keys, doc_ids, weights)


def _build_shuffle_blocks(
    span: int, targets: np.ndarray, *payloads: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket of ``span`` consecutive target shards."""
    buckets = targets.astype(np.int64) // span
    # A stable sort keeps each document's entries contiguous, so their ids compress well in the shuffle.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    columns = {
        name: to_binary_column(values.astype(dtype)[order], offsets)
        for (name, dtype), values in zip(
            _SHUFFLE_BLOCK_DTYPES.items(), (targets, *payloads)
        )
    }
    return pa.record_batch({"shard": buckets[order[offsets[:-1]]], **columns})


def _unpack_shuffle_blocks(parcels: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        get_byte_buffers(parcels[name])[0].view(dtype)
        for name, dtype in _SHUFFLE_BLOCK_DTYPES.items()
    ]


def _reroute_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    return (
        _build_shuffle_blocks(span, *_unpack_shuffle_blocks(batch)) for batch in batches
    )


def _count_features(parcels: pa.Table, shards: int) -> pa.Table:
    _, home_shards, low_bits, doc_ids, weights = _unpack_shuffle_blocks(parcels)
    keys = home_shards.astype(np.int64) << 32 | low_bits
    salted_indices = np.flatnonzero(weights == 0)
    home_indices = np.flatnonzero(weights)
    home_indices = home_indices[np.argsort(keys[home_indices])]
    runs = run_offsets(keys[home_indices])
    repeated_runs = np.flatnonzero(
        (np.diff(runs) > 1) | (weights[home_indices[runs[:-1]]] > 1)
    )
    sizes = runs[repeated_runs + 1] - runs[repeated_runs]
    home_indices = home_indices[expand_ranges(runs[repeated_runs], sizes)]
    starts = np.cumsum(sizes) - sizes

    counts = np.add.reduceat(weights[home_indices], starts, dtype=np.int64)
    min_doc_ids = np.minimum.reduceat(doc_ids[home_indices], starts)
    is_shared = (min_doc_ids < np.maximum.reduceat(doc_ids[home_indices], starts)) | (
        counts > sizes
    )
    shared_indices = home_indices[np.repeat(is_shared, sizes)]
    shared_features = pa.table(
        {
            "doc_id": doc_ids[shared_indices],
            "key": keys[shared_indices],
            "holders": np.repeat(counts[is_shared], sizes[is_shared]),
            "first_holder": np.repeat(min_doc_ids[is_shared], sizes[is_shared]),
        }
    )
    is_hot = weights[shared_indices] > 1
    salted_shards = _salted_shard(
        keys[shared_indices[is_hot]], doc_ids[shared_indices[is_hot]], shards
    )
    hot_totals = (
        shared_features.filter(is_hot)
        .drop_columns("doc_id")
        .append_column("waiting_in", pa.array(salted_shards))
    )
    salted_indices = salted_indices[np.argsort(keys[salted_indices])]
    salted_entries = {
        "doc_id": doc_ids[salted_indices],
        "key": keys[salted_indices],
        "waiting_in": np.full(len(salted_indices), parcels["shard"][0].as_py()),
    }
    tables = [
        _collect_doc_ids(shared_features.filter(~is_hot)),
        hot_totals,
        _collect_doc_ids(pa.table(salted_entries)),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _collect_doc_ids(table: pa.Table) -> pa.Table:
    """Collect consecutive rows with the same ``key`` into ``doc_ids`` arrays. They must differ only in ``doc_id``."""
    offsets = np.union1d(
        run_offsets(table["key"].to_numpy()), np.arange(0, len(table), _IDS_PER_ROW)
    )
    doc_ids = to_list_column(table["doc_id"].to_numpy(), offsets)
    return (
        table.drop_columns("doc_id")
        .take(offsets[:-1])
        .add_column(0, "doc_ids", doc_ids)
    )
