"""Cross-document substring deduplication using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are sharded by content. Every window of
``span`` bytes has an *anchor* (minimizer): its fixed-length substring with the smallest hash. Identical windows have
the same anchor and land in the same shard, and windows whose anchor is unique to one document can be skipped.
Consecutive windows with the same anchor are shuffled together as a *segment*. A segment that repeats within a document
is shuffled once, with the relative offsets of its other occurrences in the ``again`` column.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from platterwatch.llm.arrays import (
    to_binary_column,
    get_byte_buffers,
    to_list_column,
    find_marked_spans,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from platterwatch.llm.batches import map_shards, map_texts, slice_batch
from platterwatch.llm.corpus import (
    select_documents,
    build_duplicate_index,
    select_texts,
)
from platterwatch.llm.groups import get_shuffle_partitions
from platterwatch.llm.hashing import GOLDEN_RATIO_64, mix64, sliding_uint64, span_hashes
from platterwatch.llm.sharing import (
    feature_keys,
    estimate_shard_count,
    find_shared_features,
)
from platterwatch.llm.suffix_array import build_suffix_array
from platterwatch.llm.workspace import Workspace

SEGMENTS_PER_SHARD = 2**16

_SEGMENT_SCHEMA = "shard long, key long, doc_id long, start long, stop long, content binary, again array<long>"
_SEGMENT_SLICE_BYTES = 2**23


def remove_repeats(
    docs: DataFrame, span: int = 50, hot_anchor: int = 10_000
) -> DataFrame:
    """Remove every substring of ``span`` bytes that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as ``start`` and ``stop``
    UTF-8 byte offsets, and the ``kept`` bytes, which may be cut mid-character. Matches are computed on the original
    input and never cross document boundaries. Hashes are only used for partitioning; windows are compared bytewise.

    Duplicate texts and segments are merged before sorting. To limit skew, windows whose anchor has more than
    ``hot_anchor`` occurrences are sharded by their full content. Neither optimization changes the result.

    Null texts, empty texts, texts shorter than ``span`` and repeats within a document are left unchanged. Rows with a
    null id are dropped. If several rows share an id, the text with the greatest SHA-256 is used.
    """
    if span < 8:
        raise ValueError("span must be at least 8 bytes")
    with Workspace(docs.sparkSession, "repeats") as workspace:
        duplicate_index = build_duplicate_index(docs, workspace)
        is_duplicate = (col("first_copy") < col("doc_id")) & (col("n_bytes") >= span)
        total_bytes = (
            duplicate_index.filter(~is_duplicate).agg(F.sum("n_bytes")).first()[0] or 0
        )
        key_shards = estimate_shard_count(
            docs, 2 * total_bytes // (span - _anchor_bytes(span) + 2)
        )
        anchored = _store_anchored_texts(
            select_documents(select_texts(docs), duplicate_index.filter(~is_duplicate)),
            span,
            hot_anchor,
            key_shards,
            workspace,
        )
        repeated_ranges = workspace.store(
            _find_repeated_ranges(anchored.filter("segments > 0"), span, key_shards)
        )
        trimmed = map_texts(
            anchored.select("doc_id", "text").join(repeated_ranges, "doc_id", "left"),
            _remove_ranges,
            "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary",
        )
        full_range = array(struct(lit(0).alias("start"), col("n_bytes").alias("stop")))
        return workspace.result(
            trimmed.union(
                duplicate_index.filter(is_duplicate).select(
                    "doc_id", "n_bytes", full_range, lit(b"")
                )
            )
        )


def _store_anchored_texts(
    docs: DataFrame, span: int, hot_anchor: int, key_shards: int, workspace: Workspace
) -> DataFrame:
    """Materialize each text with its count of shared-anchor ``segments`` and their ``keys`` and ``hot_keys``."""
    with Workspace(docs.sparkSession, "anchors") as anchor_workspace:
        docs = anchor_workspace.store(docs)
        with Workspace(docs.sparkSession, "anchor-counts") as count_workspace:
            shared = find_shared_features(
                docs,
                lambda batch: _find_segments(batch, span)[:2],
                key_shards,
                count_workspace,
            )
            anchors = anchor_workspace.store(
                shared.groupBy("doc_id").agg(
                    count("*").alias("segments"),
                    collect_set("key").alias("keys"),
                    collect_set(when(col("holders") > hot_anchor, col("key"))).alias(
                        "hot_keys"
                    ),
                )
            )
        return workspace.store(docs.join(anchors, "doc_id", "left"))


def _find_repeated_ranges(docs: DataFrame, span: int, key_shards: int) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the ranges to remove per affected document. Ranges may overlap."""
    shards = max(
        get_shuffle_partitions(docs),
        (docs.agg(F.sum("segments")).first()[0] or 0) // SEGMENTS_PER_SHARD,
    )
    partition_fn = partial(
        _partition_segments, span=span, key_shards=key_shards, shards=shards
    )
    segments = map_texts(docs, partition_fn, _SEGMENT_SCHEMA, _SEGMENT_SLICE_BYTES)
    ranges = map_shards(
        segments,
        shards,
        partial(_search_shard, span=span),
        "doc_id long, start long, stop long",
    )
    return ranges.groupBy("doc_id").agg(
        collect_list("start").alias("starts"), collect_list("stop").alias("stops")
    )


def _anchor_bytes(span: int) -> int:
    """Return the anchor length, about two thirds of a window.

    Longer anchors match by chance less often, but change more often between windows.
    """
    return max(1, span // 12) * 8


def _find_segments(batch: pa.RecordBatch, span: int) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor hash, row index, start offset within its text and window count."""
    data, offsets = get_byte_buffers(batch["text"])
    anchor_length = _anchor_bytes(span)
    n_candidates = span - anchor_length + 1
    chunk_hashes = (
        sliding_uint64(np.append(data, np.zeros(span, np.uint8))) * GOLDEN_RATIO_64
    )
    chunk_hashes ^= chunk_hashes >> 32
    min_hashes = np.zeros(len(data) + n_candidates, np.uint64)
    for chunk_offset in range(0, anchor_length, 8):
        min_hashes += chunk_hashes[chunk_offset : chunk_offset + len(min_hashes)]
        min_hashes *= GOLDEN_RATIO_64
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_stops = np.maximum(offsets[1:] - span + 1, offsets[:-1])
    boundaries = np.append(True, min_hashes[1:] != min_hashes[:-1])
    boundaries[offsets] = boundaries[window_stops] = True
    boundaries = np.flatnonzero(boundaries)
    rows = np.repeat(
        np.arange(batch.num_rows), np.diff(np.searchsorted(boundaries, offsets))
    )
    # Periodic text keeps the same anchor indefinitely, so split long runs at the normal maximum segment size.
    segments_per_run = np.where(
        boundaries[:-1] < window_stops[rows], -(-np.diff(boundaries) // n_candidates), 0
    )
    runs = np.repeat(np.arange(len(rows)), segments_per_run)
    starts = boundaries[runs] + n_candidates * expand_ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    return (
        mix64(min_hashes[starts]),
        rows[runs],
        starts - offsets[rows[runs]],
        np.minimum(boundaries[runs + 1] - starts, n_candidates),
    )


def _find_shared_segments(
    batch: pa.RecordBatch, span: int, key_shards: int
) -> pa.Table:
    data, offsets = get_byte_buffers(batch["text"])
    hashes, rows, starts, window_counts = _find_segments(batch, span)
    keys = feature_keys(hashes, key_shards)
    is_shared = pc.is_in(keys, batch["keys"].flatten()).to_numpy(zero_copy_only=False)
    rows = rows[is_shared]
    starts = starts[is_shared]
    lengths = window_counts[is_shared] + span - 1
    return _build_segment_table(
        keys[is_shared],
        batch["doc_id"].to_numpy()[rows],
        starts,
        lengths,
        data,
        offsets[rows] + starts,
    )


def _split_into_windows(segments: pa.Table, span: int) -> pa.Table:
    """Explode segments into one row per window, keyed by a hash of the full window."""
    data, offsets = get_byte_buffers(segments["content"])
    counts = np.diff(offsets) - span + 1
    positions = expand_ranges(offsets[:-1], counts)
    lengths = np.full(len(positions), span)
    keys = span_hashes(data, positions, lengths).view(np.int64)
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), counts)
    windows = _build_segment_table(
        keys,
        doc_ids,
        expand_ranges(segments["start"].to_numpy(), counts),
        lengths,
        data,
        positions,
    )
    return windows.append_column(
        "again",
        segments["again"].take(offsets_to_row_indices(lengths_to_offsets(counts))),
    )


def _build_segment_table(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    data: np.ndarray,
    places: np.ndarray,
) -> pa.Table:
    content = to_binary_column(
        data[expand_ranges(places, lengths)], lengths_to_offsets(lengths)
    )
    return pa.table(
        {
            "key": keys,
            "doc_id": doc_ids,
            "start": starts,
            "stop": starts + lengths,
            "content": content,
        }
    )


def _partition_segments(
    batch: pa.RecordBatch, span: int, key_shards: int, shards: int
) -> pa.RecordBatch:
    """Assign shared-anchor segments to shards. Duplicates within the batch are emitted with null content."""
    segments = pa.concat_tables(
        _find_shared_segments(chunk, span, key_shards) for chunk in slice_batch(batch)
    )
    segments, duplicate_ranges = _deduplicate_segments(
        segments.append_column("again", pa.nulls(len(segments), pa.list_(pa.int64())))
    )
    is_hot = pc.is_in(segments["key"], batch["hot_keys"].flatten())
    # Deduplicate again per window: segments that differ only at one end still share their other windows.
    hot_tables = _deduplicate_segments(
        _split_into_windows(segments.filter(is_hot), span)
    )
    combined = pa.concat_tables(
        [segments.filter(pc.invert(is_hot)), duplicate_ranges, *hot_tables],
        promote_options="default",
    )
    shard = (
        feature_keys(mix64(combined["key"].to_numpy().view(np.uint64)), shards) >> 32
    )
    return pa.record_batch(
        {
            "shard": shard,
            **{name: combined[name].combine_chunks() for name in combined.column_names},
        }
    )


def _expand_occurrences(segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of every segment occurrence, sorted by document and start."""
    repeat_offsets = segments["again"].combine_chunks()
    rows = np.append(
        np.arange(len(segments)), pc.list_parent_indices(repeat_offsets).to_numpy()
    )
    starts = segments["start"].to_numpy()[rows]
    starts[len(segments) :] += repeat_offsets.flatten().to_numpy()
    order = np.lexsort([starts, segments["doc_id"].to_numpy()[rows]])
    return rows[order], starts[order]


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate segments by content, keeping the one with the smallest document id.

    Returns the distinct segments and the duplicate ranges in other documents, the latter keyed by document id.
    """
    _, codes, min_doc_ids = _factorize_contents(segments)
    rows, starts = _expand_occurrences(segments)
    doc_ids = segments["doc_id"].to_numpy()[rows]
    stops = starts + pc.binary_length(segments["content"]).to_numpy()[rows]
    is_duplicate = doc_ids > min_doc_ids[codes[rows]]
    duplicate_ranges = _merged(
        doc_ids[is_duplicate], starts[is_duplicate], stops[is_duplicate]
    )

    originals = np.flatnonzero(~is_duplicate)
    originals = originals[np.argsort(codes[rows[originals]], kind="stable")]
    runs = run_offsets(codes[rows[originals]])
    first_indices = originals[runs[:-1]]
    repeat_counts = np.diff(runs) - 1
    distances = starts[
        originals[expand_ranges(runs[:-1] + 1, repeat_counts)]
    ] - np.repeat(starts[first_indices], repeat_counts)
    repeat_offsets = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(repeat_counts), pa.int32()),
        distances,
        mask=pa.array(repeat_counts == 0),
    )
    columns = {
        name: segments[name].take(rows[first_indices])
        for name in segments.column_names
        if name != "again"
    }
    columns |= {
        "start": starts[first_indices],
        "stop": stops[first_indices],
        "again": repeat_offsets,
    }
    return pa.table(columns), duplicate_ranges.append_column(
        "key", duplicate_ranges["doc_id"]
    )


def _factorize_contents(segments: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct contents, each segment's dictionary code, and the minimum document id per content."""
    encoded = segments["content"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, segments["doc_id"].to_numpy())
    return encoded.dictionary, codes, min_doc_ids


def _search_shard(shard: pa.Table, span: int) -> pa.Table:
    """Return the byte ranges of the shard's windows that also occur in a document with a smaller id."""
    segments = shard.filter(shard["content"].is_valid())
    contents, codes, min_doc_ids = _factorize_contents(segments)
    window_counts = pc.binary_length(contents).to_numpy() - span + 1
    window_min_doc_ids = np.repeat(min_doc_ids, window_counts)

    # If an anchor has only one distinct content, no other content shares its windows, so it can skip the suffix sort.
    keys = np.empty(len(contents), np.int64)
    keys[codes] = segments["key"].to_numpy()
    _, anchor_codes, anchor_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    shares_anchor = anchor_counts[anchor_codes] > 1
    needs_sort = np.repeat(shares_anchor, window_counts)
    window_min_doc_ids[needs_sort] = _min_doc_id_per_window(
        contents.filter(shares_anchor), window_min_doc_ids[needs_sort], span
    )

    rows, starts = _expand_occurrences(segments)
    counts = window_counts[codes[rows]]
    doc_ids = np.repeat(segments["doc_id"].to_numpy()[rows], counts)
    starts = expand_ranges(starts, counts)
    is_duplicate = (
        window_min_doc_ids[
            expand_ranges(lengths_to_offsets(window_counts)[codes[rows]], counts)
        ]
        < doc_ids
    )
    ranges = _merged(
        doc_ids[is_duplicate], starts[is_duplicate], starts[is_duplicate] + span
    )
    return pa.concat_tables(
        [ranges, shard.filter(shard["content"].is_null()).select(ranges.column_names)]
    )


def _min_doc_id_per_window(
    contents: pa.Array, holders: np.ndarray, span: int
) -> np.ndarray:
    """For each window of ``contents``, return the minimum document id among all identical windows.

    ``holders`` has one document id per window. Identical windows are adjacent in the suffix array after dropping
    the suffixes that do not start a full window.
    """
    if not len(holders):
        return holders
    data, offsets = get_byte_buffers(contents)
    window_index = np.full(len(data), -1, np.int32)
    window_index[expand_ranges(offsets[:-1], np.diff(offsets) - span + 1)] = np.arange(
        len(holders)
    )
    suffixes = build_suffix_array(data)
    suffixes = suffixes[window_index[suffixes] >= 0]
    runs = run_offsets(
        sliding_window_view(data, span)[suffixes].view(f"S{span}").ravel()
    )
    windows = window_index[suffixes]
    min_doc_ids = np.empty_like(holders)
    min_doc_ids[windows] = np.repeat(
        np.minimum.reduceat(holders[windows], runs[:-1]), np.diff(runs)
    )
    return min_doc_ids


def _merged(doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
    """Merge each range into the previous one if it starts inside it or at its end, in the same document."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (
        (doc_ids[1:] != doc_ids[:-1])
        | (starts[1:] < starts[:-1])
        | (starts[1:] > stops[:-1])
    )
    group_starts = np.flatnonzero(is_group_start)
    return pa.table(
        {
            "doc_id": doc_ids[group_starts],
            "start": starts[group_starts],
            "stop": np.maximum.reduceat(stops, group_starts),
        }
    )


def _remove_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = get_byte_buffers(batch["text"])
    base_offsets = offsets[pc.list_parent_indices(batch["starts"]).to_numpy()]
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, base_offsets + batch["starts"].flatten().to_numpy(), 1)
    np.add.at(coverage_deltas, base_offsets + batch["stops"].flatten().to_numpy(), -1)
    is_covered = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    runs = find_marked_spans(is_covered, offsets)
    starts = runs.starts - np.repeat(offsets[:-1], np.diff(runs.offsets))
    removed = pa.StructArray.from_arrays(
        [starts, starts + runs.lengths], ["start", "stop"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_column(removed, runs.offsets),
            "kept": to_binary_column(
                data[~is_covered],
                offsets - lengths_to_offsets(row_sums(runs.lengths, runs.offsets)),
            ),
        }
    )
