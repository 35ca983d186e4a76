"""Pack documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The algorithm computes how many
sequences use each pattern of lengths, so its cost depends on the sequence length rather than the corpus size.
"""

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from platterwatch.llm.arrays import to_list_column, lengths_to_offsets, expand_ranges
from platterwatch.llm.batches import map_texts
from platterwatch.llm.corpus import select_utf8_texts
from platterwatch.llm.groups import with_group_rank
from platterwatch.llm.tokens import ENCODE_BYTES, SharedTokenizer
from platterwatch.sources.scratch import materialize

_PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = 1024,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split, into full sequences plus a remainder. Returns one row per piece
    with ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, the ``ids_crc32``
    checksum, its assigned ``sequence_id`` and ``offset``, and the token ``ids`` if ``with_ids`` is set. Sequences are
    numbered consecutively from 0 and filled contiguously from offset 0.

    A null or empty text produces only the end-of-text token. Duplicate rows are packed separately. Rows with a null id
    are skipped, and an empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    schema = ", ".join(
        [f"{name} long" for name in _PIECE_COLUMNS] + ["ids array<int>"] * with_ids
    )
    split_batch = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, with_ids=with_ids
    )
    pieces = materialize(
        map_texts(select_utf8_texts(docs), split_batch, schema, ENCODE_BYTES), "pieces"
    )

    # Safe to collect and broadcast: the histogram has at most one row per length, and capacity also bounds the slots.
    patterns = shortest_pack_first(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    slots = np.array(list(_assign_slots(patterns)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = broadcast(
        docs.sparkSession.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))
    )

    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < stop_rank"
    )
    assigned_pieces = with_group_rank(
        pieces, "length", ["doc_id", "start", "ids_crc32"]
    ).join(slots, join_condition)
    return assigned_pieces.select(
        *_PIECE_COLUMNS,
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
        *["ids"] * with_ids,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces with token ids into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[tuple[int, ...], int]:
    """Return the number of sequences for each pattern of lengths, given a histogram of piece lengths.

    Lengths are assigned in descending order to the sequences with the most free space. If a length fits in none of
    them, the minimum number of new sequences is opened for the remaining pieces of that length.
    """
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                pack_length, pattern, count = heapq.heappop(packs)
            else:
                pack_length = 0
                pattern = ()
                count = -(-remaining // (capacity // length))
            num_assigned = min(count, remaining)
            heapq.heappush(
                packs, (pack_length + length, (*pattern, length), num_assigned)
            )
            if num_assigned < count:
                heapq.heappush(packs, (pack_length, pattern, count - num_assigned))
            remaining -= num_assigned
    patterns: Counter[tuple[int, ...]] = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return patterns


def _assign_slots(patterns: Mapping[tuple[int, ...], int]) -> Iterator[tuple[int, ...]]:
    """Assign each length in each pattern a range of ranks among the pieces of that length."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, count in patterns.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * per_sequence, per_sequence, sequence_id, offset
            next_rank[length] += count * per_sequence
            offset += length * per_sequence
        sequence_id += count


def _tokenize_and_split(
    batch: pa.RecordBatch, tokenizer: SharedTokenizer, capacity: int, with_ids: bool
) -> pa.RecordBatch:
    ids, offsets = tokenizer.encode(batch["text"])
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_lengths = np.repeat(np.diff(offsets), piece_counts)
    starts = capacity * expand_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths - starts, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    checksums = np.array(
        [zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])], np.int64
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), piece_counts)
    pieces = pa.record_batch(
        [doc_ids, starts, lengths, checksums, doc_lengths], _PIECE_COLUMNS
    )
    return (
        pieces.append_column("ids", to_list_column(ids.view("<i4"), piece_offsets))
        if with_ids
        else pieces
    )
