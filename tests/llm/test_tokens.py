"""Test tokenization, sequence packing, and round trips through compressed token files."""

import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platterwatch.llm import range_coder, tokens
from platterwatch.llm.packing import (
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from platterwatch.llm.queries import TOKENIZER_FILE
from platterwatch.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from platterwatch.llm.tokens import SharedTokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalise_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0   　",
    "  ",
    " ",
    "a",
    "é",
    "語",
    "7",
    "'s",
    "!",
    "<|endoftext|>",
    "\0",
]
DOCUMENT_ROWS = [
    *((n, generate_text(n, n * 7 % 90)) for n in range(120)),
    (5, "a second text"),
    *EDGE_CASE_DOCUMENTS,
]


def load_reference_tokenizer(filename: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def reference_token_ids(reader: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        [*encoded.ids, 0]
        for encoded in reader.encode_batch_fast(texts, add_special_tokens=False)
    ]


def fast_token_ids(tokenizer: SharedTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer(spark, TOKENIZER_FILE)


@pytest.fixture(scope="module")
def reader() -> Tokenizer:
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(reader) -> list[tuple[int, list[int]]]:
    doc_ids, texts = zip(*normalise_documents(DOCUMENT_ROWS))
    return list(zip(doc_ids, reference_token_ids(reader, list(texts))))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, reader, texts):
    assert fast_token_ids(tokenizer, texts) == reference_token_ids(reader, texts)


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, reader, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 700)
    for seed in (1, 2, 1, 3):
        assert fast_token_ids(
            tokenizer, [generate_text(seed, 600)]
        ) == reference_token_ids(reader, [generate_text(seed, 600)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    filename = "word_bpe_49k.json"
    texts = [generate_text(1, 50).upper(), "", "".join(EDGE_CASE_FRAGMENTS)]
    assert fast_token_ids(
        SharedTokenizer(spark, filename), texts
    ) == reference_token_ids(load_reference_tokenizer(filename), texts)


def test_lengths_are_assigned_to_shortest_pack_in_descending_order():
    assert shortest_pack_first({7: 1, 6: 2, 3: 3, 1: 1}, 10) == {
        (7, 3): 1,
        (6, 3, 1): 1,
        (6, 3): 1,
    }
    assert shortest_pack_first({3: 3 * 10**12}, 10) == {(3, 3, 3): 10**12}


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
def test_packing_patterns_preserve_histogram_and_respect_capacity(histogram):
    packed_counts = Counter()
    for pattern, count in shortest_pack_first(histogram, 32).items():
        assert 0 < sum(pattern) <= 32
        packed_counts.update(
            {
                length: occurrences * count
                for length, occurrences in Counter(pattern).items()
            }
        )
    assert packed_counts == histogram


def test_each_token_is_packed_once_into_contiguous_sequences(
    spark, tokenizer, expected_ids
):
    packed_df = pack_documents(
        make_documents_df(spark, DOCUMENT_ROWS), tokenizer, capacity=128
    )
    chunks = packed_df.collect()
    expected = [
        (
            doc_id,
            start,
            len(chunk_tokens),
            zlib.crc32(np.array(chunk_tokens, "<u4")),
            len(ids),
            chunk_tokens,
        )
        for doc_id, ids in expected_ids
        for start in range(0, len(ids), 128)
        for chunk_tokens in [ids[start : start + 128]]
    ]
    assert sorted((*chunk[:5], chunk.ids) for chunk in chunks) == sorted(expected)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 128, pad_id=-1).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        sequences[chunk.sequence_id].ids[chunk.offset : chunk.offset + chunk.length]
        == chunk.ids
        for chunk in chunks
    )
    assert all(
        len(row.ids) <= 128 and len(row.ids) - row.ids.count(-1) == row.n_tokens
        for row in sequences.values()
    )
    partial_chunks = [chunk for chunk in chunks if chunk.length < 128]
    assert sum(chunk.length for chunk in partial_chunks) > 0.93 * 128 * len(
        {chunk.sequence_id for chunk in partial_chunks}
    )


@pytest.mark.parametrize(
    ("blanks", "ids"), [(4, [0] * 4), (3, [0, 0, 0, 9, 9, 9, 9, 9])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, blanks, ids
):
    packed_df = pack_documents(
        make_documents_df(spark, [(n, None) for n in range(blanks)]),
        tokenizer,
        capacity=8,
    )
    assert [
        row.ids for row in assemble_sequences(packed_df, 8, pad_id=9).collect()
    ] == [ids]


@pytest.mark.parametrize("count", [0, 1, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 256, 65_537, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.6, vocabulary - 1, rng.integers(0, vocabulary, count)
    )
    assert range_coder.decode(range_coder.encode(ids)).tolist() == ids.tolist()


def test_each_context_order_compresses_patterns_lower_orders_miss():
    def bits_per_token(ids: list[int]) -> float:
        encoded = range_coder.encode(np.array(ids))
        assert range_coder.decode(encoded).tolist() == ids
        return 8 * len(encoded) / len(ids)

    rng = np.random.default_rng(0)
    de_bruijn_sequence = [
        id_
        for a in range(16)
        for id_ in (a, *itertools.chain(*((a, b) for b in range(a + 1, 16))))
    ]
    assert bits_per_token((rng.integers(0, 16, 50_000) * 3000).tolist()) < 4.6
    assert (
        bits_per_token(
            [
                id_
                for a in rng.integers(0, 4096, 200_000).tolist()
                for id_ in (a, a + 4096)
            ]
        )
        < 7.5
    )
    assert bits_per_token(de_bruijn_sequence * 199) < 1


def test_unpack_block_detects_corruption_and_truncation_at_any_byte():
    block = pack_block(np.array([3, 4]), np.array([5, 15]), np.arange(20))
    assert [part.tolist() for part in unpack_block(block)] == [
        [3, 4],
        [5, 15],
        list(range(20)),
    ]
    for offset in range(len(block)):
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(ValueError, match="damaged"):
                unpack_block(corrupted)


def test_token_files_contain_all_ids_in_document_order(
    spark, tokenizer, expected_ids, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_documents_df(spark, DOCUMENT_ROWS[::-1]),
        str(tmp_path / "ids"),
        tokenizer,
        block_tokens=1000,
    )
    rows = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start_offsets = itertools.accumulate(
        (len(ids) for _, ids in expected_ids), initial=0
    )
    assert list(map(tuple, rows)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, ids), start in zip(expected_ids, start_offsets)
    ]

    files = sorted((tmp_path / "ids").glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert [id_ for block in blocks for id_ in unpack_block(block)[2]] == [
        i for _, ids in expected_ids for i in ids
    ]


def test_empty_input_produces_no_chunks_or_blocks(spark, tokenizer, tmp_path):
    assert pack_documents(make_documents_df(spark, []), tokenizer).isEmpty()
    write_token_files(make_documents_df(spark, []), str(tmp_path / "ids"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()
