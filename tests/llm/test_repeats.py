"""Test suffix array construction and repeated passage removal against brute-force implementations."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm import repeats
from platterwatch.llm.repeats import remove_repeats
from platterwatch.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_text,
    normalise_documents,
    generate_text,
)


def assert_suffix_array_correct(data: bytes) -> None:
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def brute_force_remove_repeats(rows, span: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in sorted(set(normalise_documents(rows))):
        data = text.encode()
        windows, repeat_mask = [
            data[i : i + span] for i in range(len(data) - span + 1)
        ], bytearray(len(data))
        for start in (start for start, window in enumerate(windows) if window in seen):
            repeat_mask[start : start + span] = b"\1" * span
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", repeat_mask)],
                retained_bytes,
            )
        )
    return expected


def run_remove_repeats(spark, rows, **options) -> list[tuple]:
    return sorted(
        map(tuple, remove_repeats(make_documents_df(spark, rows), **options).collect())
    )


def test_suffix_array_handles_all_short_binary_strings():
    for length in range(11):
        for symbols in itertools.product(b"\x00\xff", repeat=length):
            assert_suffix_array_correct(bytes(symbols))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab c", min_size=1, max_size=6), st.integers(1, 120)),
        max_size=12,
    )
)
def test_suffix_array_handles_long_periodic_runs(runs):
    assert_suffix_array_correct(
        "".join(pattern * count for pattern, count in runs).encode()
    )


def test_suffix_array_handles_repeated_text():
    assert_suffix_array_correct(generate_text(1, 800).encode() * 2)


@pytest.mark.parametrize("hot_anchor", [3, 10_000])
def test_remove_repeats_matches_brute_force_regardless_of_sharding(spark, hot_anchor):
    passage = generate_text(1, 60)
    original = generate_text(2, 200)
    rows = [
        (n, f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 9)}")
        for n in range(40)
    ]
    rows += [(50 + n, mutate_text(original, n, n)) for n in range(6)] + [
        (60 + n, original) for n in range(3)
    ]
    rows += [
        (70, "ab" * 200),
        (71, "ba" * 30),
        (72, generate_text(3, 40) * 2),
        (73, "short"),
        (74, "short"),
        (75, "z" * 50),
    ]
    rows += [(76, LONG_TEXT[-80:]), *EDGE_CASE_DOCUMENTS]
    random.Random(0).shuffle(rows)
    assert run_remove_repeats(
        spark, rows, hot_anchor=hot_anchor
    ) == brute_force_remove_repeats(rows, 50)


@pytest.mark.parametrize("span", [8, 13])
def test_remove_repeats_matches_brute_force_with_anchor_collisions(spark, span):
    rng = random.Random(span)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randrange(90)))) for n in range(80)]
    assert run_remove_repeats(spark, rows, span=span) == brute_force_remove_repeats(
        rows, span
    )


def test_frequent_windows_do_not_skew_shards(spark, monkeypatch):
    def spy_map_shards(segments_df, *args):
        key_counts.extend(
            row["count"]
            for row in segments_df.filter("content IS NOT NULL")
            .groupBy("key")
            .count()
            .collect()
        )
        return original_map_shards(segments_df, *args)

    key_counts = []
    original_map_shards = repeats.map_shards
    monkeypatch.setattr(repeats, "map_shards", spy_map_shards)
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {generate_text(999, 10)} {generate_text(500 + n, 5)}",
        )
        for n in range(400)
    ]
    rows += [
        (500, "word " * 10 + "wo"),
        (501, "word " * 20_000),
        (502, "a" * 50_000),
        (503, (generate_text(7, 30) + " ") * 9),
    ]
    assert run_remove_repeats(spark, rows, hot_anchor=20) == brute_force_remove_repeats(
        rows, 50
    )
    assert max(key_counts) <= 20


def test_match_requires_full_span_within_one_document(spark):
    text = hashlib.sha256().hexdigest()
    rows = [
        (1, text[:25]),
        (2, text[25:]),
        (3, text),
        (4, f"({text[:49]})"),
        (5, f"<{text[:50]}>"),
    ]
    assert [
        removed_spans for _, _, removed_spans, _ in run_remove_repeats(spark, rows)
    ] == [[], [], [], [], [(1, 51)]]


def test_duplicate_id_keeps_text_with_highest_digest(spark):
    expected_text = max(
        (b"one", b"two"), key=lambda text: hashlib.sha256(text).digest()
    )
    assert run_remove_repeats(spark, [(1, "one"), (1, "two")]) == [
        (1, 3, [], expected_text)
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(spark, []) == []
