"""Test exact and near-duplicate detection against brute-force implementations."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from platterwatch.llm import exact_dedup, jaccard_join, sharing
from platterwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from platterwatch.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_link_counts,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_text,
    normalise_documents,
    generate_text,
)


def brute_force_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in normalise_documents(rows):
        groups[re.sub("[ \t-\r]", "", text)].append((-len(text), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), rank == 0)
        for group in groups.values()
        for rank, (_, doc_id) in enumerate(sorted(group))
    )


def brute_force_pairs(
    rows, percent: int = 75, width: int = 5
) -> tuple[dict[int, set], list[tuple[int, int]]]:
    shingle_sets, pairs = {}, []
    for doc_id, text in normalise_documents(rows):
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            pairs.append((a, b))
    return shingle_sets, pairs


def brute_force_components(rows, percent: int = 75, width: int = 5) -> list[tuple]:
    shingle_sets, pairs = brute_force_pairs(rows, percent, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in pairs:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def run_jaccard_components(spark, rows, **settings) -> list[tuple]:
    return collect_sorted_rows(
        jaccard_components(
            make_documents_df(spark, rows), JoinSettings(**settings)
        ).drop("digest")
    )


def test_exact_duplicate_groups_match_brute_force(spark):
    rows = [
        (1, "a b"),
        (2, " a  b "),
        (3, "a\n\n\nb"),
        (4, "ab"),
        (5, "AB"),
        (6, "a b"),
        (7, "é"),
        (7, "other"),
    ]
    rows += [
        (10, LONG_TEXT[:-1] + "!"),
        (11, LONG_TEXT + " "),
        *((100 + n, "copy") for n in range(50)),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert collect_sorted_rows(
        exact_duplicates(make_documents_df(spark, rows))
    ) == brute_force_groups(rows)


def test_only_rows_with_same_length_and_prefix_are_fully_hashed(spark, monkeypatch):
    hashed_ids = []
    original_elect = exact_dedup._elect
    monkeypatch.setattr(
        exact_dedup,
        "_elect",
        lambda df: hashed_ids.extend(collect_sorted_rows(df, "doc_id"))
        or original_elect(df),
    )
    rows = [(1, "abcd"), (2, "abce"), (3, "xbcd"), (4, "abcde")]
    assert (
        collect_sorted_rows(
            exact_duplicates(make_documents_df(spark, rows), prefix_chars=3), "kept"
        )
        == [(True,)] * 4
    )
    assert hashed_ids == [(1,), (2,)]


def test_drop_exact_duplicates_keeps_canonical_row(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a b"), (1, "ab"), (2, "a b"), (2, "own"), (3, None), (3, None), (4, "")],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "digest") == [
        (1, "a b", "clash"),
        (2, "own", "clash"),
        (3, None, "clash"),
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_documents": 6, "orders": 5}],
    ids=["whole pools", "split pools"],
)
def test_components_match_brute_force(spark, settings):
    original = generate_text(1, 120)
    passage = generate_text(2, 80)
    chain_words = generate_text(3, 200).split()
    texts = [mutate_text(original, n, n % 7) for n in range(60)]
    texts += [
        mutate_text(mutate_text(original, 999, 5), 100 + n, n % 2) for n in range(20)
    ]
    texts += [f"{passage} {generate_text(300 + n, 8 + n)}" for n in range(30)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts += [mutate_text(LONG_TEXT, 1, 500)]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    expected = brute_force_components(rows)
    assert 30 < len({component for *_, component in expected}) < 90
    assert run_jaccard_components(spark, rows, **settings) == expected


def test_components_match_brute_force_when_all_documents_overlap(spark):
    rng = random.Random(4)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(3, 10))))
        for n in range(120)
    ]
    expected = brute_force_components(rows, 60, 1)
    assert 10 < len({component for *_, component in expected}) < 110
    assert (
        run_jaccard_components(spark, rows, percent=60, width=1, block_documents=8)
        == expected
    )


def test_link_counts_match_brute_force_with_multi_level_fan_out(spark, monkeypatch):
    monkeypatch.setattr(sharing, "FAN_OUT", 2)
    rows = [
        (n, mutate_text(generate_text(1, 120), n % 50, n % 5)) for n in range(70)
    ] + EDGE_CASE_DOCUMENTS
    shingle_sets, pairs = brute_force_pairs(rows)
    expected_counts = Counter(itertools.chain(*pairs))
    assert len(set(expected_counts.values())) > 10
    actual_df = jaccard_link_counts(
        make_documents_df(spark, rows), JoinSettings(block_documents=9)
    )
    assert collect_sorted_rows(actual_df) == [
        (doc_id, expected_counts[doc_id]) for doc_id in shingle_sets
    ]


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    rows = [
        (1, " ".join(words_a)),
        (2, " ".join(words_a[:79])),
        (3, " ".join(words_b)),
        (4, " ".join(words_b[:78])),
    ]
    assert run_jaccard_components(spark, rows) == [
        (1, 100, 1),
        (2, 75, 1),
        (3, 100, 3),
        (4, 74, 4),
    ]


def test_more_prefix_orderings_prune_candidates_without_false_negatives():
    rng = np.random.default_rng(1)
    shingle_sets = [
        rng.choice(16, 8, replace=False).astype(np.uint64) for _ in range(150)
    ]
    pairs = itertools.combinations(range(len(shingle_sets)), 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(np.intersect1d(shingle_sets[a], shingle_sets[b])) >= 7
    }
    pruned_candidates, baseline_candidates = (
        {
            (a, b)
            for b, candidates in enumerate(
                jaccard_join._iter_prefix_candidates(
                    shingle_sets, JoinSettings(orders=n)
                )
            )
            for a in candidates
        }
        for n in (5, 2)
    )
    assert set() < similar_pairs <= pruned_candidates < baseline_candidates


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_blank_texts(spark):
    text = generate_text(1, 100)
    docs_df = make_documents_df(
        spark,
        [
            (2, text),
            (2, text),
            (3, mutate_text(text, 1, 1)),
            (4, None),
            (5, ""),
            (None, "no id"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, text),
        (4, None),
        (5, ""),
    ]


@pytest.mark.parametrize(
    "operator", [exact_duplicates, jaccard_components, jaccard_link_counts]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()
