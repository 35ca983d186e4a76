"""Test the toxicity and quality classifiers on held-out documents. The insults and low-quality texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from platterwatch.llm import quality
from platterwatch.llm.block_max import BlockMaxIndex, SparseVectors
from platterwatch.llm.logistic import fit_logistic, sigmoid
from platterwatch.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_text,
    normalise_documents,
    labels,
    generate_text,
    table,
)

INSULTS = ("numpty", "blockhead", "nincompoop", "dümmling")


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 40).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 30 + seed % 40).split()
    return ["### ".join(words), " ".join(words[:3] * 15), "!! ".join(words).upper()][
        seed % 3
    ]


@pytest.fixture(scope="module")
def forum(spark):
    """Return rows in which every fifth document is toxic, their DataFrame, and a model trained on the first 300."""
    rows = [
        (n, generate_text(n, 40) if n % 5 else make_toxic_text(n)) for n in range(400)
    ]
    rows += [(500 + n, mutate_text(make_toxic_text(0), n, 1)) for n in range(30)] + [
        (600, f"{LONG_TEXT} “NUMPTY”"),
        *EDGE_CASE_DOCUMENTS,
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (500 + n, 1) for n in range(30)
    ]
    label_rows += [(0, 0), (301, None), (None, 1), (999, 1), (-5, 0)]
    docs_df = make_documents_df(spark, rows)
    return rows, docs_df, fit_toxicity(docs_df, labels(spark, "toxic", label_rows))


@pytest.mark.parametrize("block_size", [1, 7, 500])
def test_block_max_search_matches_brute_force_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    vectors, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08) / 4
        for n in (200, 60)
    )
    neighbours, scores = BlockMaxIndex(
        to_sparse_vectors(vectors), 30, block_size
    ).search(to_sparse_vectors(queries), 5)
    exact_scores = queries @ vectors.T
    top_indices = np.argsort(-exact_scores, axis=1, kind="stable")[:, :5]
    assert (scores == np.take_along_axis(exact_scores, top_indices, axis=1)).all()
    assert (neighbours == np.where(scores > 0, top_indices, -1)).all()


def test_block_max_search_prunes_blocks_that_cannot_improve_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_vectors(np.array([[0.5], [0.5], [0.1], [0.5], [0.2], [0.9]])),
        1,
        block_size=2,
    )
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda block, *args: scored_blocks.append(block)
        or original_score(block, *args),
    )
    assert index.search(to_sparse_vectors(np.ones((1, 1))), 2)[0].tolist() == [[5, 0]]
    assert scored_blocks == [0, 2]


def test_toxicity_model_classifies_held_out_documents_and_scores_edge_cases(forum):
    rows, docs_df, model = forum
    scores = collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in normalise_documents(rows)
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [
        *range(0, 400, 5),
        *range(500, 530),
        600,
    ]
    assert np.mean(
        [score for doc_id, score in scores if 300 <= doc_id < 400]
    ) == pytest.approx(0.2, abs=0.02)


def test_toxic_near_duplicates_do_not_inflate_vocabulary(forum):
    assert len(forum[2].vocabulary) <= len(INSULTS) + 1


def test_evidence_has_exact_cosine_similarities_of_nearest_neighbours(spark):
    rows = [
        (n, generate_text(n, 40) if n % 2 else make_toxic_text(n)) for n in range(140)
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df, labels(spark, "toxic", [(n, 1 - n % 2) for n in range(120)])
    )
    counts = np.array(
        [[text.split().count(insult) for insult in INSULTS] for _, text in rows]
    )
    vectors = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * (1 + np.log(141 / (1 + (counts > 0).sum(axis=0))))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    for row in score_toxicity(docs_df.filter("doc_id >= 120"), model).collect():
        cosines = vectors[:120] @ vectors[row.doc_id]
        actual = [example.similarity for example in row.evidence]
        assert actual == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[: model.neighbours]
        )
        assert actual == pytest.approx(
            [cosines[example.example_id] for example in row.evidence]
        )


def test_drop_toxic_preserves_schema_and_remaining_rows(spark, forum):
    docs_df = make_documents_df(
        spark,
        [
            (1, make_toxic_text(700)),
            (1, "same id"),
            (2, None),
            (2, None),
            (None, "no id"),
        ],
    )
    filtered_df = drop_toxic(docs_df, forum[2], 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        collect_sorted_rows(filtered_df, "doc_id", "text", "score")
        == [(2, None, "clash")] * 2
    )


def test_max_examples_limits_training_sample(spark, forum):
    labels_df = labels(spark, "toxic", [(n, int(n % 5 == 0)) for n in range(400)])
    assert (
        0
        < len(
            fit_toxicity(
                forum[1], labels_df, settings=ToxicitySettings(max_examples=150)
            ).labels
        )
        < 50
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "numpty"), (2, None)]], ids=["no documents", "no labels"]
)
def test_empty_labels_give_zero_toxicity_and_keep_all_documents(spark, rows):
    docs_df = make_documents_df(spark, rows)
    labels_df = labels(spark, "quality", [])
    assert collect_sorted_rows(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df, "quality")), "score"
    ) == [(0.0,)] * len(rows)
    ranker = quality.fit_ranker(docs_df, quality.preferences_from_labels(labels_df))
    scored_df = quality.score_quality(
        docs_df, ranker, *quality.low_quality_share(labels_df)
    )
    assert collect_sorted_rows(scored_df, "kept") == [(True,)] * len(rows)


def test_pairwise_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences *= np.where(
        rng.random(20_000) < sigmoid(differences @ true_weights), 1, -1
    )[:, None]
    assert fit_logistic(differences, np.ones(20_000), penalty=1) == pytest.approx(
        true_weights, abs=0.08
    )


def test_ranker_rejects_held_out_low_quality_documents_and_scores_edge_cases(spark):
    rows = [
        (n, generate_text(n, 30 + n % 40) if n % 4 else make_low_quality_text(n))
        for n in range(300)
    ] + EDGE_CASE_DOCUMENTS
    docs_df = make_documents_df(spark, rows)
    labels_df = labels(
        spark,
        "quality",
        [(n, int(n % 4 > 0)) for n in range(200)] + [(201, None), (None, 0), (999, 1)],
    )
    ranker = quality.fit_ranker(docs_df, quality.preferences_from_labels(labels_df))
    scored_rows = collect_sorted_rows(
        quality.score_quality(
            docs_df, ranker, *quality.low_quality_share(labels_df), pass_mark=0.3
        )
    )

    assert [doc_id for doc_id, *_ in scored_rows] == [
        doc_id for doc_id, _ in normalise_documents(rows)
    ]
    assert all(
        0 <= score <= 1 and is_kept == (score >= 0.3)
        for *_, score, is_kept in scored_rows
    )
    assert [
        doc_id
        for doc_id, *_, is_kept in scored_rows
        if 200 <= doc_id < 300 and not is_kept
    ] == list(range(200, 300, 4))
    assert scored_rows[0][1:] == scored_rows[1][1:]


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.25, 10), (0.51, 20), (1, 40)]
)
def test_threshold_is_global_quantile_and_does_not_split_ties(
    spark, quantile, rejected
):
    docs_df = make_documents_df(spark, [(n, "word " * (1 + n // 2)) for n in range(40)])
    pairs = [(a, b) for a in range(0, 40, 2) for b in range(0, a, 2)] + [
        (None, 1),
        (1, 999),
    ]
    ranker = quality.fit_ranker(
        docs_df, table(spark, pairs, better_id=pa.int64(), worse_id=pa.int64())
    )
    kept_ids = collect_sorted_rows(
        quality.score_quality(docs_df, ranker, quantile).filter("kept"), "doc_id"
    )
    assert kept_ids == [(n,) for n in range(rejected, 40)]


def test_preference_pair_count_is_linear_in_sample_size(spark):
    labels_df = labels(spark, "quality", [(n, n % 2) for n in range(500)])
    pairs = collect_sorted_rows(
        quality.preferences_from_labels(labels_df, max_examples=100, opponents=3)
    )
    assert Counter((better_id % 2, worse_id % 2) for better_id, worse_id in pairs) == {
        (1, 0): 300
    }


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = ["go go", "go", "", f"{LONG_TEXT} 7"]
    batch_features = quality.extract_text_features(pa.array(texts))
    assert (
        batch_features
        == np.vstack(
            [quality.extract_text_features(pa.array([text])) for text in texts]
        )
    ).all()
    assert (
        batch_features[3, -1] == pytest.approx(math.log(100_002))
        and not batch_features[2].any()
    )
