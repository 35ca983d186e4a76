"""Toxicity scoring by k-nearest neighbours on TF-IDF cosine similarity, with the neighbours returned as evidence.

Most words in an abusive text are not abusive, so a search over the full vocabulary would match on topic instead.
Feature selection is therefore supervised: only terms far more frequent in toxic examples than in clean ones are kept.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from platterwatch.llm.arrays import (
    get_byte_buffers,
    to_list_column,
    find_marked_spans,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from platterwatch.llm.batches import map_texts, slice_batch
from platterwatch.llm.block_max import BlockMaxIndex, SparseVectors
from platterwatch.llm.corpus import sample_labels, select_utf8_texts, exclude_documents
from platterwatch.llm.hashing import between, span_hashes
from platterwatch.llm.logistic import fit_logistic, sigmoid
from platterwatch.llm.workspace import Workspace

_SEARCH_BYTES = 2**22
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_TERM_USAGE_SCHEMA = "term long, before long, clean long"
_SCORE_SCHEMA = "doc_id long, score double, evidence array<struct<example_id:long,similarity:double,label:int>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``max_examples`` and ``max_terms`` bound the model size regardless of corpus size.

    A term must be ``min_lift`` times as frequent in toxic examples as in clean ones and reach a G statistic of
    ``min_significance``. By default, one term in 100,000 reaches it by chance. ``neighbours`` is the k in k-NN.
    """

    max_examples: int = 20_000
    max_terms: int = 1024
    min_lift: float = 10.0
    min_significance: float = 18.2
    neighbours: int = 15


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted vocabulary, its inverse document frequencies and the indexed examples."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a k-NN model on the documents labelled in ``labels[label_col]``, computing IDF over all ``docs``.

    Scores are calibrated by Platt scaling on leave-one-out votes. Identical texts are deduplicated into one example,
    which is toxic if any duplicate is. Null labels and labels with no matching document are ignored. With no
    examples, the model scores every document 0.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = select_utf8_texts(docs).join(
            broadcast(sample_labels(labels, label_col, settings.max_examples)), "doc_id"
        )
        sample = workspace.store(
            sample.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
            )
        )
        vocabulary = _select_vocabulary(sample, settings)
        schema = "doc_id long, label int, terms array<long>, counts array<long>"
        examples = map_texts(
            sample, partial(_vectorize_examples, vocabulary=vocabulary), schema
        )
        examples = (
            examples.withColumn("place", xxhash64("doc_id", "terms", "counts"))
            .toArrow()
            .sort_by("place")
        )
    idf = _compute_idf(docs, vocabulary)

    has_terms = pc.greater(pc.list_value_length(examples["terms"]), 0)
    indexed = examples.filter(has_terms)
    unindexed = examples.filter(pc.invert(has_terms))
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(indexed["terms"]).to_numpy())
    )
    terms, counts = (
        pc.list_flatten(indexed[name]).to_numpy() for name in ("terms", "counts")
    )
    vectors = _to_unit_tfidf(SparseVectors(indexed.num_rows, rows, terms, counts), idf)
    index = BlockMaxIndex(vectors, len(vocabulary))
    indexed_labels = indexed["label"].to_numpy()

    neighbour_indices, similarities = index.search(vectors, settings.neighbours + 1)
    is_left_out = neighbour_indices == np.arange(vectors.count)[:, None]
    is_left_out[:, -1] |= ~is_left_out.any(axis=1)
    votes = np.append(
        _compute_knn_votes(
            neighbour_indices, similarities * ~is_left_out, indexed_labels
        ),
        np.zeros(unindexed.num_rows),
    )
    calibration = _fit_platt_scaling(
        votes, np.append(indexed_labels, unindexed["label"].to_numpy())
    )
    return ToxicityModel(
        vocabulary,
        idf,
        index,
        indexed["doc_id"].to_numpy(),
        indexed_labels,
        settings.neighbours,
        calibration,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` in [0, 1] and its nearest examples as ``evidence``, closest first.

    The score depends only on the full text. A text with no vocabulary terms, including a null or empty one, has no
    evidence and gets the same score as training examples with none. Similarity ties are broken deterministically.
    Duplicate rows are scored separately, and rows with a null id are skipped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_utf8_texts(docs),
        lambda batch: _score(batch, broadcast_model.value),
        _SCORE_SCHEMA,
        _SEARCH_BYTES,
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Drop all rows whose id has any text scoring at least ``threshold``, preserving the columns of ``docs``."""
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(col("score") >= threshold)
    )


def _extract_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric words and return each word's hash and row index."""
    data, offsets = get_byte_buffers(
        pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), _NON_ASCII_PUNCTUATION, " "
        )
    )
    words = find_marked_spans(
        between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80), offsets
    )
    return span_hashes(data, words.starts, words.lengths).view(
        np.int64
    ), offsets_to_row_indices(words.offsets)


def _count_terms(batch: pa.RecordBatch, vocabulary: np.ndarray) -> SparseVectors:
    packed_keys, row_offset = [], 0
    for chunk in slice_batch(batch):
        terms, rows = _extract_terms(chunk)
        term_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
        packed_keys.append(
            (row_offset + rows[term_indices >= 0]) << 32
            | term_indices[term_indices >= 0]
        )
        row_offset += chunk.num_rows
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return SparseVectors(
        batch.num_rows, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
    )


def _to_unit_tfidf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows]
    )


def _extract_term_usage(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each term's clean document frequency and the word ``before`` its first use in each toxic example."""
    terms, rows = _extract_terms(batch)
    encoded = pa.array(terms).dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_positions = np.unique(rows << 32 | codes, return_index=True)
    is_toxic = batch["label"].to_numpy()[rows[first_positions]] == 1
    clean_counts = np.bincount(
        codes[first_positions[~is_toxic]], minlength=len(encoded.dictionary)
    )
    toxic_positions = first_positions[is_toxic]
    # The first word of a text has no preceding word, so use the text hash instead.
    has_previous = (toxic_positions > 0) & (
        rows[toxic_positions - 1] == rows[toxic_positions]
    )
    previous_terms = np.where(
        has_previous,
        terms[toxic_positions - 1],
        batch["text_hash"].to_numpy()[rows[toxic_positions]],
    )
    return pa.record_batch(
        {
            "term": np.append(terms[toxic_positions], encoded.dictionary.to_numpy()),
            "before": pa.concat_arrays(
                [pa.array(previous_terms), pa.nulls(len(clean_counts), pa.int64())]
            ),
            "clean": np.append(np.zeros_like(toxic_positions), clean_counts),
        }
    )


def _select_vocabulary(sample: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Select terms by lift and G-test. Toxic uses count once per distinct preceding word to discount near-duplicates."""

    def log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
        return sum(
            when(n > 0, n * log(try_divide(n, toxic_count + clean_count))).otherwise(
                0.0
            )
            for n in (toxic_count, clean_count)
        )

    label_counts = dict(sample.groupBy("label").count().collect())
    total_toxic = lit(label_counts.get(1, 0))
    total_clean = lit(label_counts.get(0, 0))
    toxic_count = col("toxic")
    clean_count = col("clean")
    split_log_likelihood = log_likelihood(toxic_count, clean_count) + log_likelihood(
        total_toxic - toxic_count, total_clean - clean_count
    )
    selected_terms = (
        map_texts(
            sample.withColumn("text_hash", xxhash64("text")),
            _extract_term_usage,
            _TERM_USAGE_SCHEMA,
            _SEARCH_BYTES,
        )
        .groupBy("term")
        .agg(count_distinct("before").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            toxic_count * total_clean >= settings.min_lift * clean_count * total_toxic
        )
        .withColumn(
            "significance",
            2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean)),
        )
        .filter(col("significance") >= settings.min_significance)
        .orderBy(desc("significance"), "term")
        .limit(settings.max_terms)
    )
    return np.array(sorted(row.term for row in selected_terms.collect()), np.int64)


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute smoothed inverse document frequencies. The total document count is aggregated as an extra term."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.append(
            np.bincount(
                _count_terms(batch, vocabulary).terms, minlength=len(vocabulary)
            ),
            len(batch),
        )
        return pa.record_batch(
            {"term": np.flatnonzero(counts), "holders": counts[counts > 0]}
        )

    counts = np.zeros(len(vocabulary) + 1)
    partial_counts = map_texts(
        select_utf8_texts(docs),
        count_doc_frequencies,
        "term long, holders long",
        _SEARCH_BYTES,
    )
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        counts[term] = total
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _vectorize_examples(
    batch: pa.RecordBatch, vocabulary: np.ndarray
) -> pa.RecordBatch:
    counts = _count_terms(batch, vocabulary)
    offsets = lengths_to_offsets(np.bincount(counts.rows, minlength=counts.count))
    list_columns = {
        "terms": to_list_column(counts.terms, offsets),
        "counts": to_list_column(counts.weights, offsets),
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "label": batch["label"], **list_columns}
    )


def _compute_knn_votes(
    neighbour_indices: np.ndarray, similarities: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the toxic fraction of neighbour votes, weighted by squared cosine similarity.

    A clean pseudo-vote of weight 1 is always added so that a few distant neighbours cannot produce a high score.
    """
    weights = similarities**2
    return (weights * np.append(labels, 0)[neighbour_indices]).sum(axis=1) / (
        weights.sum(axis=1) + 1
    )


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite when the votes are separable."""
    toxic_count = labels.sum()
    clean_count = len(labels) - labels.sum()
    if not toxic_count:
        return np.array([0, -np.inf])
    targets = np.where(
        labels == 1, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    return fit_logistic(
        np.column_stack([votes, np.ones(len(votes))]), targets, penalty=1e-6
    )


def _score(batch: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
    vectors = _to_unit_tfidf(_count_terms(batch, model.vocabulary), model.idf)
    neighbour_indices, similarities = model.index.search(vectors, model.neighbours)
    slope, intercept = model.calibration
    is_match = neighbour_indices >= 0
    evidence = pa.StructArray.from_arrays(
        [
            model.example_ids[neighbour_indices[is_match]],
            np.minimum(similarities[is_match], 1),
            model.labels[neighbour_indices[is_match]],
        ],
        ["example_id", "similarity", "label"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "score": sigmoid(
                slope
                * _compute_knn_votes(neighbour_indices, similarities, model.labels)
                + intercept
            ),
            "evidence": to_list_column(
                evidence, lengths_to_offsets(is_match.sum(axis=1))
            ),
        }
    )
