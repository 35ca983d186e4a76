"""Text quality scoring with a Bradley-Terry ranking model.

A text's strength is a weighted sum of its features. The probability that one text is preferred to another is the
logistic function of their difference in strength. The weights are learned from pairwise preferences. Strengths are
only relative, so documents are classified by a threshold at a corpus-wide quantile.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from platterwatch.llm.arrays import (
    get_byte_buffers,
    to_list_column,
    find_marked_spans,
    row_sums,
    offsets_to_row_indices,
)
from platterwatch.llm.batches import map_texts
from platterwatch.llm.corpus import sample_labels, select_texts
from platterwatch.llm.hashing import between, is_space, shingle_hashes, span_hashes
from platterwatch.llm.logistic import fit_logistic
from platterwatch.sources.scratch import materialize

# Each feature's effect is piecewise linear with knots at these quantiles, so both extremes can be penalized.
_KNOT_QUANTILES = (0, 0.01, 0.05, 0.15, 0.5, 0.85, 0.95, 0.99, 1)

# Bin width of the strength histogram. Binning bounds the histogram's size by the ranker's weights.
_STRENGTH_STEP = 0.01


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear ranking model, with knots for each feature and a weight for each segment between knots."""

    knots: tuple[np.ndarray, ...]
    weights: np.ndarray

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the strength of each feature row. Other rows never affect it, even through floating-point rounding."""
        return (_piecewise_linear_basis(features, self.knots) * self.weights).sum(
            axis=1
        )


def preferences_from_labels(
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    opponents: int = 2,
) -> DataFrame:
    """Pair each sampled document with ``opponents`` documents of the opposite label, as ``better_id`` and ``worse_id``.

    Samples at most ``max_examples`` documents. Null labels are skipped, and a single class produces no pairs.
    """
    index_in_class = (
        row_number().over(Window.partitionBy("label").orderBy("doc_id")) - 1
    )
    sample = materialize(
        sample_labels(labels, label_col, max_examples).withColumn(
            "seat", index_in_class
        ),
        "labelled",
    )
    class_counts = dict(sample.groupBy("label").count().collect())
    is_better = col("label") == 1
    opposite_class_count = when(is_better, class_counts.get(0, 1)).otherwise(
        class_counts.get(1, 1)
    )
    sampled_index = explode(
        array(
            *(
                pmod(xxhash64("doc_id", lit(seed)), opposite_class_count)
                for seed in range(opponents)
            )
        )
    )
    pairs = sample.withColumn("drawn", sampled_index).join(
        broadcast(sample.toDF("other_id", "other_label", "other_seat")),
        expr("other_seat = drawn AND other_label = 1 - label"),
    )
    return pairs.select(
        when(is_better, col("doc_id")).otherwise(col("other_id")).alias("better_id"),
        when(is_better, col("other_id")).otherwise(col("doc_id")).alias("worse_id"),
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker with pairwise logistic loss on at most ``max_pairs`` rows of ``better_id`` and ``worse_id``.

    Pairs with a null or unknown id are skipped. If no pairs remain, all texts get the same strength. Rows that share
    an id are deduplicated by keeping the lexicographically largest feature vector.
    """
    pairs = preferences.select(
        col("better_id").cast("long"), col("worse_id").cast("long")
    ).dropna()
    pairs = materialize(
        pairs.orderBy(xxhash64(*pairs.columns), *pairs.columns).limit(max_pairs),
        "preferences",
    )
    train_docs = select_texts(docs).join(
        broadcast(pairs.select(explode(array("*")).alias("doc_id"))), "doc_id", "semi"
    )
    doc_features = map_texts(
        train_docs, _featurize_batch, "doc_id long, features array<double>"
    )
    doc_features = dict(doc_features.groupBy("doc_id").agg(F.max("features")).collect())

    index_by_id = {doc_id: index for index, doc_id in enumerate(sorted(doc_features))}
    index_pairs = sorted(
        (index_by_id[a], index_by_id[b])
        for a, b in pairs.collect()
        if a in index_by_id and b in index_by_id
    )
    if not index_pairs:
        return Ranker((), np.zeros(0))
    features = np.array([doc_features[doc_id] for doc_id in index_by_id])
    knots = tuple(
        np.unique(np.quantile(values, _KNOT_QUANTILES)) for values in features.T
    )
    basis, (better, worse) = (
        _piecewise_linear_basis(features, knots),
        np.array(index_pairs).T,
    )
    return Ranker(
        knots,
        fit_logistic(basis[better] - basis[worse], np.ones(len(index_pairs)), penalty),
    )


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    quantile: float,
    tolerance: float = 0.0,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Score all rows and flag the bottom ``quantile`` as rejected.

    Returns each row's ``doc_id``, ``strength``, ``score`` from 0 to 1 and ``kept`` flag. The score is the probability
    of being preferred to a fixed reference, calibrated so that the threshold scores ``pass_mark``. If the quantile is
    only known to within ``tolerance``, the threshold is placed in the widest gap between strengths in that range.

    Rows with equal strength are kept or rejected together. A null text is scored as an empty one, with all ratios 0.
    Duplicate rows are counted separately, rows with a null id are skipped, and an empty input gives an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "strength": ranker.strengths(extract_text_features(batch["text"])),
            }
        )

    strengths_df = materialize(
        map_texts(select_texts(docs), score_batch, "doc_id long, strength double"),
        "strengths",
    )
    margin = col("strength") - _choose_threshold(strengths_df, quantile, tolerance)
    score = 1 / (1 + exp(-margin - math.log(pass_mark / (1 - pass_mark))))
    return strengths_df.withColumn("score", score).withColumn(
        "kept", col("score") >= pass_mark
    )


def low_quality_share(
    labels: DataFrame, label_col: str = "quality"
) -> tuple[float, float]:
    """Return the fraction of non-null labels equal to 0 and three times its standard error, or zeros if there are none."""
    low_quality_count, total = labels.agg(
        count_if(col(label_col).cast("int") == 0), count(label_col)
    ).first()
    fraction = low_quality_count / max(total, 1)
    return fraction, 3 * math.sqrt(fraction * (1 - fraction) / max(total, 1))


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return one feature row per full text: character class ratios, word statistics and repetition rates."""
    data, offsets = get_byte_buffers(column)
    space = is_space(data)
    uppercase = between(data, "A", "Z")
    digit = between(data, "0", "9")
    letter = uppercase | between(data, "a", "z") | (data >= 0x80)
    punctuation = (data == ord(".")) | (data == ord(","))
    class_masks = (
        letter,
        uppercase,
        digit,
        space,
        punctuation,
        data == ord("\n"),
        ~(letter | digit | space | punctuation),
    )
    byte_ratios = [
        row_sums(mask, offsets) / np.maximum(np.diff(offsets), 1)
        for mask in class_masks
    ]

    words = find_marked_spans(~space, offsets)
    hashes = span_hashes(data, words.starts, words.lengths)
    word_counts = np.diff(words.offsets)
    word_keys = _prefix_hashes_with_row(hashes, words.offsets)
    trigrams = shingle_hashes(hashes, words.offsets, 3)
    word_stats = (
        row_sums(words.lengths, words.offsets),
        row_sums((words.lengths <= 3) & letter[words.starts], words.offsets),
        row_sums(words.lengths > 20, words.offsets),
        row_sums(_equals_previous(word_keys), words.offsets),
        row_sums(_equals_previous(np.sort(word_keys)), words.offsets),
        row_sums(
            _equals_previous(np.sort(_prefix_hashes_with_row(*trigrams))), trigrams[1]
        ),
    )
    per_word_stats = [total / np.maximum(word_counts, 1) for total in word_stats]
    return np.column_stack([*byte_ratios, *per_word_stats, np.log1p(word_counts)])


def _prefix_hashes_with_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Store the row index in the high bits of each hash, so that sorting keeps hashes grouped by row."""
    return offsets_to_row_indices(offsets).astype(np.uint64) << 40 | hashes >> 24


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.append(False, values[1:] == values[:-1])[: len(values)]


def _featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    features = extract_text_features(batch["text"])
    offsets = features.shape[1] * np.arange(len(features) + 1)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "features": to_list_column(features.ravel(), offsets),
        }
    )


def _piecewise_linear_basis(
    features: np.ndarray, knots: tuple[np.ndarray, ...]
) -> np.ndarray:
    bases = (
        np.clip((values[:, None] - feature_knots[:-1]) / np.diff(feature_knots), 0, 1)
        for values, feature_knots in zip(features.T, knots)
    )
    return np.hstack([np.zeros((len(features), 0)), *bases])


def _choose_threshold(
    strengths_df: DataFrame, quantile: float, tolerance: float
) -> float:
    histogram = sorted(
        strengths_df.groupBy(floor(col("strength") / _STRENGTH_STEP)).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    # Gap i is just below bin i, and the last gap is above all bins.
    gap_starts = np.append(bins[0] - 1, bins + 1)
    gap_ends = np.append(bins, bins[-1] + 2)
    errors = np.abs(np.append(0, np.cumsum(counts)) / counts.sum() - quantile)
    best_gap = np.lexsort(
        [errors, gap_starts - gap_ends, np.maximum(errors, tolerance)]
    )[0]
    return float(gap_starts[best_gap] + gap_ends[best_gap]) / 2 * _STRENGTH_STEP
