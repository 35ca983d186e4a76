"""Exact nearest neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from platterwatch.llm.arrays import lengths_to_offsets, expand_ranges


class SparseVectors(NamedTuple):
    """The positive entries of ``count`` vectors in coordinate (COO) format, sorted by row and then by term."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists split into blocks of ``block_size`` consecutive vectors, with the maximum weight of each block."""

    def __init__(
        self, vectors: SparseVectors, vocabulary: int, block_size: int = 128
    ) -> None:
        self._vocabulary = vocabulary
        self._block_size = block_size
        num_blocks = -(-vectors.count // block_size)
        list_ids = vectors.rows // block_size * vocabulary + vectors.terms
        order = np.argsort(list_ids, kind="stable")
        self._offsets = lengths_to_offsets(
            np.bincount(list_ids, minlength=num_blocks * vocabulary)
        )
        self._members = vectors.rows[order] % block_size
        self._weights = vectors.weights[order]
        self._maxima = np.zeros((num_blocks, vocabulary))
        np.maximum.at(self._maxima.reshape(-1), list_ids, vectors.weights)

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of each query's top ``k`` vectors by positive dot product, highest first.

        A query skips a block unless the block's upper bound exceeds its current k-th best score. Ties go to the lower
        index, and unused slots are padded with index -1 and score 0.
        """
        top_ids = np.full((queries.count, k), -1)
        top_scores = np.zeros((queries.count, k))
        for block, maxima in enumerate(self._maxima):
            upper_bounds = np.bincount(
                queries.rows, queries.weights * maxima[queries.terms], queries.count
            )
            is_active = upper_bounds > top_scores[:, -1]
            if not is_active.any():
                continue
            scores = self._score(block, queries, is_active)
            ids = np.broadcast_to(
                block * self._block_size + np.arange(self._block_size), scores.shape
            )
            scores = np.hstack([top_scores[is_active], scores])
            ids = np.hstack([top_ids[is_active], ids])
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            top_scores[is_active] = np.take_along_axis(scores, top_k, axis=1)
            top_ids[is_active] = np.take_along_axis(ids, top_k, axis=1)
        return top_ids, top_scores

    def _score(
        self, block: int, queries: SparseVectors, is_active: np.ndarray
    ) -> np.ndarray:
        mask = is_active[queries.rows]
        rows = (np.cumsum(is_active) - 1)[queries.rows[mask]]
        list_ids = block * self._vocabulary + queries.terms[mask]
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        postings = expand_ranges(self._offsets[list_ids], lengths)
        flat_indices = (
            np.repeat(rows, lengths) * self._block_size + self._members[postings]
        )
        products = np.repeat(queries.weights[mask], lengths) * self._weights[postings]
        return np.bincount(
            flat_indices, products, is_active.sum() * self._block_size
        ).reshape(-1, self._block_size)
