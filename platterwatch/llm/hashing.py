"""Vectorised word and shingle hashing for batches of texts. Hashes are 64-bit and deterministic across machines."""

import numpy as np

from platterwatch.llm.arrays import lengths_to_offsets, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a boolean mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(low)) & (data <= ord(high))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each non-empty byte span."""
    uint64_view = sliding_uint64(data)
    hashes = (
        mix64(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * expand_ranges(np.ones_like(chunk_counts), chunk_counts)
    span_indices = np.repeat(long_spans, chunk_counts)
    chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return mix64(hashes)


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``width``-word shingle hashes and their offsets. A shorter non-empty text is one shingle."""
    word_counts = np.diff(offsets)
    padding = (width - 1) * np.arange(len(offsets))
    padded = np.zeros(len(word_hashes) + padding[-1] + width, np.uint64)
    padded[expand_ranges((offsets + padding)[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        rolling_hashes[expand_ranges((offsets + padding)[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
