"""Column expressions for tokenizing and shingling text, ignoring case, punctuation and line breaks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)


def split_words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def shingle_starts(words: Column, width: int) -> Column:
    """Return the zero-based start index of each shingle, or null if there are fewer than ``width`` words."""
    return when(size(words) >= width, sequence(lit(0), size(words) - width))


def shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash the ``width``-word shingle at ``start`` without building a string or falling back from codegen."""
    return xxhash64(*(get(words, start + offset) for offset in range(width)))


def slice_passage(words: Column, start: Column, count: Column | int) -> Column:
    """Join up to ``count`` words from index ``start`` with single spaces."""
    return array_join(F.slice(words, start + 1, count), " ")


def build_shingles(words: Column, width: Column | int) -> Column:
    """Return all ``width``-word shingles as strings, in order. Requires at least ``width`` words."""
    return transform(
        sequence(lit(0), size(words) - width),
        lambda start: slice_passage(words, start, width),
    )
