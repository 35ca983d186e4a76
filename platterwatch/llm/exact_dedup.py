"""Exact deduplication by progressive refinement: by length, then by prefix hash, then by full-text hash."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    octet_length,
    replace,
    row_number,
    struct,
    substring,
    xxhash64,
)

from platterwatch.llm.corpus import select_documents, text_digest, select_texts
from platterwatch.llm.groups import with_group_totals
from platterwatch.llm.workspace import Workspace
from platterwatch.operators.lookups import broadcast_if_small

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds. Literal replacements are much faster than a single regex."""
    return reduce(lambda acc, char: replace(acc, lit(char)), "\t\n\v\f\r ", text)


def exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    prefix_chars: int = 128,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Group rows with identical normalised text and mark one row per group to keep.

    Returns each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag, and the named
    expressions over ``docs`` in ``carry``. The row with the most code points is kept, with ties broken by smallest id.

    A row with a unique length, or a unique combination of length and first ``prefix_chars`` characters, is resolved
    from those small keys alone. Only the remaining rows are rescanned and compared by the SHA-256 of their full text.

    Null and empty texts compare equal. A repeated row is counted per occurrence and kept at most once. Rows with a null
    id are ignored, and empty input produces an empty result.
    """
    texts = select_texts(docs, struct(*carry, lit(0).alias("nothing")).alias("carried"))
    texts = texts.select(
        "doc_id",
        "carried",
        F.length("text").alias("points"),
        normalise(col("text")).alias("text"),
    )
    with Workspace(docs.sparkSession, "exact-duplicates") as workspace:
        length = octet_length("text")
        prefix_hash = xxhash64(substring("text", 1, prefix_chars))
        signatures = workspace.store(
            texts.select(
                "doc_id", "carried", length.alias("length"), prefix_hash.alias("prefix")
            )
        )
        same_length = _filter_duplicate_keys(signatures.drop("carried"), ["length"])
        same_prefix = _filter_duplicate_keys(same_length, ["length", "prefix"])
        candidate_ids = broadcast_if_small(
            workspace.store(same_prefix.select("doc_id").distinct())
        )

        candidates = texts.join(candidate_ids, "doc_id", "semi").select(
            "doc_id", "carried", "points", text_digest()
        )
        unique_docs = signatures.join(candidate_ids, "doc_id", "anti").select(
            "doc_id", "doc_id", lit(1), lit(True), "carried"
        )
        resolved = _elect(workspace.store(candidates)).union(unique_docs)
        return workspace.result(
            resolved.select(
                "doc_id", "keep_id", "group_size", "kept", "carried.*"
            ).drop("nothing")
        )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Deduplicate ``docs`` using ``exact_duplicates``, preserving all columns."""
    return select_documents(
        docs, exact_duplicates(docs, normalise, carry=[text_digest()]).filter("kept")
    )


def _filter_duplicate_keys(signatures: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        with_group_totals(signatures, keys, alike=(F.sum, lit(1)))
        .filter("alike > 1")
        .drop("alike")
    )


def _elect(hashed: DataFrame) -> DataFrame:
    sort_key = struct((-col("points")).alias("shortness"), "doc_id")
    grouped = with_group_totals(
        hashed, ["digest"], group_size=(F.sum, lit(1)), best=(F.min, sort_key)
    )
    is_first = (
        row_number().over(
            Window.partitionBy("doc_id", "digest").orderBy(desc("points"), "carried")
        )
        == 1
    )
    is_canonical = is_first & (col("doc_id") == col("best.doc_id"))
    return grouped.select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        is_canonical.alias("kept"),
        "carried",
    )
