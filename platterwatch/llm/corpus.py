"""Shared helpers for normalizing, deduplicating and filtering document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from platterwatch.llm.groups import with_group_totals
from platterwatch.llm.workspace import Workspace
from platterwatch.operators.lookups import broadcast_if_small
from platterwatch.sources.scratch import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used as a compact key to avoid shuffling the full text."""
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols`` from rows with a non-null id."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and replace invalid UTF-8 bytes with U+FFFD, so the text is safe to decode."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def build_duplicate_index(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize one row per id with ``digest``, ``n_bytes`` and ``first_copy`` (the smallest id with the same text).

    If an id has conflicting texts, the one with the largest digest is used.
    """
    versions = select_texts(docs).select(
        "doc_id",
        struct(text_digest(), octet_length("text").alias("n_bytes")).alias("v"),
    )
    digests = workspace.store(
        versions.groupBy("doc_id").agg(F.max("v").alias("v")).select("doc_id", "v.*")
    )
    return workspace.store(
        with_group_totals(digests, ["digest"], first_copy=(F.min, "doc_id"))
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_id`` and ``digest`` in ``selected_keys``."""
    join_keys = ["doc_id", "digest"]
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_digest(),
        struct("*").alias("row"),
    )
    return (
        keyed_docs.join(selected_keys.select(*join_keys), join_keys, "semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``rejected``."""
    rejected_ids = broadcast_if_small(
        materialize(rejected.select("doc_id"), "rejected")
    )
    return docs.filter(col("doc_id").isNotNull()).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "anti"
    )


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` ids by hash, each with a binary ``label``.

    Rows with a null id or label are dropped. Non-zero labels map to 1, and conflicting labels for an id resolve to 1.
    """
    binary_labels = labels.select(
        col("doc_id").cast("long"),
        (col(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
