"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "digest",
    "score",
    "label",
    "words",
    "start",
    "length",
    "row",
    "count",
    "shard",
    "kept",
    "rank",
    "size",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds are unlikely to share even one word bigram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoöpé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a DataFrame of at most three partitions, adding a column for each name in ``CONFLICTING_COLUMNS``."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_benchmark_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def labels(
    spark: SparkSession,
    label_column: str,
    rows: Iterable[tuple[int | None, int | None]],
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), **{label_column: pa.int32()})


LONG_TEXT = generate_text(9001, 100_000)

# Null, empty, blank and very long texts, extreme and null ids, and a duplicate row.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (-(2**63), None),
    (-5, ""),
    (-4, " \t\n\v\f\r"),
    (-3, "\U0001f4be   　 \x00 İ ß <|endoftext|>  it's"),
    (-2, generate_text(9002, 30)),
    (-2, generate_text(9002, 30)),
    (None, generate_text(9003, 30)),
    (2**63 - 2, "z" * 3000),
    (2**63 - 1, LONG_TEXT),
]


def normalise_documents(rows: Iterable[Document]) -> list[tuple[int, str]]:
    """Drop rows with a null id, replace null texts with empty strings and sort the result."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
