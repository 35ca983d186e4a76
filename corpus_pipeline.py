"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory. All stages except the last only
filter rows and preserve any extra columns. Every stage treats null text as empty, processes text without truncation,
drops rows with a null ``doc_id``, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.llm.decontamination import drop_contaminated
from platterwatch.llm.exact_dedup import drop_exact_duplicates
from platterwatch.llm.jaccard_join import drop_near_duplicates
from platterwatch.llm.packing import pack_documents
from platterwatch.llm.queries import (
    PASS_MARK,
    TOKENIZER_FILE,
    read_table,
    train_toxicity_model,
)
from platterwatch.llm.tokens import SharedTokenizer
from platterwatch.llm.toxicity import drop_toxic
from platterwatch.llm.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents by ``doc_id``, using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), PASS_MARK)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Rows sharing an ID are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(docs, SharedTokenizer(spark, TOKENIZER_FILE), with_ids=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))
