"""Predefined queries that each apply one operator, with its standard settings, to the tables in a folder.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), each as ``<name>.parquet``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, get, lit, sha2, size

from platterwatch.llm import quality
from platterwatch.llm.chat import format_chats
from platterwatch.llm.corpus import text_or_empty
from platterwatch.llm.decontamination import flag_contaminated
from platterwatch.llm.exact_dedup import exact_duplicates, without_white_space
from platterwatch.llm.jaccard_join import jaccard_components
from platterwatch.llm.licenses import label_licenses
from platterwatch.llm.packing import pack_documents
from platterwatch.llm.repeats import remove_repeats
from platterwatch.llm.token_files import read_token_files, write_token_files
from platterwatch.llm.tokens import SharedTokenizer
from platterwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from platterwatch.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# Decision threshold: both classifiers predict label 1 at or above this score.
PASS_MARK = 0.3

# Reference DuckDB SQL for two of the queries, run against a view named ``documents``.
EXACT_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "exact_duplicate_groups.sql"
).read_text()
NEAR_DUPLICATE_COMPONENTS_SQL = (
    files(__package__) / "near_duplicate_components.sql"
).read_text()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table stored as a single file or a directory."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, and return removal counts and a hash of the kept text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on 75% of the labels."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its nearest example, and whether it was held out from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    nearest = get("evidence", 0)
    evidence_cols = nearest.example_id.alias(
        "nearest_example"
    ), nearest.similarity.alias("nearest_similarity")
    return scored.select(*_prediction_columns(_is_toxicity_holdout()), *evidence_cols)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact duplicate group, ignoring whitespace, and which document is kept."""
    digest = sha2(without_white_space(text_or_empty()), 256).alias("text_sha256")
    return exact_duplicates(read_table(spark, folder, "documents"), carry=[digest])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and the most similar item."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a ranker trained on 80% of the labels, which also determine the rejection rate."""
    docs = read_table(spark, folder, "documents")
    is_holdout = _fold_id(5) == 0
    train_labels = read_table(spark, folder, "labels").filter(~is_holdout)
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(train_labels))
    scored = quality.score_quality(
        docs, ranker, *quality.low_quality_share(train_labels), pass_mark=PASS_MARK
    )
    return scored.select(*_prediction_columns(is_holdout), "strength")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect common license notices in each document."""
    return label_licenses(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    tokenizer = SharedTokenizer(spark, TOKENIZER_FILE)
    return pack_documents(
        read_table(spark, folder, "documents"), tokenizer, with_ids=False
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, then read the files back and list their decoded contents."""
    path = f"{create_scratch_folder(spark, 'tokens')}/files"
    write_token_files(
        read_table(spark, folder, "documents"),
        path,
        SharedTokenizer(spark, TOKENIZER_FILE),
    )
    return read_token_files(spark, path, with_ids=False)


def chat_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations into windows of at most 1,024 tokens, with their loss masks."""
    return format_chats(read_table(spark, folder, "conversations"))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(4) == 2


def _prediction_columns(is_holdout: Column) -> list[Column | str]:
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= PASS_MARK).cast("int").alias("predicted"),
    ]
