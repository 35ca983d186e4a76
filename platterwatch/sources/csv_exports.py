"""Read and write CSV exports of readings. Each file has one header line, and fields are mapped by position."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    regexp_replace,
    right,
    row_number,
    when,
)

from platterwatch.schemas import FIELD_POSITIONS, RECORD_WIDTH
from platterwatch.sources.files import file_stream_options

_FIELD_NAMES_BY_POSITION = {
    position: name for name, position in FIELD_POSITIONS.items()
}
RECORD_COLUMNS = [
    _FIELD_NAMES_BY_POSITION.get(position, f"field_{position}")
    for position in range(RECORD_WIDTH)
]
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)

_FILE_OPTIONS = {"header": True, "recursiveFileLookup": True}
# The parser fails the whole task on a line with more than maxColumns fields.
_RECORD_OPTIONS = {**_FILE_OPTIONS, "escape": '"', "maxColumns": 2**18}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the named fields of each non-header line as strings. Empty and missing fields are null."""
    return spark.read.load(path, "csv", RECORD_SCHEMA, **_RECORD_OPTIONS).select(
        *FIELD_POSITIONS
    )


def stream_records(
    spark: SparkSession, path: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream CSV exports from a landing folder, with the same columns as ``read_records``."""
    records = spark.readStream.load(
        path,
        "csv",
        RECORD_SCHEMA,
        **_RECORD_OPTIONS,
        **file_stream_options(batch_limit),
    )
    return records.select(*FIELD_POSITIONS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-header line unparsed as ``line_text``, for jobs that need all of its fields.

    A schema would pad short lines and truncate long ones, and the text reader cannot skip headers, so this
    uses the CSV reader with a delimiter that no line can contain.
    """
    return spark.read.load(
        path, "csv", "line_text string", sep="\n", quote="", **_FILE_OPTIONS
    )


def count_blank_lines(spark: SparkSession, path: str) -> int:
    """Count empty and whitespace-only lines, which the CSV reader skips."""
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(col("value").rlike(r"\A[\x00-\x20]*\z"))
        .count()
    )


def restore_exports(
    lines_df: DataFrame, path: str, piece_lines: int = 1_000_000
) -> None:
    """Write a table of CSV lines to files in a new folder, partitioned by export.

    Large exports are split into chunks of ``piece_lines`` lines that are written in parallel. Every file
    preserves line order and starts with a header.
    """
    chunked_df = lines_df.filter(col("line_no") != 1).select(
        regexp_replace(right("file_name", lit(200)), r"[^\w.-]", "_").alias("export"),
        floor(col("line_no") / piece_lines).alias("piece"),
        "line_no",
        "line_text",
    )
    is_first_line = (
        row_number().over(Window.partitionBy("export", "piece").orderBy("line_no")) == 1
    )
    text = concat_ws("\n", when(is_first_line, ",".join(RECORD_COLUMNS)), "line_text")
    chunked_df.select("export", "piece", text.alias("text")).write.partitionBy(
        "export", "piece"
    ).text(path)
