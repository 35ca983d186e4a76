"""Batch reads, streaming reads and idempotent appends for plain Parquet tables."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from platterwatch.schemas import ARCHIVE_SCHEMA, CSV_LINE_SCHEMA
from platterwatch.sources.files import Folder, file_stream_options

_SUBFOLDER_COLUMN = "subfolder"


def read_archive(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a table of typed, unvalidated readings."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(*paths)


def literal_path(uri: str) -> str:
    """Decode a URI from ``DataFrame.inputFiles`` and escape glob characters so that it matches only that file."""
    return re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", unquote(uri))


def stream_archive(
    spark: SparkSession, path: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a table of typed, unvalidated readings, including files added later."""
    return stream_files(spark, path, ARCHIVE_SCHEMA, batch_limit)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of CSV export lines."""
    return spark.read.schema(CSV_LINE_SCHEMA).parquet(path)


def read_files(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Recursively read all Parquet files under one or more paths."""
    return spark.read.load(path, "parquet", schema, recursiveFileLookup=True)


def stream_files(
    spark: SparkSession, path: str, schema: str, batch_limit: int | None = None
) -> DataFrame:
    """Recursively stream Parquet files, oldest first, with at most ``batch_limit`` files per micro-batch."""
    if Folder(spark, path).is_file():
        # The file stream source requires a folder or a glob, so match the single file with a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return spark.readStream.load(
        path,
        "parquet",
        schema,
        recursiveFileLookup=True,
        **file_stream_options(batch_limit),
    )


def append_once(
    df: DataFrame, path: str, batch_key: str, subfolder: Column | None = None
) -> None:
    """Write ``df`` to ``<path>[/<subfolder>]/<batch_key>``, skipping any target that already exists.

    The rows are written to a hidden staging folder and then renamed, so readers never see partially written
    output and a retried micro-batch adds only what is missing.
    """
    folder = Folder(df.sparkSession, path)
    with folder.staging() as staging_dir:
        if subfolder is None:
            df.write.parquet(folder / staging_dir)
            folder.move_if_absent(staging_dir, batch_key)
            return
        df.withColumn(_SUBFOLDER_COLUMN, subfolder).write.partitionBy(
            _SUBFOLDER_COLUMN
        ).parquet(folder / staging_dir)
        for partition_dir in folder.names(staging_dir):
            folder.move_if_absent(
                f"{staging_dir}/{partition_dir}",
                f"{partition_dir.removeprefix(_SUBFOLDER_COLUMN + '=')}/{batch_key}",
            )
