"""CSV reports, with one ``topic=<name>`` partition per result topic and a header in every file."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.schemas import STATISTICS_FIELDS, RANKING_SIZE
from platterwatch.sources.files import Folder
from platterwatch.sources.versioned import VersionedTable

# Schema for each report type, with columns in header order.
REPORT_SCHEMAS = {
    "statistics": ", ".join(
        f"{name} {data_type}" for name, data_type in STATISTICS_FIELDS.items()
    ),
    "ranking": "ts bigint, "
    + ", ".join(
        f"vault_id{rank} int, failures{rank} string"
        for rank in range(1, RANKING_SIZE + 1)
    ),
}

# Standard CSV quoting. Values with quotes, surrounding whitespace or line breaks must round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def open_report_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table of a batch run's reports. A rerun replaces all of them atomically."""
    return VersionedTable(spark, path, "topic", "csv", _CSV_OPTIONS)


def append_once(rows: DataFrame, path: str, batch_key: str) -> None:
    """Append each row to the report for its ``topic``, unless this batch has already been written.

    The files are staged in a hidden folder, which is renamed to the batch key once the write completes, and are then
    moved into the reports. A retry moves only the remaining files.
    """
    folder = Folder(rows.sparkSession, path)
    pending_dir = f"_batches/{batch_key}"
    if not folder.exists(pending_dir):
        with folder.staging() as staging_dir:
            rows.write.save(
                folder / staging_dir, "csv", partitionBy="topic", **_CSV_OPTIONS
            )
            folder.move_if_absent(staging_dir, pending_dir)
    for partition_dir in folder.names(pending_dir):
        for file_name in folder.names(f"{pending_dir}/{partition_dir}"):
            folder.move_if_absent(
                f"{pending_dir}/{partition_dir}/{file_name}",
                f"{partition_dir}/{file_name}",
            )


def read_appended(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the rows appended so far to reports of the given ``kind``: ``statistics`` or ``ranking``."""
    df = spark.read.load(
        path, "csv", f"{REPORT_SCHEMAS[kind]}, topic string", **_CSV_OPTIONS
    )
    return df.select("topic", *df.drop("topic").columns)
