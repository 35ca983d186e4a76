"""Scratch space for intermediate tables, in storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from platterwatch.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """A new empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Folder(spark, _shared_folder(spark)).make_temporary(f"platterwatch-{name}")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    This avoids recomputing a reused result and truncates its lineage. It also gives Spark accurate size
    statistics, so the table is broadcast in a join only if it is under the broadcast threshold.
    """
    path = f"{create_scratch_folder(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
