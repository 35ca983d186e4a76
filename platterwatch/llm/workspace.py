"""Temporary shared storage for an operator's intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from platterwatch.sources.files import Folder
from platterwatch.sources.scratch import materialize, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the ``with`` block ends.

    Each step is written there and read back, so a lost executor costs one step at most. The shuffle files of a step
    are released as soon as it is written, so the disk holds those of one step and not of all.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = name
        self._steps = count()

    def __enter__(self) -> "Workspace":
        self._folder = Folder(
            self._spark, create_scratch_folder(self._spark, self._name)
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove("")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table that is valid only inside the ``with`` block."""
        path = self._folder / f"step-{next(self._steps)}"
        with self._releasing_shuffles():
            df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that remains valid after the ``with`` block exits."""
        with self._releasing_shuffles():
            return materialize(df, self._name)

    @contextmanager
    def _releasing_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
