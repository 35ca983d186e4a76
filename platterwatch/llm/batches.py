"""Apply vectorized functions to the Arrow batches of a DataFrame, limiting the amount of text per call."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platterwatch.llm.groups import get_shuffle_partitions
from platterwatch.sources.files import Folder
from platterwatch.sources.scratch import create_scratch_folder

# Vectorized code uses many times the input text size in memory, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 2**19

_PACKAGE = "platterwatch"
_ARCHIVE = "platterwatch-code.zip"
_ship_lock = threading.Lock()

# Maximum tasks per shuffle partition. Above this limit, shards share a task and are processed sequentially.
_TASKS_PER_PARTITION = 8


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of at most ``max_bytes`` of ``text`` plus one row."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
        yield batch.slice(start, stop - start)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to non-empty slices of ``rows``. The ``text`` column must not contain nulls."""
    return map_batches(
        rows,
        lambda batches: (
            function(chunk)
            for batch in batches
            for chunk in slice_batch(batch, max_bytes)
        ),
        schema,
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to the batches of each partition."""
    _ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_shards(
    rows: DataFrame, shards: int, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to each ``shard`` group. The caller must use enough shards to keep each one small."""
    _ship_library(rows.sparkSession)
    num_tasks = min(shards, _TASKS_PER_PARTITION * get_shuffle_partitions(rows))
    # Hash partitioning on the shard id would cause skew: some tasks would get five shards and a third would get none.
    partitioned = rows.withColumn("shard", col("shard").cast("int")).repartitionById(
        num_tasks, "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(
        lambda table: function(table), schema
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    with _ship_lock:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _iter_modules(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, module.read_bytes())
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.write_if_absent(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(folder / _ARCHIVE)


def _iter_modules(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
