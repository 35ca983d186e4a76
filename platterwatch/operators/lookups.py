"""Skew-safe joins of a large DataFrame to a lookup table with one row per key.

Adaptive query execution splits a skewed join only if no downstream operator relies on its partitioning,
so it is not a reliable fix. These joins handle skew regardless of the downstream plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from platterwatch.sources.scratch import materialize

# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = 32 * 2**20

# No key outside the top 1,000 can account for more than 0.1% of the rows.
HEAVY_KEYS = 1000

_TASK_COLUMN = "lookup_task"


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table fits in ``BROADCAST_BYTES``. Otherwise a join will shuffle it."""
    return broadcast(table) if _estimate_size_bytes(table) <= BROADCAST_BYTES else table


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``HEAVY_KEYS`` most frequent keys and their ``count``, materialized to avoid recomputation."""
    return materialize(
        top_by_weight(rows.groupBy(*keys).count(), "count"), "heavy-keys"
    )


def top_by_weight(df: DataFrame, weight_col: str) -> DataFrame:
    """Return the top ``HEAVY_KEYS`` rows by ``weight_col``, breaking ties deterministically."""
    return df.orderBy(desc(weight_col), *df.columns).limit(HEAVY_KEYS)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) to a materialized ``table`` that has at most one row per key.

    The table is broadcast if its estimated size is small. Otherwise rows with hot keys are distributed across all
    partitions, and the matching table rows are replicated to each. Either way the result scans ``rows`` once. A
    streaming DataFrame cannot be counted, so its hot keys must be passed as ``heavy``.
    """
    keys = list(keys)
    if _estimate_size_bytes(table) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), keys, how)
    heavy = find_hot_keys(rows, keys) if heavy is None else heavy
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = heavy.select(
        *(col(key).alias(f"heavy_{key}") for key in keys), lit(True).alias("is_heavy")
    )
    # Cast to string so that equal keys hash identically regardless of integer width.
    hash_partition = pmod(
        F.hash(*(col(key).cast("string") for key in keys)), lit(num_partitions)
    )

    def salt_and_repartition(df: DataFrame, hot_partitions: Column) -> DataFrame:
        # Null can be a hot key too: it matches nothing, but in a left join its rows would all land in one partition.
        flagged = df.join(
            broadcast(hot_keys),
            [col(key).eqNullSafe(col(f"heavy_{key}")) for key in keys],
            "left",
        )
        flagged = flagged.withColumn(
            _TASK_COLUMN,
            when(col("is_heavy"), hot_partitions).otherwise(array(hash_partition)),
        )
        return (
            flagged.withColumn(_TASK_COLUMN, explode(_TASK_COLUMN))
            .drop(*hot_keys.columns)
            .repartitionById(num_partitions, _TASK_COLUMN)
        )

    # Salt by input partition ID so that even identical rows are distributed.
    salted_rows = salt_and_repartition(
        rows, array(spark_partition_id() % num_partitions)
    )
    replicated_table = salt_and_repartition(
        table, sequence(lit(0), lit(num_partitions - 1))
    )
    return salted_rows.join(
        replicated_table.hint("merge"), [*keys, _TASK_COLUMN], how
    ).drop(_TASK_COLUMN)


def _estimate_size_bytes(table: DataFrame) -> int:
    def variable_size(name: str, dtype: str) -> Column:
        """Return a value's size in bytes beyond its fixed eight-byte slot. Arrays are assumed to be numeric."""
        size = (
            8 * array_size(name).cast("long")
            if dtype.startswith("array")
            else octet_length(name)
        )
        return coalesce(size, lit(0))

    variable_sizes = [
        variable_size(name, dtype)
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array"))
    ]
    return (
        table.agg(F.sum(sum(variable_sizes, lit(8 * len(table.columns))))).first()[0]
        or 0
    )
