"""DataFrame helpers shared across operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, row_number, struct, xxhash64

from platterwatch.schemas import READING_FIELDS


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep archive rows that have all six fields of a clean reading, as the streaming jobs require."""
    return filter_not_null(readings, *READING_FIELDS)


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``reading_id`` and ``columns``, removing duplicate deliveries.

    Rows with the same id are identical, so a plain ``distinct`` is enough, and its partial aggregation
    collapses duplicates before the shuffle.
    """
    return readings.select("reading_id", *columns).distinct()


def with_columns_no_pushdown(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through expensive expressions.

    Catalyst pushes a filter below a projection by inlining the expressions, which would parse every
    message once per reference. It cannot do so through a generator, so this uses a single-row one.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_columns, inline(array(record)))


def latest(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the row with the highest ``version`` columns for each key, plus any ``extras`` aggregates.

    This uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *version)]
    # This is a sort-based aggregate. Serials share prefixes and timestamps repeat, so a leading hash sorts faster.
    grouped = rows.groupBy(xxhash64(*keys).alias("key_hash"), *keys)
    latest_rows = grouped.agg(
        F.max(struct(*version, *value_columns)).alias("winner"), *extras
    )
    return latest_rows.select("*", "winner.*").drop("key_hash", "winner")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so no task receives a whole group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def spread_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions, before a step that is expensive for its input size.

    Adaptive query execution coalesces partitions by input size, and would otherwise run that step in a few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    values = array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )
