"""Salted group aggregates and ranks for skewed data, where a group may be far too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

_SALT_COLUMN = "group_salt"

# An aggregate function that can merge its own partial results, such as sum, min or max, and the column to aggregate.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: AggregateSpec
) -> DataFrame:
    """Add to each row the ``aggregates`` of its group, as defined by the non-null ``keys``.

    Groups are salted by ``doc_id``, so the final merge handles only one partial result per salt. ``df`` is read twice.
    """
    salted = _with_salt(df, ["doc_id"])
    partials = salted.groupBy(*keys, _SALT_COLUMN).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(merged, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def with_group_rank(df: DataFrame, key: str, id_columns: Sequence[str]) -> DataFrame:
    """Add a zero-based row number per ``key`` as ``rank``, in an order that depends only on ``id_columns``."""
    salted = _with_salt(df, id_columns)
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy(_SALT_COLUMN))
    salt_offsets = (
        salted.groupBy(key, _SALT_COLUMN)
        .count()
        .select(key, _SALT_COLUMN, (running_count - col("count")).alias("rank"))
    )
    local_rank = (
        row_number().over(Window.partitionBy(key, _SALT_COLUMN).orderBy(*id_columns))
        - 1
    )
    return (
        salted.join(salt_offsets, [key, _SALT_COLUMN])
        .withColumn("rank", col("rank") + local_rank)
        .drop(_SALT_COLUMN)
    )


def _with_salt(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*id_columns), lit(get_shuffle_partitions(df)))
    )
