"""Exact quantiles from histograms.

Temperatures and hours have low cardinality. Partial aggregation reduces each group to at most one row per
distinct value within each task, so the sort cost is independent of the number of readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from platterwatch.functions.moments import EXACT_DECIMAL_TYPE


def build_histogram(
    df: DataFrame, keys: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Count the rows for each group and value as ``weight``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("weight"))


def with_cumulative_weights(
    bins: DataFrame, keys: Sequence[str], value_col: str, weight_col: str = "weight"
) -> DataFrame:
    """Add each bin's inclusive cumulative weight as ``upto`` and its group's total weight as ``size``."""
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "upto": F.sum(weight_col).over(running_window),
            "size": F.sum(weight_col).over(full_window),
        }
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate bins with cumulative weights to the value at rank ``ceil(size * numerator / denominator)``."""
    return F.min(
        when(col("upto") * denominator >= col("size") * numerator, col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate bins with cumulative weights to the median, averaging the two middle values for an even count."""
    upper = F.min(when(col("upto") * 2 > col("size"), col(value_col)))
    return (quantile(value_col, 1, 2).cast("double") + upper) / 2


def with_moments(bins: DataFrame, value_col: str) -> DataFrame:
    """Add each bin's ``count``, ``total`` and ``total_squares``."""
    total = col("weight") * col(value_col)
    total_squares = total.cast(EXACT_DECIMAL_TYPE) * col(value_col)
    return bins.withColumns(
        {"count": col("weight"), "total": total, "total_squares": total_squares}
    )
