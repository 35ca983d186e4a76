"""Exact, mergeable moments of an integer column.

Each group is summarised by its ``count``, ``total`` and ``total_squares``. These are integers, so
they merge by addition and the statistics are identical regardless of partitioning or
batching. Threshold comparisons on them are free of rounding error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftright, sqrt, try_multiply, when

EXACT_DECIMAL_TYPE = "decimal(38,0)"
_HALF_BITS = 31


def aggregate_moments(column: str) -> list[Column]:
    """Return aggregate expressions for the ``count``, ``total`` and ``total_squares`` of a 32-bit integer column."""
    value = col(column).cast("long")
    square = value * value
    # Three extreme values would overflow a 64-bit sum of squares, and a decimal sum is several times
    # slower per row. Summing the high and low bits of each square separately avoids both problems.
    high_bits_sum = F.sum(shiftright(square, _HALF_BITS)).cast(EXACT_DECIMAL_TYPE)
    low_bits_sum = F.sum(square.bitwiseAND(2**_HALF_BITS - 1))
    return [
        F.count(value).alias("count"),
        F.sum(value).alias("total"),
        (high_bits_sum * 2**_HALF_BITS + low_bits_sum).alias("total_squares"),
    ]


def merge_moments() -> list[Column]:
    """Return aggregate expressions that merge partial moments."""
    return [F.sum(name).alias(name) for name in ("count", "total", "total_squares")]


def scaled_squared_deviations(
    count: Column, total: Column, total_squares: Column
) -> Column:
    """Return ``count`` times the sum of squared deviations, an integer that is 0 only if all values are equal."""
    return count * total_squares - total.cast(EXACT_DECIMAL_TYPE) * total


def sample_stddev(count: Column, total: Column, total_squares: Column) -> Column:
    """Return the sample standard deviation, or NaN for a single value."""
    variance = (
        scaled_squared_deviations(count, total, total_squares).cast("double")
        / count
        / (count - 1)
    )
    return when(count > 1, sqrt(variance)).otherwise(float("nan"))


def temperature_summary() -> list[Column]:
    """Compute ``count``, ``mean_s194`` and ``stddev_s194`` from a row of temperature moments."""
    count, total = col("count"), col("total")
    return [
        count,
        (total.cast("double") / count).alias("mean_s194"),
        sample_stddev(count, total, col("total_squares")).alias("stddev_s194"),
    ]


def exceeds_z_score(
    value: Column, count: Column, total: Column, total_squares: Column, threshold: int
) -> Column:
    """Check whether ``value`` is strictly more than ``threshold`` sample standard deviations from the group mean.

    With ``squared_offset = (count * value - total)^2``, the check is ``count * margin > squared_offset`` in
    integer arithmetic. If the product overflows 38 digits, the sign of ``margin`` determines the result.
    """
    scaled_offset = count.cast(EXACT_DECIMAL_TYPE) * value - total
    squared_offset = scaled_offset * scaled_offset
    margin = squared_offset - threshold**2 * scaled_squared_deviations(
        count, total, total_squares
    )
    return coalesce(try_multiply(count, margin) > squared_offset, margin > 0)
