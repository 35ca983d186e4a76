"""Range join of each failure to its disk's hot readings within a lookback interval.

Time is bucketed into periods of the lookback length, so a hot reading can only match failures in the same or the
next period, which makes this an equi-join. A placeholder serial number can skew both sides, so each disk and period
gets a salt grid sized to its row counts. Failures are replicated across one grid row and hot readings across one
column, so each pair joins in exactly one cell. Unskewed keys default to a single cell and need no lookup entry.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from platterwatch.functions.days import to_micros, period_start_micros, shift_timestamp
from platterwatch.operators.common import spread_by, deduplicate_readings
from platterwatch.operators.lookups import look_up
from platterwatch.schemas import TEMPERATURE
from platterwatch.sources.scratch import cached

_JOIN_KEYS = ("serial_number", "period")
_SALTED_JOIN_KEYS = (*_JOIN_KEYS, "row", "column")


@contextmanager
def heat_matches(
    failures: DataFrame, hot: DataFrame, lookback: timedelta, cell_rows: int
) -> Iterator[DataFrame]:
    """Yield the left join of ``failures``, which must be distinct, to the hot readings within ``lookback``.

    Each salt cell holds at most about ``cell_rows`` rows per side. The salt grids stay cached until the context exits.
    """
    period = period_start_micros("event_time", lookback)
    failures = failures.withColumn("period", period)
    hot = hot.select(
        "*",
        posexplode(array(period, period + to_micros(lookback))).alias(
            "periods_back", "period"
        ),
    )
    grids = _build_salt_grids(hot, failures, cell_rows)
    with cached(grids):
        yield _join_salted(
            _salt_failures(_with_salt_grid(failures, grids), lookback),
            _salt_hot_readings(_with_salt_grid(hot, grids)),
        )


def _build_salt_grids(hot: DataFrame, failures: DataFrame, cell_rows: int) -> DataFrame:
    """Return the salt grid dimensions for each disk and period that needs more than one cell.

    Also return the previous period's last hot reading time and this period's first, which determine
    whether a failure has a match in any cell.
    """
    event_time = col("event_time")
    periods_back = col("periods_back")
    return (
        hot.unionByName(failures, allowMissingColumns=True)
        .groupBy(*_JOIN_KEYS)
        .agg(
            ceil(count_if(periods_back.isNull()) / cell_rows).alias("grid_rows"),
            (floor(count(periods_back) / cell_rows) + 1).alias("grid_columns"),
            F.max(when(periods_back == 1, event_time)).alias("last_hot_before"),
            F.min(when(periods_back == 0, event_time)).alias("first_hot_within"),
        )
        .filter((col("grid_rows") > 1) | (col("grid_columns") > 1))
    )


def _with_salt_grid(df: DataFrame, grids: DataFrame) -> DataFrame:
    """Add the salt grid dimensions, defaulting to 1x1. Drop readings with a zero-row grid, which has no failures."""
    return (
        look_up(df, grids, _JOIN_KEYS, "left")
        .fillna(1, ["grid_rows", "grid_columns"])
        .filter(col("grid_rows") > 0)
    )


def _salt_failures(failures: DataFrame, lookback: timedelta) -> DataFrame:
    event_time = col("event_time")
    lookback_start = shift_timestamp("event_time", -lookback)
    return failures.select(
        *_JOIN_KEYS,
        _hash_salt("grid_rows").alias("row"),
        _explode_salts("grid_columns").alias("column"),
        col("reading_id").alias("failure_reading_id"),
        event_time.alias("failed_at"),
        lookback_start.alias("since"),
        (
            (col("last_hot_before") >= lookback_start)
            | (col("first_hot_within") < event_time)
        ).alias("has_match"),
    )


def _salt_hot_readings(hot: DataFrame) -> DataFrame:
    return deduplicate_readings(
        hot, *_JOIN_KEYS, "event_time", TEMPERATURE, "grid_rows", "grid_columns"
    ).select(
        *(col(name).alias(f"hot_{name}") for name in (*_JOIN_KEYS, "reading_id")),
        _explode_salts("grid_rows").alias("hot_row"),
        _hash_salt("grid_columns").alias("hot_column"),
        col("event_time").alias("hot_at"),
        col(TEMPERATURE).alias("hot_s194"),
    )


def _join_salted(failures: DataFrame, hot: DataFrame) -> DataFrame:
    keys_match = [col(name) == col(f"hot_{name}") for name in _SALTED_JOIN_KEYS]
    in_range = [col("hot_at") >= col("since"), col("hot_at") < col("failed_at")]
    # Force a sort-merge join: size estimates ignore salt replication and could wrongly trigger a broadcast.
    joined = spread_by(failures, *_SALTED_JOIN_KEYS).join(
        hot.hint("merge"), keys_match + in_range, "left"
    )
    keep_unmatched = ~col("has_match").eqNullSafe(True) & (col("column") == 0)
    matches = joined.filter(col("hot_reading_id").isNotNull() | keep_unmatched)
    return matches.select(
        "failure_reading_id",
        "hot_reading_id",
        "serial_number",
        "failed_at",
        "hot_at",
        "hot_s194",
    )


def _hash_salt(salt_count_col: str) -> Column:
    return pmod(xxhash64("reading_id"), col(salt_count_col))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))
