"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from platterwatch.plans.sql import load_statement

TABLES = (
    "disk_readings",
    "csv_lines",
    "raw_messages",
    "clean_messages",
    "result_messages",
    "published_results",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each table's Parquet file or directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_statement(name: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(load_statement(name)))


def assert_matches_statement(result_df: DataFrame, name: str, data_dir: str) -> int:
    return assert_same_rows(result_df.toArrow(), run_statement(name, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    actual, expected = _normalise_timestamps(actual), _normalise_timestamps(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _normalise_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to UTC so that comparisons do not depend on the session time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
