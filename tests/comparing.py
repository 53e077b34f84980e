"""Assertion helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=_sort_key)


def assert_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        (
            collect_rows(data)
            if isinstance(data, DataFrame)
            else sorted(data, key=_sort_key)
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB on the same input tables."""
    with _connect(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_rows(df, result.fetchall())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with _connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _connect(data_dir: str):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[str]:
    return [_to_sort_string(value) for value in row]


def _to_sort_string(value) -> str:
    if isinstance(value, float) and math.isfinite(value):
        value = float(f"{value:.8g}")
        return repr(int(value) if value.is_integer() else value)
    return repr(value)
