"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def fetch(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows(result, expected.fetchall())


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``result`` contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _same(*values) for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"Found {actual_row} in place of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"Unmatched rows: {actual_rows[len(expected_rows) :][:5] or expected_rows[len(actual_rows) :][:5]}"


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
        for value in row
    ]
