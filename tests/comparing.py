"""Assertions that compare Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "decimal(20,2)": "DECIMAL(20,2)",
}


def database(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return [non_float_keys, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        is_equal = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"{actual_row}, expected {expected_row}"


def assert_matches_sql(actual: DataFrame, source_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    with database(source_dir) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        expected_rows = expected.fetchall()
    assert_rows_equal(actual, expected_rows)
    return len(expected_rows)
