"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(df, sql: str, folder) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    with connect_duckdb(folder) as connection:
        reference = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in reference.types
        ]
        assert df.dtypes == list(zip(reference.columns, expected_types))
        actual = collect_sorted_rows(df)
        expected = _sort_rows(reference.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
