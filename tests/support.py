"""Helpers for comparing query results in tests."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from starloom.sources.catalog import RAW_COLUMNS

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str):
    """Return a DuckDB relation for a SQL query over the raw tables in `data_dir`."""
    connection = duckdb.connect()
    for name in RAW_COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql)


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(df.collect())
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL query result."""
    expected = run_sql(data_dir, sql)
    types = [
        SPARK_TYPE_NAMES.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} != {expected.columns} {types}"
    assert_rows_equal(df, expected.fetchall())


def collect_by_key(df: DataFrame, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
