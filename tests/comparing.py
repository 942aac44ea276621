"""Helpers for comparing Spark DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.made_up_tables import SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = zip(
            result.columns, [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes]
        )
        return list(columns), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return _sort_rows(tuple(row) for row in df.collect())


def collect_as_strings(df: DataFrame, *columns: str) -> list[tuple]:
    """Cast the given columns to strings and collect them with `collect_sorted_rows`."""
    return collect_sorted_rows(
        df.select(*[df[name].cast("string") for name in columns])
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, with a small float tolerance."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    _assert_same_rows(collect_sorted_rows(df), _sort_rows(expected_rows))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes, f"{actual.dtypes} != {expected.dtypes}"
    _assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:2]}\n"
        f"{missing.total()} missing rows, such as {list(missing)[:2]}"
    )


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(map(_values_match, actual, expected))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
