"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbflow.sources.dataset import TABLE_SCHEMAS, get_table_path

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each of the given tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(get_table_path(data_dir, name))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def _sort_key(row: tuple) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_floats),
        repr([round(value, 6) for value in row if isinstance(value, float)]),
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that the rows match: doubles within a 1e-9 tolerance, all other values exactly."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    columns = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
    expected = [(name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in columns]
    assert result_df.dtypes == expected, f"{result_df.dtypes} != {expected}"
    assert_same_rows(result_df.collect(), cursor.fetchall(), ordered)
