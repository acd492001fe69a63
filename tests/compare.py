"""Assertions for comparing Spark results with DuckDB reference queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from centavo.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``result_df`` has the same columns and rows as ``sql`` returns in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that both inputs contain the same rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = [_normalize_value(row) for row in actual], [
        _normalize_value(row) for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for ours, theirs in zip(actual, expected):
        assert _values_match(ours, theirs), f"{ours} != {theirs}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, (list, tuple)):
        return value
    return tuple(map(_normalize_value, value))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, tuple) and isinstance(theirs, tuple):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs
