"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.sources.tables import SCHEMAS


def to_sorted_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(_normalize_value, table), key=_sort_key)


def assert_same_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return True, tuple(map(_sort_key, value))
    return value is not None, round(value, 5) if isinstance(value, float) else value


def _is_close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
    return a == b
