"""Helpers for comparing results against DuckDB and against each other."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.sources.tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-8

Rows = DataFrame | pa.Table | Iterable[tuple]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(result: Rows) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert rows match in any order, within float tolerance. Check schemas if both are tables."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        schemas = [
            list(zip(table.schema.names, table.schema.types))
            for table in (actual, expected)
        ]
        assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"

    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} instead of {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, (int, float))):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
    )


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that handles nulls and NaN and ignores floating-point rounding error."""
    return [
        (
            (0,)
            if value is None
            else (
                (2,)
                if value != value
                else (1, round(value, 7) if isinstance(value, float) else value)
            )
        )
        for value in row
    ]
