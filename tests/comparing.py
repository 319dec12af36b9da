"""Helpers for comparing Spark results with expected rows, DuckDB queries and report files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.sources.tables import SCHEMAS


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to about nine decimal places."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (result.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, query: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that the column names, column types and rows match the result of a DuckDB query."""
    expected = connect_duckdb(data_dir, tables).sql(query).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_rows_equal(result, zip(*expected.to_pydict().values()))


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in tables:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_report(folder: Path) -> str:
    """Concatenate a report's part files in file name order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(folder.glob("part-*"))
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not _has_float(value)]
    return non_floats, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _has_float(value: object) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_has_float, value))
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
