"""Helpers for comparing a DataFrame with expected rows or a DuckDB query over the same files."""

import datetime
import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def connect_duckdb(root: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with one view per Parquet file in ``root``."""
    connection = duckdb.connect()
    for path in Path(root).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def list_data_files(*path_parts: str) -> set[Path]:
    """List the Parquet files under a directory, recursively.

    Spark gives every output file a unique name, so an unchanged set means that nothing was rewritten.
    """
    return {path for path in Path(*path_parts).rglob("*.parquet") if path.is_file()}


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual_rows = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            is_equal
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} against {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(
    result: DataFrame, sql: str, root: str, json_column: str | None = None
) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query.

    If given, ``json_column`` is canonicalized before comparison.
    """
    expected = connect_duckdb(root).sql(sql).to_arrow_table()
    assert result.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    tables = [result.toArrow(), expected]
    if json_column:
        tables = [_with_canonical_json(table, json_column) for table in tables]
    has_float32 = any(dtype == "float" for _, dtype in result.dtypes)
    assert_rows_equal(*map(rows_of, tables), tolerance=1e-6 if has_float32 else 1e-9)


def _with_canonical_json(table: pa.Table, column_name: str) -> pa.Table:
    def canonicalize(text: str | None) -> str | None:
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except (TypeError, ValueError):
            return text

    canonical_json = pa.array(
        map(canonicalize, table[column_name].to_pylist()), pa.string()
    )
    return table.set_column(
        table.schema.get_field_index(column_name), column_name, canonical_json
    )


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
