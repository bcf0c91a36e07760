"""Helpers for comparing Spark results with DuckDB SQL over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.sources.inputs import INPUT_SCHEMAS, input_path


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    if pa.types.is_list(data_type):
        return pa.list_(data_type.value_type)
    return data_type


def _normalize_table(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return _normalize_table(connection.sql(sql).to_arrow_table())


def _table(result: DataFrame | pa.Table) -> pa.Table:
    return _normalize_table(
        result.toArrow() if isinstance(result, DataFrame) else result
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries with naive UTC timestamps."""
    return _table(result).to_pylist()


def _sort_key(row: tuple) -> list:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return [non_float_values, [value for value in row if isinstance(value, float)]]


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        zip(*(column.to_pylist() for column in _table(result).columns)), key=_sort_key
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match `expected` in any order, within floating-point tolerance."""
    actual_rows = to_sorted_tuples(result)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query."""
    actual = _normalize_table(result.toArrow())
    expected = run_sql(sql, data_dir)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows(actual, to_sorted_tuples(expected))
