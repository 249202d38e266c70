"""Helpers for comparing a DataFrame with another DataFrame or a DuckDB query result."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sort_fields = [field for field in actual.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = (
        _sort_by_list_columns(table).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in actual.schema.names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        assert actual_col.is_null() == expected_col.is_null(), name
        if pa.types.is_list(actual_col.type):
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            actual_col, expected_col = (
                col.to_numpy(zero_copy_only=False) for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


def _sort_by_list_columns(table: pa.Table) -> pa.Table:
    """Sort rows by the string form of their list columns, since Arrow cannot sort by lists."""
    list_columns = [
        column.to_pylist() for column in table.columns if pa.types.is_list(column.type)
    ]
    return (
        table.take(np.argsort([str(row) for row in zip(*list_columns)]))
        if list_columns
        else table
    )
