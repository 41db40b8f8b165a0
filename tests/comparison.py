"""Compare Spark results with DuckDB's."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOLERANCE = 2e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _in_order(actual)
    expected = _in_order(expected)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def _in_order(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    if pa.types.is_timestamp(actual.type):
        actual = actual.cast(pa.timestamp("us"))
    assert actual.type == expected.type, name
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-12, atol=TOLERANCE, err_msg=name
        )
    else:
        assert actual.equals(expected), name
