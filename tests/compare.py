"""Helpers for comparing Spark results against SQL definitions evaluated in DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadmill.definitions import sql_for
from threadmill.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def reference_rows(data_dir: str, name: str) -> list[dict]:
    """Evaluate the named SQL definition in DuckDB and return its rows."""
    return run_sql(data_dir, sql_for(name)).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type) or pa.types.is_large_list(arrow_type):
        return f"list of {_type_name(arrow_type.value_type)}"
    return str(arrow_type).removeprefix("large_").split("[")[0]


def _split_exact_and_float_values(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Return one (repr of non-double values, list of doubles) pair per row, in sorted order."""
    exact_cols, float_cols = [], []
    for column in table.columns:
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        (float_cols if pa.types.is_float64(column.type) else exact_cols).append(
            values.to_pylist()
        )
    float_rows = (
        np.array(float_cols, dtype=float)
        .reshape(len(float_cols), len(table))
        .T.tolist()
    )
    return sorted(zip(map(repr, zip(*exact_cols)), float_rows))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        _split_exact_and_float_values(actual), _split_exact_and_float_values(expected)
    ):
        assert row[0] == expected_row[0], (row[0], expected_row[0])
        if row[1] != expected_row[1]:
            np.testing.assert_allclose(
                row[1], expected_row[1], rtol=1e-12, atol=1e-12, err_msg=row[0]
            )


def assert_matches_definition(
    result: pa.Table | DataFrame, data_dir: str, name: str
) -> None:
    assert_same_rows(result, run_sql(data_dir, sql_for(name)))
