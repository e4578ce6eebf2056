"""Helpers for normalizing and comparing Spark and DuckDB results."""

import duckdb
import pyarrow as pa
import pytest

from wedgework.sources.tables import SCHEMAS


def to_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps as microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(sql))


def assert_matches_sql(result, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert result.schema.names == expected.column_names
    assert_same_rows(to_sorted_rows(result), to_sorted_rows(expected))


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
