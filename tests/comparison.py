"""Helpers for querying a data directory with DuckDB and comparing the results with Spark's."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from reviewtide.plans.expected import with_views
from reviewtide.sources.inputs import INPUT_SCHEMAS


def connect(data_dir):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch(sql, data_dir):
    return connect(data_dir).sql(with_views(sql)).fetchall()


def assert_matches_sql(df, sql, data_dir, allow_empty=False):
    """Assert that column names, types and rows match the DuckDB result, comparing doubles within a tolerance."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(connect(data_dir).sql(sql).to_arrow_table())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    assert actual.num_rows or allow_empty
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if field.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )


def _sort_table(table):
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    normalized = table.cast(pa.schema(zip(table.column_names, types)))
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])
