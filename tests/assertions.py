"""Helpers for comparing Spark results with DuckDB results on the same Parquet files."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.datasets import SCHEMAS


def run_sql(query: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a query in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as text, by default with the columns and filters of each scan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    actual = actual_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    # Sort by float columns last, so rounding errors cannot reorder rows that differ elsewhere.
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        left = actual[field.name]
        right = expected[field.name]
        assert left.is_null().equals(right.is_null()), field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(
                left.drop_null(), right.drop_null(), err_msg=field.name
            )
