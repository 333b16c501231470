"""Helpers for comparing Spark results against DuckDB on the same input tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flightloom.specs import with_definitions


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table)).create_view(table.stem)
        return conn.sql(sql).to_arrow_table()


def read_relation(name: str, data_dir: str) -> pd.DataFrame:
    """Read an input table or a shared SQL definition into a pandas DataFrame."""
    return run_sql(with_definitions(f"SELECT * FROM {name}"), data_dir).to_pandas()


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_same_value, ours, theirs)), f"{ours} != {theirs}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _same_value(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
