"""Row-level type casting and null handling. None of these transformations requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from flightloom.schema import Table


def conform_types(df: DataFrame, table: Table) -> DataFrame:
    """Select columns by name in schema order, cast them to the declared types and drop extra columns.

    Missing columns get their declared default. Raises `ValueError` if a missing column has no default.
    """
    df = apply_defaults(df, table)
    missing_columns = set(table.columns) - set(df.columns)
    if missing_columns:
        raise ValueError(
            f"Rows for {table.name} lack the columns {sorted(missing_columns)}"
        )
    return df.selectExpr(
        *(f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in table.fields)
    )


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a declared default. Nulls in existing columns are preserved."""
    existing = set(df.columns)
    missing_fields = [
        field
        for field in table.fields
        if field.default is not None and field.name not in existing
    ]
    return df.withColumns(
        {field.name: lit(field.default).cast(field.type) for field in missing_fields}
    )


def normalize_flags(df: DataFrame, table: Table) -> DataFrame:
    """Fill missing or null flags with their declared default, so an unset flag becomes 0."""
    defaults = {
        field.name: field.default for field in table.fields if field.default is not None
    }
    return apply_defaults(df, table).fillna(defaults)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so it doesn't propagate through sums."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_columns}
    )


def fill_nulls_where(
    df: DataFrame, condition: Column, columns: Iterable[str], value: float
) -> DataFrame:
    """Replace nulls in `columns` with `value`, only in rows that meet `condition`."""
    return df.withColumns(
        {name: coalesce(name, when(condition, value)) for name in columns}
    )
