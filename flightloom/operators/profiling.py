"""Data profiling. Per-column profiles need a single scan, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flightloom.functions.numbers import percent_of
from flightloom.operators.cleaning import nan_to_null

# 2^14 registers give distinct count estimates a standard error of 0.8%.
_HLL_PRECISION = 14


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in other queries."""
    return df.select(count("*")).scalar()


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with `table_name` and `row_count`."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `total_rows`, `missing_count` and `missing_share` for each `by` group and column.

    Both null and NaN count as missing. Also works on streaming DataFrames, as a running aggregate.
    """
    non_null_counts = _aggregate_per_column(
        nan_to_null(df), columns, by, {"present_count": count}
    )
    missing_count = col("total_rows") - col("present_count")
    return non_null_counts.select(
        *by,
        "column_name",
        "total_rows",
        missing_count.alias("missing_count"),
        try_divide(missing_count, "total_rows").alias("missing_share"),
    )


def missing_columns_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report columns with at least one missing value, even if the percentage rounds to 0.00."""
    missing_percent = percent_of(col("missing_count"), col("total_rows")).alias(
        "missing_percent"
    )
    incomplete = null_profile(df, columns).where(col("missing_count") > 0)
    return incomplete.select(
        "column_name", "missing_count", missing_percent, "total_rows"
    )


def cardinality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null `present_count` and a `distinct_estimate` from a fixed-size sketch."""
    hashed_df = df.select(*(value_hash(col(name)).alias(name) for name in columns))
    metrics = {
        "present_count": count,
        "distinct_estimate": lambda hashes: hll_sketch_estimate(hll_sketch(hashes)),
    }
    return _aggregate_per_column(hashed_df, columns, (), metrics).drop("total_rows")


def dependency_profile(df: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Measure the functional dependency `determinant` -> `dependent` for each ordered pair of attributes.

    Values are compared as strings, ignoring rows where either is null. `violating_rows` is the minimum number of
    rows to remove for the dependency to hold. Each value pair is counted once and reused for both directions.

    Each attribute pair is scanned by separate tasks that read only its columns and hold at most one count per row,
    regardless of the number of attributes. `df` is read once per pair, so materialize it if it is expensive to compute.
    """
    names = list(attributes)

    def select_pair(left: int, right: int) -> DataFrame:
        pair_df = df.select(
            lit(left),
            lit(right),
            *(attributes[names[i]].cast("string") for i in (left, right)),
        )
        return pair_df.toDF("one", "other", "value", "other_value")

    pairs_df = union_all(
        select_pair(*pair) for pair in combinations(range(len(names)), 2)
    )
    # A null filter would be pushed below the projection, evaluating the attribute expressions twice.
    counts = (
        pairs_df.groupBy(pairs_df.columns)
        .agg(expr("count(value, other_value) AS count"))
        .where("count > 0")
    )
    stack_expr = (
        "stack(2, one, other, value, other, one, other_value) AS (one, other, value)"
    )
    directed = counts.selectExpr(stack_expr, "count")
    stats = directed.groupBy("one", "other", "value").agg(
        F.sum("count").alias("rows"), F.max("count").alias("most")
    )

    # Placeholder rows keep attribute pairs in the result even when they have no comparable values.
    all_pairs = explode(
        lit([list(pair) for pair in permutations(range(len(names)), 2)])
    )
    all_pairs = (
        df.sparkSession.range(1)
        .select(all_pairs)
        .selectExpr("col[0] AS one", "col[1] AS other")
    )
    name_columns = lit(names)[col("one")].alias("determinant"), lit(names)[
        col("other")
    ].alias("dependent")
    return (
        stats.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*name_columns)
        .agg(
            expr("coalesce(sum(rows), 0) AS rows_compared"),
            expr("count(rows) AS determinant_values"),
            expr("count_if(rows > most) AS conflicting_values"),
            expr("coalesce(sum(rows - most), 0) AS violating_rows"),
        )
    )


def value_hash(value: Column) -> Column:
    """Hash non-null values for use in sketches, which otherwise reject doubles and ignore empty strings."""
    return when(value.isNotNull(), xxhash64(value))


def hll_sketch(hashes: Column) -> Column:
    """Aggregate distinct non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(hashes, _HLL_PRECISION)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    metrics: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            *(
                aggregate(col(name)).alias(metric)
                for metric, aggregate in metrics.items()
            ),
        )
        for name in columns
    ]
    wide_df = df.groupBy(*by).agg(
        count("*").alias("total_rows"), array(*column_structs).alias("_columns")
    )
    return wide_df.select(*by, "total_rows", inline("_columns"))
