"""Duplicate detection and deduplication. Null keys compare as equal.

Every operator applies a map-side reduction before the shuffle, so even a heavily skewed key sends only
one row per task to its reducer. Wide rows go through a join first, where Spark splits skewed keys
across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, xxhash64


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, which must have no ties between distinct rows."""
    # Spark plans a filter on the first row number as a WindowGroupLimit on both sides of the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def dedupe_with_counts(
    df: DataFrame, keys: Sequence[str], order_col: str, wide: bool = False
) -> DataFrame:
    """Keep the row with the lowest unique `order_col` value per key, and add the key's row count as `copies`.

    Each column is aggregated separately, so Spark can prune unused ones. If only numeric columns remain,
    no sort is needed, which makes this faster than `dedupe_keep_first`.

    Set `wide` when sorting full rows would exhaust task memory. The input is then read twice: key hashes are counted
    first, and only rows that share a hash are compared. The remaining rows are unique and pass through unbuffered.
    """
    if wide:
        hash_counts = df.groupBy(xxhash64(*keys).alias("_hash")).count()
        dup_hashes = (
            hash_counts.where(col("count") > 1).select("_hash").hint("shuffle_hash")
        )
        same_hash = xxhash64(*keys) == col("_hash")
        unique_df = df.join(dup_hashes, same_hash, "left_anti").withColumn(
            "copies", lit(1).cast("bigint")
        )
        return dedupe_with_counts(
            df.join(dup_hashes, same_hash, "left_semi"), keys, order_col
        ).unionByName(unique_df)
    first_values = (
        expr(f"min_by(`{name}`, `{order_col}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*first_values, count("*").alias("copies"))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the number of duplicate keys and the number of rows deduplication would remove."""
    extra_rows = col("count") - 1
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            count_if(extra_rows > 0).alias("repeated_keys"),
            coalesce(F.sum(extra_rows), lit(0)).alias("surplus_rows"),
        )
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Summarize each duplicate key: first and last `order_col` value, extra row count and distinct version count."""
    versions = df.groupBy(*(name for name in df.columns if name != order_col)).agg(
        F.min(order_col).alias("_first"),
        F.max(order_col).alias("_last"),
        count("*").alias("_copies"),
    )
    groups = versions.groupBy(*keys).agg(
        F.min("_first").alias(f"kept_{order_col}"),
        F.max("_last").alias(f"last_{order_col}"),
        (F.sum("_copies") - 1).alias("surplus_rows"),
        count("*").alias("versions"),
    )
    return groups.where(col("surplus_rows") > 0)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, as in deduplication. The key columns come from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
