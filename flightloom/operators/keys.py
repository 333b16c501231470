"""Surrogate key generation. Keys are dense, ordered and deterministic across partitioning and recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

# A block spans 2^14 values of the ordering column, and a superblock (`_stretch`) spans 2^25 blocks. A task
# therefore processes at most 2^25 counts, even when ids cover the full 64-bit range.
BLOCK_BITS = 14
STRETCH_BITS = 25


def assign_dimension_keys(
    members: DataFrame, order_by: Sequence[str], key: str
) -> DataFrame:
    """Assign sequential surrogate keys from 1 to dimension members, sorted by `order_by`.

    The sort runs in a single task, which suits code lists and calendars. Use `assign_fact_keys`
    for tables that grow with the data.
    """
    return members.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(key), "*"
    )


def extend_dimension(
    dimension: DataFrame, members: DataFrame, natural_key: Sequence[str], key: str
) -> DataFrame:
    """Append new members to a dimension, with keys following the current maximum. Existing rows are unchanged."""
    new_members = assign_dimension_keys(
        members.join(dimension, list(natural_key), "left_anti"), natural_key, key
    )
    max_key = dimension.select(coalesce(F.max(key), lit(0))).scalar()
    return dimension.unionByName(new_members.withColumn(key, col(key) + max_key))


def assign_fact_keys(
    df: DataFrame, order_col: str, key: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys from `after` + 1 to a table of any size, sorted by the unique integer `order_col`.

    `df` is read twice, once to count and once to assign keys, so materialize it if it is expensive to compute.
    """
    numbered_df = number_in_blocks(
        df, order_col, block_offsets(df, order_col).select("_block", "_offset"), key
    )
    return numbered_df.withColumn(key, col(key) + after)


def block_offsets(
    df: DataFrame, order_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the offset of each block of `order_col` values: the number of preceding rows in its `within` group.

    Also returns `rows_in_earlier_groups`, for numbering consecutively across the ordered groups.
    Prefix sums are computed at two levels, within each superblock and then across superblocks, so no
    single task has to process every block.
    """
    super_keys = [*within, "_stretch"]
    blocks = df.groupBy(*within, _block_of(order_col)).count()
    blocks = blocks.withColumn("_stretch", shiftright("_block", STRETCH_BITS))
    in_group = exclusive_running_sum("count", ["_stretch"], within)
    overall = exclusive_running_sum("count", super_keys)
    sums = blocks.groupBy(super_keys).agg(F.sum("count").alias("count"))
    sums = sums.select(
        *super_keys,
        in_group.alias("_base"),
        (overall - in_group).alias("rows_in_earlier_groups"),
    )
    blocks = blocks.withColumn(
        "_inside", exclusive_running_sum("count", ["_block"], super_keys)
    ).join(sums, super_keys)
    return blocks.selectExpr(
        *within, "_block", "_base + _inside AS _offset", "rows_in_earlier_groups"
    )


def number_in_blocks(
    df: DataFrame,
    order_col: str,
    offsets: DataFrame,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign row numbers from 1 in each `within` group, using precomputed `block_offsets`.

    `order_col` is unique, so block size is bounded and a large group is distributed across many tasks.
    The join with `offsets` reuses the window's partitioning and passes through any extra columns.
    """
    block_keys = [*within, "_block"]
    row_number = F.row_number().over(Window.partitionBy(*block_keys).orderBy(order_col))
    numbered_df = (
        df.select("*", _block_of(order_col))
        .withColumn(output_col, row_number)
        .join(offsets, block_keys)
    )
    return numbered_df.withColumn(output_col, col("_offset") + col(output_col)).drop(
        "_block", "_offset"
    )


def exclusive_running_sum(
    value_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Sum `value_col` over the preceding rows in the group. Intended for pre-aggregated counts."""
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _block_of(order_col: str) -> Column:
    # Joins infer no null filters on a non-nullable block id, so Spark can compute the counts once and reuse them.
    return shiftright(coalesce(order_col, lit(0)).cast("bigint"), BLOCK_BITS).alias(
        "_block"
    )
