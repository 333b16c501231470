"""DataFrame helpers shared across operators, using only built-in Spark expressions."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from flightloom.operators.keys import exclusive_running_sum
from flightloom.session import materialize, temporary_table

ROWS_PER_BUCKET = 50_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and a running task holds several copies of its batch off-heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, "2m")


class Workspace(ExitStack):
    """Context manager that keeps an operator's intermediate tables in shared storage until exit.

    Once a step's table is written, its shuffle files are no longer needed, even if an executor is lost.
    Eager shuffle cleanup is therefore enabled, so peak disk usage is that of the largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self.spark = spark

    def __enter__(self) -> Workspace:
        limit_arrow_batches(self.spark)
        self.callback(
            self.spark.conf.set, _SHUFFLE_CLEANUP, self.spark.conf.get(_SHUFFLE_CLEANUP)
        )
        self.spark.conf.set(_SHUFFLE_CLEANUP, "true")
        return self

    def table(self, df: DataFrame) -> DataFrame:
        return self.enter_context(temporary_table(df))

    def counted_table(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Write a temporary table and return it with the number of rows matching `where`, counted during the write."""
        observation = Observation()
        row_count = count_if(lit(True) if where is None else where).alias("rows")
        table = self.table(df.observe(observation, row_count))
        return table, observation.get.get("rows", 0)


def named(column: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")


def text_of(column: str) -> Column:
    return coalesce(named(column).cast("string"), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a short, non-null join key. The text hash distinguishes rows with duplicate or null ids."""
    return concat_ws(
        ":",
        named(id_column).cast("string"),
        conv(xxhash64(text_of(text_column)), 10, 36),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Project `docs` to `id`, `key` and `text` columns."""
    columns = named(id_column), row_key(id_column, text_column), text_of(text_column)
    return docs.select(*columns).toDF("id", "key", "text")


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` on `key` and add `build_columns(result)`, where the result struct is null if unmatched."""
    key_column = temp_column_name()
    result_column = temp_column_name()
    result_structs = results.select(
        col("key").alias(key_column),
        struct(*results.drop("key").columns).alias(result_column),
    )
    joined = df.withColumn(key_column, key).join(result_structs, key_column, "left")
    return joined.withColumns(build_columns(col(result_column))).drop(
        key_column, result_column
    )


def exclude_keys(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose `key` appears in `excluded`, using a left anti join."""
    key_column = temp_column_name()
    return (
        df.withColumn(key_column, key)
        .join(excluded.select(col("key").alias(key_column)), key_column, "left_anti")
        .drop(key_column)
    )


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `row` struct of input columns and append `extra_columns`, which replace fields of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *extra_columns
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def row_digest(df: DataFrame) -> Column:
    """Hash all columns, for use as a deterministic tiebreaker when sorting."""
    values = [named(column).cast("string") for column in df.columns]
    return xxhash64(*(part for value in values for part in (value.isNull(), value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def seeded_fraction(seed: int, *values: Column) -> Column:
    """Hash the seed and values to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def bucket_count(spark: SparkSession, num_rows: int) -> int:
    """Return a bucket count that keeps buckets small and gives each shuffle partition several."""
    return max(
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_rows / ROWS_PER_BUCKET),
    )


def running_totals(
    df: DataFrame, num_buckets: int, *tiebreakers: str
) -> tuple[DataFrame, DataFrame]:
    """Add `before`, the exclusive running sum of `amount` within each `group`.

    Rows are ordered by `fraction`, which must be uniformly distributed over [0, 1), and then by `tiebreakers`.
    Each bucket of fractions is summed independently and offset by the totals of the preceding buckets, so groups
    can be arbitrarily skewed. The second DataFrame returned holds each group's `total`.
    """
    df = df.withColumn("bucket", floor(col("fraction") * num_buckets))
    bucket_totals = materialize(
        df.groupBy("group", "bucket").agg(F.sum("amount").alias("total"))
    )
    bucket_key = struct("group", "bucket").alias("cell")
    offsets = bucket_totals.select(
        bucket_key,
        exclusive_running_sum("total", ["bucket"], ["group"]).alias("offset"),
    )
    running_window = (
        Window.partitionBy("cell")
        .orderBy("fraction", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = df.select("*", bucket_key).withColumn(
        "before", F.sum("amount").over(running_window) - col("amount")
    )
    running_sums = running_sums.join(offsets, "cell").withColumn(
        "before", col("before") + col("offset")
    )
    return running_sums.drop("cell", "bucket", "offset"), bucket_totals.groupBy(
        "group"
    ).agg(F.sum("total").alias("total"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open (`start`, `end`) spans into a sorted array. Null is treated as empty."""
    spans = coalesce(spans, array().cast("array<struct<start: bigint, end: bigint>>"))

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With both arrays sorted, there is a gap wherever a start is greater than the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans["start"]),
        lambda starts: let(
            sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
