"""Split a corpus into shards stratified by source, using only built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
)

from flightloom.llm.frames import (
    ROWS_PER_BUCKET,
    Workspace,
    bucket_count,
    named,
    temp_column_name,
    row_digest,
    running_totals,
    seeded_fraction,
)
from flightloom.session import materialize


def interleave_into_shards(
    df: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    crowd: int = ROWS_PER_BUCKET,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns, both zero-based and contiguous.

    A source's n rows are randomly ordered using the seed, and the row of rank r gets the fraction (r + u) / n, where
    the seeded per-source offset u prevents small sources from clustering. All rows are sorted by fraction and split
    into `num_shards` ranges whose row counts differ by at most one. Every shard, and every range within a shard,
    therefore preserves the source proportions. Only keys are ranked; full rows go through a single shuffle.

    Null is treated as a regular source, and IDs may be null or non-unique. Duplicate rows each get an independent
    random position. Empty input produces empty output, and small inputs may leave some shards empty. The result
    does not depend on input partitioning. A row with more than `crowd` copies is a hot key and is spread across
    multiple tasks, which adds a second shuffle of the rows but does not affect the result.
    """
    if min(num_shards, crowd) < 1:
        raise ValueError("shards and crowd must be positive")
    key = temp_column_name()
    assignment = temp_column_name()
    source, row_id = (
        named(column).cast("string") for column in (source_column, id_column)
    )
    keyed = df.withColumn(
        key,
        struct(source.alias("source"), row_id.alias("id"), row_digest(df).alias("row")),
    )
    with Workspace(df.sparkSession) as workspace:
        key_counts, num_hot_keys = workspace.counted_table(
            keyed.groupBy(col(key).alias("key")).count(), col("count") > crowd
        )
        total_rows = key_counts.agg(F.sum("count")).first()[0] or 1
        copies = _explode_copies(
            key_counts, total_rows, crowd if num_hot_keys else None
        )
        assignments = materialize(
            _assign_shard_slots(workspace, copies, total_rows, num_shards, seed)
        ).toDF(key, assignment)
    deduped = keyed.dropDuplicates([key])
    # Materializing makes this side of the join a plain scan, which lets Spark split skewed assignment partitions.
    joined = (materialize(deduped) if num_hot_keys else deduped).join(assignments, key)
    return joined.withColumns(
        {name: col(assignment)[name] for name in ("shard", "slot")}
    ).drop(key, assignment)


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows in slot order to `shard=S/part=P` partitions. Large shards are written by multiple tasks."""
    parts = df.withColumn("part", expr(f"slot div {rows_per_file:d}")).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _explode_copies(
    key_counts: DataFrame, total_rows: int, chunk_size: int | None
) -> DataFrame:
    """Explode each key into `count` (`key`, `copy`) rows, optionally spread across tasks in chunks of `chunk_size`."""
    first, last = lit(1), col("count")
    if chunk_size:
        key_counts = key_counts.withColumn(
            "first", explode(sequence(first, last, lit(chunk_size)))
        )
        key_counts = key_counts.repartition(
            bucket_count(key_counts.sparkSession, total_rows), "key", "first"
        )
        first = col("first")
        last = least(last, col("first") + chunk_size - 1)
    return key_counts.select("key", explode(sequence(first, last)).alias("copy"))


def _assign_shard_slots(
    workspace: Workspace, copies: DataFrame, total_rows: int, num_shards: int, seed: int
) -> DataFrame:
    """Return the `key` and a (`shard`, `slot`) struct for each of the `total_rows` rows in `copies`."""
    num_buckets = bucket_count(copies.sparkSession, total_rows)
    unit_amount = lit(1).alias("amount")
    sort_key = seeded_fraction(
        seed, coalesce("key.id", col("key.row").cast("string")), col("copy")
    )
    randomized = copies.select(
        "*", col("key.source").alias("group"), sort_key.alias("fraction"), unit_amount
    )
    ranked, source_sizes = running_totals(randomized, num_buckets, "key", "copy")

    source_sizes = source_sizes.withColumnRenamed("group", "source")
    ranked = ranked.join(source_sizes, col("group").eqNullSafe(col("source")))
    fraction = (
        (col("before") + seeded_fraction(seed, col("source"))) / col("total")
    ).alias("fraction")
    key_fractions = workspace.table(
        ranked.select("key", lit(0).alias("group"), fraction, unit_amount)
    )
    interleaved, _ = running_totals(key_fractions, num_buckets, "key")
    return interleaved.select(
        "key", _to_shard_slot(col("before"), total_rows, num_shards)
    )


def _to_shard_slot(position: Column, total_rows: int, num_shards: int) -> Column:
    shard = call_function("div", position * num_shards, lit(total_rows))
    shard_start = call_function(
        "div", shard * total_rows + num_shards - 1, lit(num_shards)
    )
    return struct(
        shard.cast("int").alias("shard"), (position - shard_start).alias("slot")
    )
