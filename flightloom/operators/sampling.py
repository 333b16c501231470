"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, shiftrightunsigned, xxhash64

from flightloom.operators.dedupe import null_safe_join
from flightloom.operators.keys import exclusive_running_sum
from flightloom.session import materialize

_BUCKET_BITS = 18


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `one_in`) rows from each stratum of n rows, adding a `weight` that sums to n.

    Rows with the lowest hashes of the seed and the unique `id_col` are selected, so the sample is
    deterministic across retries. To avoid sorting whole strata, a first pass buckets the hashes by their
    leading bits and finds the cutoff bucket that reaches the sample size. Rows are ranked only within buckets.
    """
    # A large stratum reaches its sample size well before twice the expected cutoff, so later buckets can be merged.
    max_bucket = 2 * 2**_BUCKET_BITS // one_in
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), id_col)).withColumn(
        "_bucket",
        least(shiftrightunsigned("_ticket", 64 - _BUCKET_BITS), lit(max_bucket)),
    )

    buckets = hashed_df.groupBy(*strata, "_bucket").count()
    buckets = buckets.withColumns(
        {
            "_size": F.sum("count").over(Window.partitionBy(*strata)),
            "_before": exclusive_running_sum("count", ["_bucket"], strata),
        }
    ).withColumn("_quota", ceil(col("_size") / one_in))
    remaining_quota = col("_quota") - col("_before")
    cutoffs = buckets.where(remaining_quota.between(1, col("count"))).select(
        *strata,
        col("_bucket").alias("_cutoff"),
        remaining_quota.alias("_places_left"),
        (col("_size") / col("_quota")).alias("weight"),
    )

    candidates = null_safe_join(hashed_df, materialize(cutoffs), strata, "inner").where(
        "_bucket <= _cutoff"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_ticket", id_col)
    )
    sampled_df = candidates.withColumn("_place", row_number).where(
        "_bucket < _cutoff OR _place <= _places_left"
    )
    return sampled_df.select(*df.columns, "weight")
