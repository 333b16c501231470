"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Each result is
materialized to shared storage, so losing an executor never recomputes an earlier stage. All stages accept
nulls in any column, duplicate rows, extra columns and empty tables, as documented by their operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from flightloom.llm import decontamination, language, mixing, near_duplicates, sharding
from flightloom.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from flightloom.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or aren't confidently classified as one of the languages in `lang`.

    `lang` is both the training label and the declared language, and `source` is used as the host.
    """
    model = language.fit_language_model(docs)
    return language.filter_accepted_languages(
        docs, model, text=col("text"), address=col("source"), declared=col("lang")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity of at least 0.8), keeping the lowest ID in each group."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.LSHForest(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to three times) whole documents to match the source weights by word count."""
    packed = docs.select(
        "doc_id",
        "source",
        mixing.word_count().alias("words"),
        struct("*").alias("document"),
    )
    mixed = mixing.mix_sources(packed, SOURCE_WEIGHTS, shards=SHARDS, size=col("words"))
    return mixing.select_mixed_documents(mixed).select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and a `slot` to every row, including duplicates, so each shard reflects the full mixture."""
    return sharding.interleave_into_shards(docs, SHARDS, seed=1)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
