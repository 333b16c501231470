"""Table-level queries built on the LLM data operators. Each query takes a SparkSession and the tables' base path."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from flightloom.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sharding,
)
from flightloom.llm.frames import covered_length, text_of
from flightloom.llm.warc import WebArchive
from flightloom.session import materialize, new_scratch_location

SOURCE_WEIGHTS = mixing.repeating_weights(5, 2, 1)
SHARDS = 16
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def sql_of(name: str) -> str:
    """Load the reference DuckDB SQL for a query. Tests compare its output with the Spark result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 20% of documents excluded from model training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a quality model trained on the non-holdout labels."""
    docs = read_table(spark, location, "documents")
    model = quality.fit_quality_model(
        docs, read_table(spark, location, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def repeated_spans(spark: SparkSession, location: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return repeats.remove_repeats(read_table(spark, location, "documents"), 400).select(
        "doc_id",
        octet_length(text_of("text")).cast("bigint").alias("n_bytes"),
        covered_length(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using similarity >= 0.8 over four-word shingles."""
    forest = near_duplicates.LSHForest(shingle_words=4, threshold=0.8)
    return near_duplicates.find_near_duplicates(
        read_table(spark, location, "documents"), forest
    ).drop("key")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    docs = read_table(spark, location, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("words"))
    )
    mixed = mixing.mix_sources(
        word_counts, SOURCE_WEIGHTS, shards=SHARDS, size=col("words")
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def identified_languages(spark: SparkSession, location: str) -> DataFrame:
    """Identify the language of every document and page with a model trained on the non-holdout documents.

    Pages use their markup and URL as additional features. Documents use their source in place of a host.
    """
    docs = read_table(spark, location, "documents")
    pages = read_table(spark, location, "pages")
    html = col("html")
    model = language.fit_language_model(docs.where(~is_held_out()))
    texts = docs.select("doc_id", "text", col("source").alias("address")).unionByName(
        pages.select(
            "page_id",
            language.visible_text(html).alias("text"),
            col("url").alias("address"),
            language.declared_language(html).alias("declared"),
        ),
        allowMissingColumns=True,
    )
    feature_columns = {name: col(name) for name in ("text", "address", "declared")}
    predictions = language.identify_languages(
        texts, model, ["doc_id", "page_id"], **feature_columns
    )
    return predictions.withColumn("held_out", coalesce(is_held_out(), lit(True)))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages, look up their URLs in the index, and return metadata for the matching records."""
    pages = read_table(spark, location, "pages")
    archive = WebArchive(spark, new_scratch_location(spark, "archive"))
    archive.write(pages)
    records = archive.read_records(archive.index.lookup(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document a shard and slot across `SHARDS` shards, balanced by row count and stratified by source."""
    text_bytes = text_of("text").cast("binary")
    docs = read_table(spark, location, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.interleave_into_shards(materialize(docs), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize the matched items."""
    docs = read_table(spark, location, "documents")
    benchmark = read_table(spark, location, "benchmark")
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
