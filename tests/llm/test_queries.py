"""Validate queries on the sample tables against SQL, brute-force results or held-out labels."""

from __future__ import annotations

import base64
import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

from flightloom.llm import queries
from tests.compare import assert_same_result
from tests.llm import test_repeats
from tests.llm.corpus import tokenize


def read_input_table(sample_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/{name}.parquet")


def join_documents(result_df, sample_dir: str) -> pd.DataFrame:
    docs_pdf = read_input_table(sample_dir, "documents")
    joined_pdf = docs_pdf.merge(
        result_df.drop("source").where("doc_id IS NOT NULL").toPandas(),
        on="doc_id",
        validate="1:1",
    )
    assert len(joined_pdf) == len(docs_pdf)
    return joined_pdf


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.sql_of(query.__name__))
        assert_same_result(query(spark, sample_dir), expected.to_arrow_table())


def test_predicts_quality_of_held_out_documents(spark, sample_dir):
    scored_pdf = join_documents(queries.quality_scores(spark, sample_dir), sample_dir)
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_input_table(sample_dir, "labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_repeated_spans_match_brute_force(spark, sample_dir):
    result_pdf = join_documents(queries.repeated_spans(spark, sample_dir), sample_dir)
    for row, (spans, retained_bytes) in zip(
        result_pdf.itertuples(),
        test_repeats.brute_force_remove_repeats(result_pdf.text.tolist(), 400),
    ):
        assert (row.n_bytes - row.n_removed, row.n_spans) == (
            len(retained_bytes),
            len(spans),
        )
        assert row.kept_sha256 == hashlib.sha256(retained_bytes).hexdigest()


def test_source_mix_meets_token_targets(spark, sample_dir):
    mix_pdf = join_documents(queries.source_mix(spark, sample_dir), sample_dir)
    assert mix_pdf["size"].tolist() == [len(tokenize(text)) for text in mix_pdf.text]
    sources_pdf = mix_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert sources_pdf.taken.tolist() == pytest.approx(
        sources_pdf.target.tolist(), rel=0.005
    )


def test_identifies_language_of_held_out_documents_and_pages(spark, sample_dir):
    predictions_df = queries.identified_languages(spark, sample_dir)
    docs_pdf = join_documents(predictions_df, sample_dir)
    assert (docs_pdf.language == docs_pdf.lang)[
        docs_pdf.held_out
    ].mean() >= 0.98 and docs_pdf.accepted.mean() >= 0.98
    pages_pdf = read_input_table(sample_dir, "pages").merge(
        predictions_df.where("page_id IS NOT NULL").toPandas(), "left", "page_id"
    )
    assert (pages_pdf.language == pages_pdf.url.str.split("/").str[3]).mean() >= 0.97


def test_archived_pages_have_expected_payload_digests(spark, sample_dir):
    pages_pdf = read_input_table(sample_dir, "pages").merge(
        queries.archived_pages(spark, sample_dir).toPandas(), "left", "page_id"
    )
    digests = [
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        for html in pages_pdf.html
    ]
    assert pages_pdf.page_id.is_unique and pages_pdf.payload_digest.tolist() == digests


def test_shards_are_balanced_by_row_count_and_source(spark, sample_dir):
    sharded_pdf = join_documents(queries.document_shards(spark, sample_dir), sample_dir)
    assert sharded_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    counts_pdf = pd.crosstab(sharded_pdf.shard, sharded_pdf.source)
    assert (
        len(counts_pdf) == queries.SHARDS
        and counts_pdf.sum(axis=1).max() - counts_pdf.sum(axis=1).min() <= 1
    )
    assert (counts_pdf.max() - counts_pdf.min()).max() <= 2
