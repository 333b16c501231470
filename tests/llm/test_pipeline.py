from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from flightloom.session import materialize
from tests.llm.corpus import (
    with_conflicting_columns,
    replace_words,
    edge_case_documents,
    generate_text,
    table,
    tokenize,
)

BENCHMARK_ITEM = generate_text(1, 25)
CLEAN_DOCUMENTS = [
    (i, generate_text(i + 10, 150, lang), lang, "abc"[i // 40])
    for i, lang in enumerate(["en", "de", "fr"] * 40)
]
REJECTED_DOCUMENTS = [
    (200, "12345 ... 678", "en", "a"),
    (201, CLEAN_DOCUMENTS[0][1], "en", "b"),
    (202, replace_words(CLEAN_DOCUMENTS[3][1], 2, 1), "en", "c"),
    (None, CLEAN_DOCUMENTS[6][1], "en", "c"),
    (203, f"{generate_text(2, 80)} {BENCHMARK_ITEM} {generate_text(3, 80)}", "en", "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Create a data directory with a single-item benchmark and an empty documents table."""
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    table(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs_df = with_conflicting_columns(
        table(spark, CLEAN_DOCUMENTS + REJECTED_DOCUMENTS + edge_case_documents()),
        "size",
        "words",
        "document",
        "kept",
    )
    input_columns, id_counts, rows = (
        docs_df.columns,
        [Counter(row.doc_id for row in docs_df.collect())],
        [],
    )
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == input_columns + ["shard", "slot"] * (
            name == "sharding"
        )
        rows = docs_df.collect()
        assert all(row["size"] == row.kept == row.key == "extra" for row in rows)
        id_counts.append(Counter(row.doc_id for row in rows))

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert set(raw - language_filtered) - {904, 905, -(2**63)} == {
        200,
        901,
        902,
        903,
        None,
    }
    assert (
        set(language_filtered - deduplicated) - {905} == {201, 202, 900, None}
        and deduplicated[900] == 1
    )
    assert set(deduplicated - decontaminated) == {203}
    # Small sources hit the three-epoch cap; the source with the very long document gets the remaining token budget.
    assert {mixed[row[0]] for row in CLEAN_DOCUMENTS} == {3} and mixed[2**63 - 1] <= 1
    assert sharded == mixed and len({(row.shard, row.slot) for row in rows}) == len(
        rows
    )
    assert all(tokenize(row.text) for row in rows)


def test_pipeline_handles_empty_corpus(spark, folder):
    result_df = run(spark, folder)
    assert result_df.collect() == [] and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "shard",
        "slot",
    ]
