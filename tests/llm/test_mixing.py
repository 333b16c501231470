from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm.mixing import (
    capped_targets,
    mix_sources,
    plan_quotas,
    repeating_weights,
    sainte_lague,
    select_mixed_documents,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    tokenize,
)

ROWS = [
    (i, generate_text(i, 20 + i % 90), "en", ("hot", "hot", "hot", "news", None)[i % 5])
    for i in range(400)
]
ROWS += [
    (500, generate_text(500, 40), "en", "tiny"),
    (501, generate_text(501, 40), "en", "unwanted"),
    *edge_case_documents(),
]
WEIGHTS = {"hot": 1, "news": 2, None: 1, "tiny": 5, "books": 1, "web": 1}


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 60),
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 25)), max_size=6),
)
def test_sainte_lague_matches_sequential_allocation(total, sources):
    weights = [weight for weight, _ in sources]
    caps = [cap for _, cap in sources]
    allocated = [0] * len(sources)
    for _ in range(total):
        eligible = [
            i for i, weight in enumerate(weights) if weight and allocated[i] < caps[i]
        ]
        if eligible:
            allocated[
                max(eligible, key=lambda i: Fraction(weights[i], 2 * allocated[i] + 1))
            ] += 1
    assert sainte_lague(total, weights, caps) == allocated


def test_capped_targets_redistributes_excess_within_caps():
    weights = list(map(Fraction, (5, 2, 1, 1, 0)))
    assert capped_targets(Fraction(100), weights, [10, 30, 99, 99, 99]) == [
        10,
        30,
        30,
        30,
        0,
    ]
    assert capped_targets(Fraction(100), [Fraction(1), Fraction(1)], [10, 0]) == [10, 0]


def test_repeating_weights_use_code_point_order_with_nulls_last():
    quotas = plan_quotas(
        dict.fromkeys(["b", None, "B", "a"], 1300),
        repeating_weights(5, 2, 1),
        1,
        3,
        4,
        64,
        0,
    )
    assert [(quota.source, quota.target) for quota in quotas] == [
        ("B", 2000),
        ("a", 800),
        ("b", 400),
        (None, 2000),
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    return mix_sources(
        with_conflicting_columns(table(spark, ROWS), "size", "taken"),
        WEIGHTS,
        share=0.2,
        shards=5,
        seed=3,
    )


def test_shard_token_counts_match_source_quotas(mixed):
    rows = mixed.collect()
    source_sizes = Counter()
    shard_tokens = Counter()
    assert sort_rows((row.doc_id, row["size"]) for row in rows) == sort_rows(
        (r[0], len(tokenize(r[1]))) for r in ROWS
    )
    for row in rows:
        source_sizes[row.source] += row["size"]
        assert row.taken == sum(piece.tokens for piece in row.pieces) <= 3 * row["size"]
        for piece in row.pieces:
            assert 0 <= piece.first < piece.first + piece.tokens <= row["size"]
            shard_tokens[row.source, piece.shard] += piece.tokens

    for source, size, target, _, bounds in plan_quotas(
        source_sizes, WEIGHTS, 0.2, 3, 5, 2048, 3
    ):
        assert {
            (row.source_size, row.target) for row in rows if row.source == source
        } == {(size, target)}
        assert [shard_tokens[source, shard] for shard in range(5)] == [
            high - low for low, high in zip(bounds, bounds[1:])
        ]
        assert bounds[-1] == pytest.approx(target, rel=0.005)
    assert {row.source: row.taken for row in rows if row.doc_id in (500, 501)} == {
        "tiny": 120,
        "unwanted": 0,
    }


def test_documents_repeat_only_after_full_source_epoch(mixed):
    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_tuples(select_mixed_documents(mixed), "doc_id")
    )
    counts_by_source = defaultdict(set)
    for doc_id, _, _, source in ROWS[:402]:
        counts_by_source[source].add(copy_counts[doc_id])
    assert counts_by_source == {
        "hot": {0, 1},
        None: {1, 2},
        "news": {2, 3},
        "tiny": {3},
        "unwanted": {0},
    }


def test_mixing_is_independent_of_partitioning(spark, mixed):
    docs_df = with_conflicting_columns(
        table(spark, ROWS[::-1]), "size", "taken"
    ).repartition(3)
    remixed_df = mix_sources(docs_df, WEIGHTS, share=0.2, shards=5, seed=3)
    assert collect_sorted_tuples(
        remixed_df, "doc_id", "pieces"
    ) == collect_sorted_tuples(mixed, "doc_id", "pieces")
