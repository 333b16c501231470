from __future__ import annotations

import random
from itertools import combinations

from flightloom.llm.components import connected_components
from flightloom.llm.frames import Workspace
from flightloom.llm.near_duplicates import LSHForest, find_near_duplicates
from tests.llm.corpus import (
    with_conflicting_columns,
    replace_words,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.llm.test_arrays import shingles


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), component_id, row[0] == component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]


def test_components_match_brute_force_near_similarity_threshold(spark):
    template = generate_text(1, 110)
    chain_words = [f"w{i}" for i in range(200)]
    texts = [
        # Most pairs fall just below the similarity threshold, so comparing only neighbours would miss edges.
        *(replace_words(template, 2 + i % 2, i) for i in range(120)),
        *(replace_words(generate_text(2, 200), 1, 200 + i) for i in range(40)),
        *[generate_text(3, 50)] * 20,
        generate_text(3, 50).upper().replace(" ", "\n"),
        # A chain of overlapping texts whose endpoints are only transitively connected.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)),
        # One pair with a Jaccard similarity of exactly 0.8, and one just below it.
        *(" ".join(f"a{i}" for i in range(count)) for count in (83, 103)),
        *(" ".join(f"b{i}" for i in range(count)) for count in (82, 103)),
    ]
    ids = random.Random(0).sample(range(800), len(texts))
    rows = [(i, text, "en", "web") for i, text in zip(ids, texts)] + [
        (None, generate_text(3, 50), None, None)
    ]
    rows += edge_case_documents()
    docs_df = with_conflicting_columns(table(spark, rows), "kept", "component_id")
    result_df = find_near_duplicates(
        docs_df, LSHForest(shingle_words=4, neighbours=1, block_size=16)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == sort_rows(brute_force_near_duplicates(rows, 4))


def test_merges_components_across_tasks(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((7, leaf) for leaf in range(1, 30)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    random.Random(2).shuffle(edges)
    with Workspace(spark) as workspace:
        component_by_node = dict(
            connected_components(
                workspace, table(spark, edges, "a long, b long"), edges_per_task=40
            ).collect()
        )
    assert component_by_node == {
        **dict.fromkeys(range(101, 140), 100),
        **dict.fromkeys(range(2, 30), 1),
        601: 600,
    }
