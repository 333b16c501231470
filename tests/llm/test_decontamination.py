from __future__ import annotations

import math

import pytest

from flightloom.llm.decontamination import WORD, find_contamination
from tests.llm.corpus import (
    with_conflicting_columns,
    replace_words,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    tokenize,
)

SCHEMA = "item_id long, text string"
LONG = generate_text(1, 30)
SHARED = generate_text(2, 12, "de")
ITEMS = [
    (9, LONG),
    (9, LONG),
    (10, f"{generate_text(3, 5)} {SHARED}"),
    (2, f"{SHARED} {generate_text(4, 5)}"),
    (3, "One"),
    (4, "Élan, vital"),
    (5, "what is 6 x 7?"),
    (6, "ha " * 14),
    (7, "?!"),
    (8, None),
    (None, generate_text(5, 10)),
]
TEXTS = [
    f"{generate_text(10, 20)} {LONG.upper().replace(' ', ' -- ')} {generate_text(11, 20)}",
    *(" ".join(LONG.split()[start:end]) for start, end in [(0, 10), (20, 30), (5, 14)]),
    " ".join(reversed(LONG.split())),
    replace_words(LONG, 3, 1),
    f"{SHARED} {generate_text(12, 3)} {SHARED}",
    "Élan vital, but élan vital is another; one one",
    "So: WHAT_is 6 X 7",
    "what is 6 x",
    "7 ha" + " ha" * 30,
    generate_text(5, 10),
]
ROWS = [(i, text, "en", "web") for i, text in enumerate(TEXTS)] + edge_case_documents()


def brute_force_contamination(text: str | None, containment: float) -> tuple:
    words = tokenize(text, WORD)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text, WORD)) for item_id, item_text in set(ITEMS)
    ):
        window_size, ngram_size = min(10, len(item_words)), min(3, len(item_words))
        offsets, vocabulary = range(window_size - ngram_size + 1), set(item_words)
        in_vocab = [word in vocabulary for word in words]
        starts = [
            start
            for start in range(len(words) - window_size + 1)
            if 2 * sum(in_vocab[start : start + window_size]) > window_size
        ]
        for window in {
            tuple(item_words[i : i + window_size])
            for i in range(len(item_words) - window_size + 1)
        }:
            for start in starts:
                num_matches = sum(
                    window[i : i + ngram_size]
                    == tuple(words[start + i : start + i + ngram_size])
                    for i in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("containment", [1.0, 0.75])
def test_reports_match_brute_force(spark, containment):
    docs_df = with_conflicting_columns(table(spark, ROWS), "items", "item_id")
    benchmark_df = with_conflicting_columns(table(spark, ITEMS, SCHEMA), "doc_id")
    report_df = find_contamination(docs_df, benchmark_df, containment=containment)
    expected = sort_rows(
        (row[0], *brute_force_contamination(row[1], containment)) for row in ROWS
    )
    assert (
        collect_sorted_tuples(
            report_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
        )
        == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    report_df = find_contamination(table(spark, ROWS[:2]), table(spark, [], SCHEMA))
    assert collect_sorted_tuples(report_df, "n_words", "hits", "contaminated") == [
        (10, [], False),
        (70, [], False),
    ]
