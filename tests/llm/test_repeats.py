from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm.arrays import PackedTexts
from flightloom.llm.repeats import ShardLimits, remove_repeats
from flightloom.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    with_conflicting_columns,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
)


def brute_force_remove_repeats(texts: list[str | None], length: int) -> list[tuple]:
    """Remove repeats of at least `length` bytes and return each text's removed spans and retained bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\1+", repeat_mask)],
                retained_bytes,
            )
        )
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", max_size=12).map(str.encode), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(
    strings, repeats
):
    strings = [string * repeats for string in strings]
    suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for j, other in enumerate(suffixes)
                if j != i
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex.build(PackedTexts.of(pa.array(strings)))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_duplicate_texts_add_few_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex.build(PackedTexts.of(pa.array([generate_text(1, 300)] * copies)))
        for copies in (1, 50)
    )
    assert len(duplicated_index.symbols) <= len(single_index.symbols) + 50


def test_remove_repeats_matches_brute_force_at_all_skew_levels(spark):
    passage = generate_text(1, 40)
    short_passage = "é" * 5 + generate_text(2, 40)[:53]
    texts = [
        *(
            f"{generate_text(10 + i, 15)}|{passage}|{generate_text(30 + i, 15)}"
            for i in range(12)
        ),
        *(
            f"{generate_text(50 + i, 15)}{chr(65 + i)}{short_passage}{chr(65 + i)}{generate_text(70 + i, 15)}"
            for i in range(12)
        ),
        *[generate_text(3, 60)] * 9,
        *(f"{delimiter}{generate_text(4, 20)[:64]}{delimiter}" for delimiter in "12"),
        f"{generate_text(5, 30)}1{generate_text(6, 30)}2{generate_text(5, 30)}",
        "ab" * 32 + "a",
        "cd" * 33,
        *(
            f"{generate_text(90 + i, 9)}{' the' * (15 + 37 * i)}{generate_text(100 + i, 9)}"
            for i in range(8)
        ),
        # The first two texts concatenate to the third, but matches must not cross document boundaries.
        *(
            generate_text(7, 20)[:40],
            generate_text(7, 20)[40:80],
            generate_text(7, 20)[:80],
        ),
        # The repeated span ends inside a multi-byte UTF-8 character.
        *(generate_text(8, 20) + letter for letter in "éè"),
    ]
    rows = [
        (i, text, "en", "web") for i, text in enumerate(texts)
    ] + edge_case_documents()
    docs_df = with_conflicting_columns(table(spark, rows), "removed", "kept")
    result_df = remove_repeats(
        docs_df, 64, limits=ShardLimits(crowd=3, crowd_bytes=300)
    )

    assert result_df.columns == docs_df.columns
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    ]
    expected = brute_force_remove_repeats([row[1] for row in rows], 64)
    assert sort_rows(actual) == sort_rows(
        (row[0], *result) for row, result in zip(rows, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_rejects_non_positive_length(spark):
    with pytest.raises(ValueError):
        remove_repeats(table(spark, []), 0)
