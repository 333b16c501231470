from __future__ import annotations

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from flightloom.llm.winnowing import (
    CHARACTERS,
    WinnowingConfig,
    add_fingerprints,
    fingerprint_similarity,
    matching_positions,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    edge_case_documents,
    generate_text,
    table,
)
from tests.plans import get_query_plan


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (64 - bits)) % 2**64


def winnow(text: str | None, config: WinnowingConfig) -> list[tuple[int, int]]:
    """Compute a rolling hash token by token and return the (position, hash) of each window's rightmost minimum."""
    tokens = [
        xxhash.xxh64_intdigest(token.encode(), 42)
        for token in re.findall(config.tokens, (text or "").lower())
    ]
    if not tokens:
        return []
    tokens += [0] * (config.k - len(tokens))
    rolling_hash, hashes = 0, []
    for i, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token
            ^ (rotate_left(tokens[i - config.k], config.k) if i >= config.k else 0)
        )
        hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    hashes = hashes[config.k - 1 :]
    starts = range(max(1, len(hashes) - config.window + 1))
    windows = (
        range(start, min(start + config.window, len(hashes))) for start in starts
    )
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {min(window, key=lambda i: (hashes[i] >> 31, -i)) for window in windows}
        )
    ]


@pytest.mark.parametrize(
    "scheme", [WinnowingConfig(), WinnowingConfig(3, 7, CHARACTERS)]
)
def test_fingerprints_match_rolling_hash_reference(spark, scheme):
    rows = [(n, generate_text(n, n), "en", "web") for n in range(14)] + [
        (20, "tie " * 30, "en", "web"),
        *edge_case_documents(),
    ]
    result = add_fingerprints(
        with_conflicting_columns(table(spark, rows), "fingerprint"), scheme
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert list(map(tuple, row.fingerprint)) == winnow(row.text, scheme)


def test_locates_all_matches_at_guarantee_threshold(spark):
    config, doc_ids = WinnowingConfig(), range(1, 41)
    rows = [
        (
            i,
            f"{generate_text(100 + i, i)} {generate_text(i, config.guarantee)} {generate_text(200 + i, 9)}",
        )
        for i in doc_ids
    ]
    rows += [
        (
            -i,
            f"{generate_text(300 + i, 3)}, {generate_text(i, config.guarantee).upper()}! {generate_text(400 + i, 20)}",
        )
        for i in doc_ids
    ]
    fingerprinted_df = add_fingerprints(
        table(spark, rows, "doc_id long, text string"), config
    )
    pairs_df = table(
        spark, [(1, 2), *((i, -i) for i in doc_ids)], "left_id long, right_id long"
    )
    matches = matching_positions(fingerprinted_df, pairs_df).collect()
    offsets = {
        (match.left_id, match.left_positions[0] - match.right_positions[0])
        for match in matches
    }
    assert offsets == {(i, i - 3) for i in doc_ids}


def test_similarity_approximates_text_overlap(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    text_pairs = [
        (text, text),
        (text, f"{text} {other_text}"),
        (text, other_text),
        (None, ""),
        (None, text),
    ]
    pairs_df = table(spark, text_pairs, "a string, b string")
    similarity = fingerprint_similarity(
        *(WinnowingConfig().fingerprint(col(column)) for column in "ab")
    )
    assert [row[0] for row in pairs_df.select(similarity).collect()] == pytest.approx(
        [1, 0.5, 0, 1, 0], abs=0.06
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(spark):
    assert add_fingerprints(table(spark, [])).collect() == []
    assert not re.search(
        "Python|Arrow|Exchange",
        get_query_plan(add_fingerprints(spark.range(9), text_column="id")),
    )
