from __future__ import annotations

import weakref

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm.arrays import NOT_SPACE, PackedTexts, split_batches
from flightloom.llm.shingle_sets import ShingleSets
from tests.llm.corpus import tokenize

TEXT_LISTS = st.lists(
    st.none() | st.text("aAb \n\x00é", max_size=40), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(max_examples=150, deadline=None, database=None)


def make_sliced_texts(strings: list[str | None]) -> PackedTexts:
    """Build PackedTexts from a sliced Arrow array, so the first text has a nonzero buffer offset."""
    return PackedTexts.of(pa.array(["skipped", *strings], pa.string()).slice(1))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


@HYPOTHESIS_SETTINGS
@given(TEXT_LISTS)
def test_split_matches_regex_tokenizer_and_hashes_map_one_to_one(strings):
    words = make_sliced_texts(strings).lowered().split(NOT_SPACE)
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == [word for text in strings for word in tokenize(text)]
    assert words.counts().tolist() == [len(tokenize(text)) for text in strings]
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    strings = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 999 + "b",
        "a" * 1000,
        "a" * 1000 + "\x00",
    ]
    assert len(set(make_sliced_texts(strings).split(NOT_SPACE).hashes())) == len(
        strings
    )


@HYPOTHESIS_SETTINGS
@given(TEXT_LISTS, st.integers(1, 4))
def test_shingle_set_sizes_and_overlaps_match_python_sets(strings, size):
    shingle_sets, reversed_sets = (
        ShingleSets.of(make_sliced_texts(texts), size)
        for texts in (strings, strings[::-1])
    )
    expected_sets = [shingles(text, size) for text in strings]
    assert shingle_sets.sizes().tolist() == list(map(len, expected_sets))
    assert shingle_sets.overlaps(reversed_sets).tolist() == [
        len(a & b) for a, b in zip(expected_sets, expected_sets[::-1])
    ]
    assert len(set(shingle_sets.digests().to_pylist())) == len(
        set(map(frozenset, expected_sets))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("abc ", max_size=300), min_size=2, max_size=2))
def test_parity_bit_distance_is_lower_bound_on_symmetric_difference(strings):
    bitmaps = ShingleSets.of(make_sliced_texts(strings), 2).parity_bits().to_pylist()
    short, long = sorted(
        (np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps), key=len
    )
    hamming_distance = np.bitwise_count(
        np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short
    ).sum()
    assert hamming_distance <= len(shingles(strings[0], 2) ^ shingles(strings[1], 2))


def test_split_batches_preserves_rows_and_order():
    strings = ["a" * 30, None, "b" * 500, "", "c" * 60, "d" * 60]
    batches = [
        batch["text"].to_pylist()
        for batch, _ in split_batches(
            [pa.record_batch([strings], ["text"])], "text", 100
        )
    ]
    assert len(batches) > 2 and sum(batches, []) == strings


def test_excerpts_do_not_retain_batch_buffer():
    texts = make_sliced_texts(["One two", "Three"]).lowered()
    buffer_ref = weakref.ref(texts.data)
    excerpts = texts.excerpts(np.array([0, 4, 7]), np.array([3, 4, 12]))
    del texts
    assert excerpts.to_pylist() == [b"one", b"", b"three"] and buffer_ref() is None
