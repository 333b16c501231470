"""Vectorized text and word operations on flat NumPy arrays, so tasks never loop over characters in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def byte_class(*ranges: bytes) -> np.ndarray:
    """Build a boolean lookup table for the bytes in any of the inclusive ranges, such as `b"az"`."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = ~byte_class(b"\t\r", b"  ")
# Every byte of a non-ASCII character is treated as a letter.
LETTER = byte_class(b"AZ", b"az", b"\x80\xff")
LETTER_OR_DIGIT = LETTER | byte_class(b"09")


class PackedTexts(NamedTuple):
    """Texts stored in a contiguous byte buffer: text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        """Pack an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lowered(self) -> PackedTexts:
        """Return a copy with ASCII letters lowercased."""
        return PackedTexts(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def split(self, word_bytes: np.ndarray) -> PackedWords:
        """Tokenize each text into maximal runs of bytes in the given `byte_class`."""
        is_word_byte = word_bytes.take(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return PackedWords(
            self.data, starts, ends, np.searchsorted(starts, self.bounds)
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the byte ranges [start, end) as an Arrow binary array."""
        # Avoid a memoryview: Arrow never releases it, so the worker would leak every batch it scans.
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


class PackedWords(NamedTuple):
    """Tokenized texts: word j is `data[starts[j]:ends[j]]`, and text i spans words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        chunks = eight_byte_view(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (chunks[starts] << unused_bits)
                + remaining.view(np.uint64) * _GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        group_indices, chunk_indices = enumerate_counts((lengths[long_words] - 1) >> 3)
        word_indices = long_words[group_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `size`-word shingle at each word, and the words left in its text (inclusive).

        Shingles are truncated at the end of each text.
        """
        remaining = np.repeat(self.bounds[1:], self.counts()) - np.arange(len(hashes))
        shingles = hashes.copy()
        for offset in range(1, min(size, len(hashes))):
            np.copyto(
                shingles[:-offset],
                shingles[:-offset] * _GOLDEN_GAMMA + hashes[offset:],
                where=remaining[:-offset] > offset,
            )
        return mix64(shingles), remaining


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, PackedTexts]]:
    """Split batches at row boundaries to about `target_bytes` of `column`, yielding each with its packed texts."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        offsets = [*run_starts(cumulative_bytes // target_bytes).tolist(), len(batch)]
        for start, end in zip(offsets, offsets[1:]):
            sub_batch = batch.slice(start, end - start)
            yield sub_batch, PackedTexts.of(sub_batch[column])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding window view with one little-endian uint64 per byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < `counts[i]`, in order, as two parallel arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each segment of `values` delimited by `bounds`. Empty segments reduce to 0."""
    result = np.zeros(len(bounds) - 1, dtype or values.dtype)
    is_nonempty = bounds[:-1] < bounds[1:]
    result[is_nonempty] = ufunc.reduceat(
        values, bounds[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def sort_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a copy of `values` with each segment sorted independently."""
    sorted_values = values.copy()
    offsets = bounds.tolist()
    for start, end in zip(offsets, offsets[1:]):
        sorted_values[start:end].sort()
    return sorted_values


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns, matrix.ravel()
    )
