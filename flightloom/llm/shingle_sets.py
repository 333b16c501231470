"""Word shingle sets and their sketches for a batch of texts. Each shingle is stored as a 64-bit hash."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flightloom.llm.arrays import (
    NOT_SPACE,
    PackedTexts,
    reduce_segments,
    run_starts,
    mix64,
    sort_segments,
)


class ShingleSets(NamedTuple):
    """Shingle sets packed into one array. Set i is the sorted slice `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: PackedTexts, shingle_size: int) -> ShingleSets:
        """Build sets of `shingle_size`-word shingles, lowercasing A-Z. A shorter text with any words is one shingle."""
        words = texts.lowered().split(NOT_SPACE)
        hashes, remaining = words.shingles(words.hashes(), shingle_size)
        text_ids = words.owners()
        rows = np.arange(len(words.bounds))
        is_complete = remaining >= np.minimum(words.counts(), shingle_size)[text_ids]
        text_ids = text_ids[is_complete]
        hashes = sort_segments(hashes[is_complete], np.searchsorted(text_ids, rows))
        distinct = run_starts(hashes, text_ids)
        return cls(hashes[distinct], np.searchsorted(text_ids[distinct], rows))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest of each set."""
        halves = [
            reduce_segments(np.add, hashes, self.bounds)
            for hashes in (self.hashes, mix64(self.hashes))
        ]
        return pa.array(
            [digest.tobytes() for digest in np.column_stack(halves)], pa.binary()
        )

    def min_hashes(self, num_permutations: int, seed: int) -> np.ndarray:
        """Compute MinHash signatures, one row per set, using `num_permutations` seeded permutations."""
        multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=num_permutations, dtype=np.uint32
            )
            | 1
        )
        non_empty = self.sizes() > 0
        elements = (self.hashes | 1).astype(np.uint32)
        starts = self.bounds[:-1][non_empty]
        permuted = np.empty_like(elements)
        minima = np.empty((num_permutations, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, minima):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(non_empty), num_permutations), np.uint64)
        signatures[non_empty] = minima.T
        return signatures

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the intersection size of each set with the set at the same index in `other`."""
        pairs = zip(
            np.split(self.hashes, self.bounds[1:-1]),
            np.split(other.hashes, other.bounds[1:-1]),
        )
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ],
            np.int64,
        )

    def parity_bits(self) -> pa.Array:
        """Build a parity bitmap per set, with a power-of-two width of 4-8 bits per element. Each element flips one bit.

        The Hamming distance between two bitmaps is a lower bound, usually tight, on the size of the sets' symmetric
        difference. This still holds when the longer bitmap is XOR-folded.
        """
        bitmaps = []
        for hashes in np.split(self.hashes, self.bounds[1:-1]):
            width = max(64, 1 << (4 * len(hashes)).bit_length())
            flip_counts = np.bincount(
                (hashes >> 32).astype(np.int64) & (width - 1), minlength=width
            )
            bitmaps.append(np.packbits(flip_counts & 1).tobytes())
        return pa.array(bitmaps, pa.binary())
