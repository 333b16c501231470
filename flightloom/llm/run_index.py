"""A run-length index (r-index) over one shard of byte strings.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs. The index stores each run's symbol and samples
the suffix array only at run boundaries (Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text
searching in BWT-runs bounded space", 2020). These samples are enough to compute the longest match at every position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flightloom.llm.arrays import PackedTexts, eight_byte_view, run_starts


class RunLengthIndex(NamedTuple):
    """A run-length encoded BWT with suffix array samples at the run boundaries.

    `text` has a placeholder after each string, at `ends`, representing a unique terminator. BWT run i repeats
    `symbols[i]`. Its first and last rows are the suffixes starting at `first_samples[i]` and `last_samples[i]`.
    """

    text: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, strings: PackedTexts) -> RunLengthIndex:
        num_strings = len(strings.bounds) - 1
        ends = strings.bounds[1:] + np.arange(num_strings)
        text = np.insert(strings.data, strings.bounds[1:], 0)
        symbols = text.astype(np.int32) + num_strings
        symbols[ends] = np.arange(num_strings)
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        heads = run_starts(bwt)
        tails = np.append(heads[1:], len(text)) - 1
        return cls(text, ends, bwt[heads], suffixes[heads], suffixes[tails])

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position of `text`.

        A suffix's longest match is with one of its two neighbours in the suffix array. The text is scanned right
        to left. While a suffix and its neighbour are in the same run, the same symbol precedes both, so the match
        grows by one and its end is unchanged. The neighbour only changes at a run boundary, to the sample of the
        nearest run with the same symbol, so text comparisons are only needed there.
        """
        size = len(self.text)
        # The last-to-first (LF) mapping arranges the runs contiguously in symbol order.
        run_order = np.argsort(
            self.symbols.astype(np.min_scalar_type(self.symbols.max())), kind="stable"
        )
        upper = (self.last_samples[run_order] - 1) % size
        lower = (self.first_samples[run_order] - 1) % size
        lcp = self._common_prefixes(upper[:-1], lower[1:])

        def get_match_ends(samples: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            ends = np.full(size, size)
            ends[samples] = samples + lengths
            return np.minimum.accumulate(ends[::-1])[::-1]

        next_ends = get_match_ends(upper, np.append(lcp, 0))
        previous_ends = get_match_ends(lower, np.append(0, lcp))
        return np.maximum(next_ends, previous_ends) - np.arange(size)

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each suffix pair's longest common prefix (LCP) length, comparing 8-byte words in doubling strides."""
        words = eight_byte_view(self.text)
        size = len(self.text)
        remaining = np.repeat(self.ends, np.diff(self.ends, prepend=-1)) - np.arange(
            size
        )
        limit = np.minimum(remaining[left], remaining[right])
        lengths = _count_trailing_zero_bytes(words[left] ^ words[right])
        pairs, stride = np.flatnonzero((lengths == 8) & (limit > 8)), 1
        while len(pairs):
            offsets = lengths[pairs, None] + 8 * np.arange(stride)
            left_words, right_words = (
                words[np.minimum(side[pairs, None] + offsets, size)]
                for side in (left, right)
            )
            differences = left_words ^ right_words
            word_index = np.where(
                differences.any(axis=1), (differences != 0).argmax(axis=1), stride - 1
            )
            matched_bytes = 8 * word_index + _count_trailing_zero_bytes(
                differences[np.arange(len(pairs)), word_index]
            )
            lengths[pairs] += matched_bytes
            pairs = pairs[
                (matched_bytes == 8 * stride) & (lengths[pairs] < limit[pairs])
            ]
            stride *= 2
        return np.minimum(lengths, limit)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[step : step + size]

    suffixes = np.argsort(keys)
    ranks = np.empty(size, np.int32)
    # Each iteration only re-sorts the suffixes that are still tied with a neighbour.
    rows = np.arange(size, dtype=np.int32)
    starts = suffixes
    keys = keys[suffixes]
    while len(rows):
        is_group_start = np.ones(len(rows) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        groups = np.maximum.accumulate(rows * is_group_start[:-1])
        ranks[starts] = groups
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, starts = rows[tied], starts[tied]
        keys = groups[tied].astype(np.int64) << 32 | ranks[starts + prefix_length]
        order = np.argsort(keys, kind="stable")
        starts, keys = starts[order], keys[order]
        suffixes[rows] = starts
        prefix_length *= 2
    return suffixes


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each 64-bit value."""
    return (np.bitwise_count(~values & (values - np.uint64(1))) >> 3).astype(np.int64)
