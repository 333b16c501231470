"""Document fingerprints by winnowing, in built-in expressions only.

After Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from flightloom.llm.frames import let, named, text_of

# Thai, Lao and the East Asian scripts put no spaces between words, so each of their characters is a token.
_UNSPACED = r"\u0E00-\u0EFF\u2E80-\u9FFF"
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORDS = rf"[^{_SEPARATORS}{_UNSPACED}]+|[{_UNSPACED}]"
CHARACTERS = rf"[^{_SEPARATORS}]"

_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Picks the least of every `window` consecutive hashes of `k` tokens.

    Tokens are the matches of `tokens` in the lower-cased text, so case, spacing and ASCII punctuation don't
    count. Texts that share a run of `guarantee` tokens share a mark within it, and no run of fewer than `k`
    tokens gives one.
    """

    k: int = 5
    window: int = 4
    tokens: str = WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.k <= 64 or self.window < 1:
            raise ValueError("k must be from 1 to 64, and window positive")

    @property
    def guarantee(self) -> int:
        return self.k + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """The marks (`position`, `hash`) of a whole text, in order. Positions count tokens from 0.

        Of equal least hashes in a window, the rightmost is picked. A text of fewer than `k` tokens is one
        k-gram, fewer than `window` k-grams are one window, and a null text or one without tokens has no marks.
        """
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.tokens), 0)
        return let(
            _sliding_reduce(
                transform(tokens, lambda token: xxhash64(token)), self.k, _roll_hash
            ),
            self._marks,
        )

    def _marks(self, hashes: Column) -> Column:
        # A hash competes with its high bits. The low ones hold the inverted position, so the rightmost wins ties.
        ranks = transform(
            hashes, lambda value, position: value.bitwiseOR(_POSITION_MASK) - position
        )
        winners = array_distinct(
            _sliding_reduce(
                ranks, self.window, lambda left, right, _: least(left, right)
            )
        )
        positions = transform(
            winners,
            lambda rank: bitwise_not(rank).bitwiseAND(_POSITION_MASK).cast("int"),
        )
        return transform(
            positions,
            lambda at: struct(at.alias("position"), get(hashes, at).alias("hash")),
        )


def add_fingerprints(
    docs: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add each row's `fingerprint`, without a shuffle.

    Equal texts get equal fingerprints, null and empty texts an empty one, and an empty table stays empty.
    """
    return docs.withColumn("fingerprint", winnowing.fingerprint(text_of(text_column)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of the hashes of two fingerprints. Two empty ones are alike."""
    shared, either = (
        size(combine(left["hash"], right["hash"]))
        for combine in (array_intersect, array_union)
    )
    return coalesce(try_divide(shared, either), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as `HASH@position` words."""
    return concat_ws(
        " ",
        transform(
            fingerprint, lambda m: concat(F.hex(m["hash"]), lit("@"), m["position"])
        ),
    )


def matching_positions(
    fingerprinted: DataFrame, pairs: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Where the documents of each pair (`left_id`, `right_id`) match, to align the passages that they share.

    There is one row per pair and shared `hash`, with its sorted `left_positions` and `right_positions`.
    """
    marks = fingerprinted.select(named(id_column).alias("id"), "fingerprint")
    pairs = pairs.select("left_id", "right_id").distinct()

    def positions(side: str) -> DataFrame:
        found = pairs.join(marks, col(f"{side}_id") == col("id")).select(
            *pairs.columns, inline("fingerprint")
        )
        places = sort_array(collect_set("position")).alias(f"{side}_positions")
        return found.groupBy(*pairs.columns, "hash").agg(places)

    return positions("left").join(positions("right"), [*pairs.columns, "hash"])


def _roll_hash(left: Column, right: Column, right_tokens: int) -> Column:
    """Roll a cyclic polynomial hash (Cohen, 1997) onward: rotate it once per entering token, then add theirs."""
    rotated = shiftleft(left, right_tokens).bitwiseOR(
        shiftrightunsigned(left, 64 - right_tokens)
    )
    return rotated.bitwiseXOR(coalesce(right, lit(0)))


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold every `width` consecutive values, or all of them if there are fewer.

    SQL has no scan that could carry a value from one position to the next. So neighbours share their work the
    other way: `combine(left, right, n)` extends the fold of a stretch by that of the next n values, and
    stretches double in length, which takes log2(`width`) passes.
    """

    def fold(singles: Column, length: int) -> Column:
        if length == 1:
            return singles
        half = length // 2

        def doubled(halves: Column) -> Column:
            def from_position(first_half: Column, i: Column) -> Column:
                both = combine(first_half, get(halves, i + half), half)
                return (
                    combine(both, get(singles, i + length - 1), 1)
                    if length % 2
                    else both
                )

            return transform(halves, from_position)

        return let(fold(singles, half), doubled)

    return let(
        values,
        lambda v: F.slice(fold(v, width), 1, greatest(size(v) - width + 1, lit(1))),
    )
