"""Source mixing to target weights using Sainte-Lague apportionment.

Each source's documents are concatenated in a seeded order, and the resulting token stream is split into equal-sized
blocks. Output blocks are allocated to sources as seats by the highest-quotient method, shard by shard. A source
fills its quota with consecutive blocks from a seeded offset, wrapping around its stream if needed. As a result, no
document repeats until all have been used once, and only documents at a quota boundary are split.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from flightloom.llm.frames import (
    bucket_count,
    let,
    named,
    row_digest,
    running_totals,
    seeded_fraction,
    text_of,
    unpack_row,
)

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The plan holds one quota per source and shard. It is built on the driver and broadcast, so its size is capped.
MAX_QUOTAS = 4_000_000

_QUOTA_SCHEMA = pa.schema(
    {
        "source": "string",
        "source_size": "int64",
        "target": "double",
        "start": "int64",
        "bounds": pa.list_(pa.int64()),
    }
)


class Quota(NamedTuple):
    """A source's allocation: shard i gets tokens `bounds[i]` to `bounds[i + 1]`, relative to stream offset `start`."""

    source: Source
    source_size: int
    target: float
    start: int
    bounds: list[int]


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that cycle through `pattern` over the sources in code point order, with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def word_count(text_column: str = "text") -> Column:
    return regexp_count(text_of(text_column), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int = 16,
    max_block_tokens: int = 2048,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Plan a mix of `share` times the tokens in `docs`, split by `weights`, and return each row's allocation.

    Every row is returned with `size` (its token count, by default the word count of `text`), `source_size`, its
    source's `target`, the sampled `pieces` (`shard`, `first` token, `tokens`), and their total token count `taken`.
    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed to the others.

    Null is treated as a regular source, and sources without a weight get no allocation. Rows without tokens are
    never sampled. Duplicate rows count as separate documents, ids may be null or non-unique, and empty input
    produces empty output. The result depends on the seed but not on input partitioning.
    """
    if min(shards, max_repeats, max_block_tokens) < 1 or share < 0:
        raise ValueError(
            "shards, max_repeats and max_block_tokens must be positive, and share not negative"
        )
    spark = docs.sparkSession
    digest = row_digest(docs)
    ordered_docs = docs.select(
        struct("*").alias("row"),
        named(source_column).cast("string").alias("group"),
        seeded_fraction(
            seed, coalesce(named(id_column).cast("string"), digest.cast("string"))
        ).alias("fraction"),
        greatest((word_count() if size is None else size).cast("bigint"), lit(0)).alias(
            "amount"
        ),
        digest.alias("digest"),
    )
    ordered_docs, source_totals = running_totals(
        ordered_docs, bucket_count(spark, docs.count()), "digest"
    )

    source_sizes = dict(source_totals.limit(MAX_QUOTAS // shards + 1).collect())
    if len(source_sizes) * shards > MAX_QUOTAS:
        raise ValueError(
            f"Sources times shards exceed {MAX_QUOTAS}; group the sources or use fewer shards"
        )
    quotas = plan_quotas(
        source_sizes, weights, share, max_repeats, shards, max_block_tokens, seed
    )
    plan = spark.createDataFrame(
        pa.Table.from_pylist([quota._asdict() for quota in quotas], _QUOTA_SCHEMA)
    )

    allocations = ordered_docs.join(
        broadcast(plan), col("group").eqNullSafe(col("source"))
    )
    allocations = allocations.withColumns(
        {"size": col("amount"), "pieces": _shard_overlaps(max_repeats, shards)}
    )
    sampled_tokens = aggregate(
        "pieces.tokens", lit(0).cast("bigint"), lambda acc, tokens: acc + tokens
    )
    return unpack_row(
        allocations.withColumn("taken", sampled_tokens),
        "size",
        "source_size",
        "target",
        "pieces",
        "taken",
    )


def select_mixed_documents(allocations: DataFrame) -> DataFrame:
    """Select whole documents from `mix_sources` output: one row, with its `shard`, per use of the middle token."""
    midpoint = shiftright("size", 1)
    midpoint_spans = F.filter(
        "pieces",
        lambda span: (span["first"] <= midpoint)
        & (midpoint < span["first"] + span["tokens"]),
    )
    return allocations.withColumn("shard", explode(midpoint_spans["shard"]))


def plan_quotas(
    source_sizes: Mapping[Source, int],
    weights: Weights,
    share: float,
    max_repeats: int,
    shards: int,
    max_block_tokens: int,
    seed: int,
) -> list[Quota]:
    """Allocate whole blocks to each source for each shard.

    The block size shrinks until the smallest target spans 256 blocks, to limit rounding error. No source loses a
    seat when seats are added, so a shard's quotas are the difference between two cumulative apportionments.
    """
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    limits = [max_repeats * source_sizes[source] for source in sources]
    budget = Fraction(share) * sum(source_sizes.values())
    targets = capped_targets(
        budget, [Fraction(weights.get(source, 0)) for source in sources], limits
    )

    block_size = max(
        1, min(max_block_tokens, min(filter(None, targets), default=0) // 256)
    )
    total_blocks = round(sum(targets) / block_size)
    block_limits = [math.ceil(Fraction(limit, block_size)) for limit in limits]
    cumulative_blocks = [
        sainte_lague(total_blocks * shard // shards, targets, block_limits)
        for shard in range(shards + 1)
    ]
    quotas = []
    for source, target, limit, block_bounds in zip(
        sources, targets, limits, zip(*cumulative_blocks)
    ):
        start = block_size * random.Random(repr((seed, source))).randrange(
            max(1, source_sizes[source] // block_size)
        )
        quotas.append(
            Quota(
                source,
                source_sizes[source],
                float(target),
                start,
                [min(n * block_size, limit) for n in block_bounds],
            )
        )
    return quotas


def capped_targets(
    budget: Fraction, weights: Sequence[Fraction], limits: Sequence[int]
) -> list[Fraction]:
    """Split a budget by weight, redistributing any excess until no limit is exceeded or all are reached."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        targets[i] = min(Fraction(limits[i]), budget * weights[i] / remaining_weight)
        budget = budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def sainte_lague(
    seats: int, votes: Sequence[Fraction], limits: Sequence[int]
) -> list[int]:
    """Allocate each seat by highest quotient, votes / (2 * allocated seats + 1). Ties go to the earlier party."""
    # Quotients above a common divisor are guaranteed a seat, leaving about one per party to allocate individually.
    seats_per_vote = max(0, seats - Fraction(len(votes), 2)) / Fraction(sum(votes) or 1)
    allocated = [
        min(limit, math.floor(vote * seats_per_vote + Fraction(1, 2)))
        for vote, limit in zip(votes, limits)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(
        make_heap_entry(party)
        for party, vote in enumerate(votes)
        if vote and allocated[party] < limits[party]
    )
    remaining = seats - sum(allocated)
    while remaining and heap:
        _, party = heapq.heappop(heap)
        allocated[party], remaining = allocated[party] + 1, remaining - 1
        if allocated[party] < limits[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def _shard_overlaps(max_repeats: int, shards: int) -> Column:
    """Return the token spans where a document overlaps the shard quotas, for each epoch over its source."""
    bounds = col("bounds")
    size = col("amount")
    source_size = greatest("source_size", lit(1))
    search_steps = lit([1 << bit for bit in reversed(range(shards.bit_length()))])

    def find_shard(position: Column) -> Column:
        shard_index = aggregate(
            search_steps,
            lit(0),
            lambda low, step: when(
                get(bounds, low + step) <= position, low + step
            ).otherwise(low),
        )
        return least(shard_index, lit(shards - 1))

    def find_overlaps(doc_start: Column) -> Column:
        def build_span(shard: Column) -> Column:
            start = greatest(doc_start, get(bounds, shard))
            end = least(doc_start + size, get(bounds, shard + 1))
            return struct(
                shard.alias("shard"),
                (start - doc_start).alias("first"),
                (end - start).alias("tokens"),
            )

        return transform(
            sequence(find_shard(doc_start), find_shard(doc_start + size)), build_span
        )

    # Epoch -1 covers the tail of the document in which the first block starts.
    offset = pmod(col("before") - col("start"), source_size)
    epochs = sequence(lit(-1), lit(max_repeats - 1))
    spans = flatten(
        transform(
            epochs, lambda epoch: let(offset + epoch * source_size, find_overlaps)
        )
    )
    return F.filter(spans, lambda span: span["tokens"] > 0)
