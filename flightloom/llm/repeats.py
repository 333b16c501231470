"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

The corpus is too large for a single index, so it is sharded such that identical strings are always co-located:

1. Each window of `length` bytes has an anchor (minimizer): the minimum hash of its substrings of about half that
   length. Identical windows share an anchor, so a window with a unique anchor cannot be a duplicate.
2. All occurrences of an anchor are routed to one shard, whose ID comes from one of the text chunks containing it.
   Adjacent anchors usually map to the same shard, so a duplicated passage is shuffled as a single segment.
3. Each shard gets a run-length index, whose matching statistics identify the long matches. Hashes are only used
   for routing; removal is based on exact byte comparison.
4. An anchor with many occurrences is a hot key (flagged `crowded`). Its segments are deduplicated and sent to a
   dedicated shard. If that shard is still too large, it is processed recursively with longer anchors. Once an
   anchor spans the whole window, a hot key holds only exact duplicates. Shard size therefore does not grow with
   the corpus, and no data is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from flightloom.llm.arrays import PackedTexts, run_starts, split_batches
from flightloom.llm.frames import (
    Workspace,
    join_results,
    let,
    merge_spans,
    row_key,
    text_of,
)
from flightloom.llm.run_index import RunLengthIndex
from flightloom.session import materialize

_CHUNK_BYTES = 4096
_PERIODIC_PART_BYTES = 256
_SCAN_BYTES = 1 << 14
_INDEX_BYTES = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15

_ANCHOR_SCHEMA = "anchor long, key string, first long, last long, occurrences long"
_SEGMENT_SCHEMA = (
    "key string, first long, shard long, crowded boolean, data binary, copied boolean"
)
_START_RANGE_SCHEMA = "key string, first long, last long"


class ShardLimits(NamedTuple):
    """Skew limits: an anchor with more than `crowd` occurrences gets a dedicated shard of at most `crowd_bytes`.

    These limits bound the memory used by an index and do not affect the result.
    """

    crowd: int = 64
    crowd_bytes: int = 1 << 20


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    *,
    limits: ShardLimits = ShardLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Returns every row with two added columns: `removed`, the maximal removed ranges as half-open byte spans
    (`start`, `end`), and `kept`, the remaining bytes. `kept` is binary because a span can split a character.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Nothing is removed from null, empty or short texts. Identical rows count as duplicates of
    each other, IDs may be null or non-unique, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    key = row_key(id_column, text_column)
    data = text_of(text_column).cast("binary")
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select(
            key.alias("key"), data.alias("data"), lit(False).alias("copied")
        )
        starts = _find_repeated_starts(workspace, texts, length, length // 2, limits)
        span = struct(col("first").alias("start"), (col("last") + length).alias("end"))
        spans_by_key = materialize(
            starts.groupBy("key").agg(collect_set(span).alias("spans"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = merge_spans(result["spans"])
        return {
            "removed": removed,
            "kept": let(data, lambda text: let(removed, partial(_remove_spans, text))),
        }

    return join_results(docs, key, spans_by_key, build_output_columns)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given sorted byte spans removed."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")


def _find_repeated_starts(
    workspace: Workspace, texts: DataFrame, length: int, slack: int, limits: ShardLimits
) -> DataFrame:
    """Return the ranges (`key`, `first`, `last`) of start offsets of repeated windows.

    `texts` holds the bytes in `data`, with `copied` set on rows that represent multiple duplicates. Anchors are
    `slack` bytes shorter than windows.
    """
    anchors = workspace.table(
        texts.mapInArrow(
            partial(_find_anchors, length=length, slack=slack), _ANCHOR_SCHEMA
        )
    )
    is_hot = count("*") > limits.crowd
    default_shard = F.min(xxhash64("key", floor(col("first") / _CHUNK_BYTES)))
    shard = when(is_hot, col("anchor")).otherwise(default_shard).alias("shard")
    shard_map = anchors.groupBy("anchor").agg(
        shard, is_hot.alias("crowded"), F.sum("occurrences").alias("occurrences")
    )
    shard_map = shard_map.where("occurrences > 1").drop("occurrences")
    shard_map, num_hot_anchors = workspace.counted_table(shard_map, col("crowded"))

    route = struct("first", "last", "shard", "crowded")
    routes = (
        anchors.join(shard_map, "anchor")
        .groupBy("key")
        .agg(sort_array(collect_set(route)).alias("routes"))
    )
    routed = texts.join(workspace.table(routes), "key")
    segments = workspace.table(
        routed.mapInArrow(partial(_extract_segments, length=length), _SEGMENT_SCHEMA)
    )

    def find_matches(df: DataFrame) -> DataFrame:
        df = df.repartition("shard").sortWithinPartitions("shard")
        return df.mapInArrow(
            partial(_mark_long_matches, length=length), _START_RANGE_SCHEMA
        )

    matches = find_matches(segments.where("NOT crowded"))
    if not num_hot_anchors:
        return matches

    hot_segments = segments.where("crowded")
    digest = substring(sha2("data", 256), 1, 32)
    deduped = hot_segments.groupBy("shard", "data").agg(
        ((count("*") > 1) | bool_or("copied")).alias("copied")
    )
    deduped = workspace.table(
        deduped.withColumns({"key": digest, "first": lit(0).cast("bigint")})
    )
    shard_sizes = deduped.groupBy("shard").agg(F.sum(F.length("data")).alias("bytes"))
    oversized, num_oversized = workspace.counted_table(
        shard_sizes.where(col("bytes") > limits.crowd_bytes)
    )
    if num_oversized and slack:
        refined = _find_repeated_starts(
            workspace,
            deduped.join(oversized, "shard", "left_semi"),
            length,
            slack // 16,
            limits,
        )
        hot_matches = find_matches(deduped.join(oversized, "shard", "left_anti")).union(
            refined
        )
    else:
        hot_matches = find_matches(deduped)

    # Merge each distinct segment's ranges before joining back, so the join yields about one row per duplicate.
    ranges = collect_list(
        struct(col("first").alias("start"), (col("last") + 1).alias("end"))
    )
    hot_matches = workspace.table(
        hot_matches.groupBy(col("key").alias("digest")).agg(
            merge_spans(ranges).alias("ranges")
        )
    )
    joined = hot_segments.select("key", "first", digest.alias("digest")).join(
        hot_matches, "digest"
    )
    return matches.union(
        joined.select("*", inline("ranges")).selectExpr(
            "key", "first + start", "first + end - 1"
        )
    )


def _find_anchors(
    batches: Iterable[pa.RecordBatch], length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of windows that share an anchor. In periodic text, one range has many anchor `occurrences`."""
    for batch, (data, bounds) in split_batches(batches, "data"):
        num_windows = len(data) - length + 1
        if num_windows < 1:
            continue
        changes, anchors = _minimizers(data, length, slack)
        edges = np.concatenate([bounds, bounds - length + 1])
        first = np.union1d(changes, edges[(edges > 0) & (edges < num_windows)])
        last = np.append(first[1:], num_windows) - 1
        rows = np.searchsorted(bounds, first, side="right") - 1
        within_one_text = last + length <= bounds[rows + 1]
        rows = rows[within_one_text]
        first = first[within_one_text]
        last = last[within_one_text]

        anchors = anchors[np.searchsorted(changes, first, side="right") - 1].view(
            np.int64
        )
        first = first - bounds[rows]
        last = last - bounds[rows]
        heads = run_starts(
            anchors,
            rows,
            _periodic_parts(run_starts(anchors, rows), first, last, slack),
        )
        counts = np.diff(heads, append=len(first))
        occurrences = (
            counts + batch["copied"].to_numpy(zero_copy_only=False)[rows[heads]]
        )
        columns = [
            anchors[heads],
            batch["key"].take(rows[heads]),
            first[heads],
            last[heads + counts - 1],
            occurrences,
        ]
        yield pa.record_batch(
            columns, ["anchor", "key", "first", "last", "occurrences"]
        )


def _periodic_parts(
    heads: np.ndarray, first: np.ndarray, last: np.ndarray, slack: int
) -> np.ndarray:
    """Assign part IDs within each run of ranges sharing an anchor. Ranges in the same part are merged.

    Only the two ends of a run depend on the surrounding text, so they get separate parts. The interior parts are
    then identical wherever that period occurs, regardless of run length, and deduplicate to a few segments.
    """
    counts = np.diff(heads, append=len(first))
    after_start = first - 1 - np.repeat(last[heads], counts)
    before_end = np.repeat(last[heads + counts - 1], counts) - last
    return np.where(
        before_end <= slack, -2, np.maximum(after_start // _PERIODIC_PART_BYTES, -1)
    )


def _minimizers(
    data: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in `data` where the minimizer position changes, and the anchor hash at each."""
    chunk_size = min(len(data), _SCAN_BYTES + length - 1)
    powers = np.cumprod(np.full(chunk_size, _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(chunk_size, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
    offsets = np.arange(chunk_size, dtype=np.uint64)
    offset_mask = np.uint64((1 << chunk_size.bit_length()) - 1)
    results = []
    for start in range(0, len(data) - length + 1, _SCAN_BYTES):
        chunk = data[start : start + chunk_size]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[length - slack :] - prefix_sums[: slack - length]
        hashes *= inverses[: len(hashes)]

        minima = hashes & ~offset_mask | offsets[: len(hashes)]
        width = 1
        while width <= slack:
            step = min(width, slack + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = run_starts(minima)
        anchor_offsets = (minima[changes] & offset_mask).view(np.int64)
        results.append(
            (start + changes, start + anchor_offsets, hashes[anchor_offsets])
        )
    changes, anchor_offsets, anchors = map(np.concatenate, zip(*results))
    heads = run_starts(anchor_offsets)
    return changes[heads], anchors[heads]


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each route's windows, merging adjacent routes to a shard into one segment."""
    for batch, texts in split_batches(batches, "data"):
        routes = batch["routes"]
        rows = np.repeat(np.arange(len(batch)), routes.value_lengths())
        first, last, shard, is_hot = (
            field.to_numpy(zero_copy_only=False) for field in routes.flatten().flatten()
        )
        # Don't merge hot-key routes, so the same anchor in the same context always yields the same segment.
        group_ids = np.cumsum(is_hot | (first != np.roll(last, 1) + 1))
        heads = run_starts(rows, shard, is_hot, group_ids)
        rows = rows[heads]
        first = first[heads]
        last = last[np.append(heads[1:], len(last)) - 1]
        data = texts.excerpts(
            texts.bounds[rows] + first, texts.bounds[rows] + last + length
        )
        columns = [
            batch["key"].take(rows),
            first,
            shard[heads],
            is_hot[heads],
            data,
            batch["copied"].take(rows),
        ]
        yield pa.record_batch(
            columns, ["key", "first", "shard", "crowded", "data", "copied"]
        )


def _mark_long_matches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_shard(batches):
        # Index at most two copies of each segment: the second already makes the whole segment a match.
        encoded = segments["data"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        duplicates = np.flatnonzero(
            np.bincount(codes, 1 + segments["copied"].to_numpy()) > 1
        )
        index = RunLengthIndex.build(
            PackedTexts.of(
                encoded.dictionary.take(np.append(np.arange(num_distinct), duplicates))
            )
        )

        is_long = (
            index.matching_statistics()[: index.ends[num_distinct - 1] + 1] >= length
        )
        first, end = np.flatnonzero(np.diff(is_long, prepend=False)).reshape(-1, 2).T
        match_codes = np.searchsorted(index.ends, first)
        segment_start = np.append(0, index.ends + 1)[match_codes]
        matches = pa.table(
            {
                "kind": match_codes,
                "lowest": first - segment_start,
                "highest": end - 1 - segment_start,
            }
        )

        locations = segments.select(["key", "first"]).append_column(
            "kind", pa.array(codes, pa.int64())
        )
        locations = locations.join(
            matches, "kind", join_type="inner", use_threads=False
        )
        first, last = (
            locations["first"].to_numpy() + locations[bound].to_numpy()
            for bound in ("lowest", "highest")
        )
        yield from pa.table(
            {"key": locations["key"], "first": first, "last": last}
        ).to_batches()


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch shard-sorted rows into tables of complete shards, large enough to amortize building an index."""
    buffer, buffer_bytes, current_shard = [], 0, None
    for batch, texts in split_batches(batches, "data"):
        shards = batch["shard"].to_numpy()
        shard_bounds = [*run_starts(shards).tolist(), len(batch)]
        offset = 0
        for start, end in zip(shard_bounds, shard_bounds[1:]):
            if buffer_bytes >= _INDEX_BYTES and shards[start] != current_shard:
                yield pa.Table.from_batches(
                    [*buffer, batch.slice(offset, start - offset)]
                )
                buffer, buffer_bytes, offset = [], 0, start
            buffer_bytes = buffer_bytes + texts.bounds[end] - texts.bounds[start]
            current_shard = shards[start]
        buffer.append(batch.slice(offset))
    if buffer:
        yield pa.Table.from_batches(buffer)
