"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. If a document span must match m of the window's
n shingles, it must match at least one of any n - m + 1 of them. Shingles are therefore sorted by ascending corpus
frequency, and only that prefix of each window is joined. Candidates that pass the length and positional filters
are then verified word by word. Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008.

Document text is scanned twice and never shuffled. The benchmark can be any size: tasks receive only a bit filter
of bounded size, which prunes shingles that can't match before the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    asc_nulls_first,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from flightloom.llm.arrays import (
    LETTER_OR_DIGIT,
    PackedWords,
    enumerate_counts,
    split_batches,
)
from flightloom.llm.frames import (
    Workspace,
    covered_length,
    select_keyed_texts,
    let,
    merge_spans,
    named,
    row_key,
    text_of,
    exclude_keys,
)
from flightloom.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Cap the filter at 2^28 bits (32 MB). A fuller filter sends more false positives to the join but has no false negatives.
_MAX_FILTER_BITS = 28
_PROBE_SCHEMA = "struct<shingle: long, position: long, before: long, context: binary>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Report the spans in each row of `docs` that match a window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. A span of the same length matches if at least
    a `containment` fraction of the window's shingles appear at the same offsets; 1.0 requires identical words.

    The result has the id, the row's `key`, `n_words`, the merged half-open word spans `hits`, their total length
    `n_hit`, the sorted `items` (ids as strings) and `contaminated`. Null or empty texts and items have no words.
    Duplicate rows are each reported, and ids may be null or non-unique. Items with a null id match but aren't listed.
    An empty benchmark flags nothing, and empty input produces empty output.
    """
    if min(window, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle_words must be positive, and containment above 0 and at most 1"
        )
    docs = select_keyed_texts(docs, id_column, text_column)
    items = benchmark.select(
        named(item_column).cast("string"), text_of(item_text_column)
    ).toDF("item", "text")
    with Workspace(docs.sparkSession) as workspace:
        extract_windows = partial(
            _extract_windows, window=window, shingle_words=shingle_words
        )
        windows = workspace.table(
            items.mapInArrow(
                extract_windows,
                "item string, window string, width long, shingles array<long>",
            )
        )
        widths = [row.width for row in windows.select("width").distinct().collect()]
        prefixes = workspace.table(
            _select_prefix_shingles(workspace, windows, docs, widths, containment)
        )

        extract_probes = partial(
            _extract_probes,
            wanted=_build_bit_filter(workspace, prefixes),
            widths=widths,
            reach=window - 1,
        )
        schema = f"id {docs.schema['id'].dataType.simpleString()}, key string, n_words long, probes array<{_PROBE_SCHEMA}>"
        doc_probes = workspace.table(docs.mapInArrow(extract_probes, schema))
        matches = workspace.table(
            _verify_candidates(
                doc_probes.select("key", "n_words", inline("probes")).join(
                    prefixes, "shingle"
                )
            )
        )

        spans = matches.groupBy("key").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        matched_items = matches.join(
            windows.select("window", "item"), "window"
        ).groupBy("key")
        matched_items = matched_items.agg(
            sort_array(collect_set("item")).alias("items")
        )
        report = doc_probes.join(
            spans.join(matched_items, "key"), "key", "left"
        ).withColumn("hits", merge_spans(col("spans")))
        return materialize(
            report.select(
                col("id").alias(id_column),
                "key",
                "n_words",
                "hits",
                covered_length(col("hits")).alias("n_hit"),
                coalesce("items", array().cast("array<string>")).alias("items"),
                col("spans").isNotNull().alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    report = find_contamination(
        docs, benchmark, id_column=id_column, text_column=text_column, **options
    )
    return exclude_keys(
        docs,
        row_key(id_column, text_column),
        materialize(report.where("contaminated").select("key")),
    )


def _select_prefix_shingles(
    workspace: Workspace,
    windows: DataFrame,
    docs: DataFrame,
    widths: list[int],
    containment: float,
) -> DataFrame:
    """Select each distinct window's rarest shingles, with their `offset` and the required match count (`needed`)."""
    shingles = windows.drop("item").distinct().withColumn("size", size("shingles"))
    shingles = shingles.select(
        "window", "width", "size", posexplode("shingles").alias("offset", "shingle")
    )
    bit_filter = _build_bit_filter(
        workspace, windows.select(explode("shingles").alias("shingle"))
    )
    counts = docs.select("text").mapInArrow(
        partial(_count_shingles, wanted=bit_filter, widths=widths),
        "shingle long, count long",
    )
    counts = workspace.table(
        counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )

    rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "shingle", "offset"
        )
    )
    min_matches = ceil(col("size") * lit(containment).cast("decimal(10, 9)"))
    ranked = shingles.join(counts, "shingle", "left").withColumns(
        {"rank": rank, "needed": min_matches}
    )
    return ranked.where("rank <= size - needed + 1 AND count IS NOT NULL").drop(
        "rank", "count"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Verify the candidates from the prefix join and return the matches (`key`, `window`, `start`, `end`)."""
    length = expr("size + width - 1")
    start = expr("position - offset")
    long_enough = col("n_words") >= length
    in_bounds = start.between(0, col("n_words") - length)
    context_words = regexp_extract_all(col("context").cast("string"), lit(WORD), 0)
    span_words = F.slice(context_words, expr("before - offset + 1"), length)

    def count_matching_shingles(word_matches: Column) -> Column:
        positions = sequence(lit(1), col("size"))
        return size(
            F.filter(
                positions,
                lambda pos: array_min(F.slice(word_matches, pos, col("width"))),
            )
        )

    match_count = let(
        zip_with(span_words, split("window", " "), lambda left, right: left == right),
        count_matching_shingles,
    )
    matches = candidates.where(
        when(long_enough & in_bounds, match_count >= col("needed"))
    )
    return matches.select(
        "key", "window", start.alias("start"), (start + length).alias("end")
    )


def _build_bit_filter(workspace: Workspace, shingles: DataFrame) -> Broadcast:
    """Build and broadcast a bitset of 64-bit words, setting the bit indexed by the low bits of each `shingle`."""
    distinct_count = shingles.select(approx_count_distinct("shingle")).first()[0]
    index_bits = min(_MAX_FILTER_BITS, max(20, (2048 * distinct_count).bit_length()))
    bit_index = col("shingle").bitwiseAND((1 << index_bits) - 1)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )
    word_masks = (
        shingles.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(1 << (index_bits - 6), np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    broadcast_filter = workspace.spark.sparkContext.broadcast(bitset)
    workspace.callback(broadcast_filter.unpersist)
    return broadcast_filter


def _extract_windows(
    batches: Iterable[pa.RecordBatch], window: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's sliding windows as space-joined text along with the hashes of their `width`-word shingles."""
    for batch, texts in split_batches(batches, "text"):
        texts = texts.lowered()
        words = texts.split(LETTER_OR_DIGIT)
        lengths = np.minimum(words.counts(), window)
        item_indices, window_offsets = enumerate_counts(
            np.where(lengths > 0, words.counts() - lengths + 1, 0)
        )
        starts, lengths = (
            words.bounds[item_indices] + window_offsets,
            lengths[item_indices],
        )
        widths = np.minimum(lengths, shingle_words)

        hashes = words.shingles(words.hashes(), min(window, shingle_words))[0].view(
            np.int64
        )
        window_indices, shingle_offsets = enumerate_counts(lengths - widths + 1)
        shingles = _group_into_lists(
            pa.array(hashes[starts[window_indices] + shingle_offsets]),
            window_indices,
            len(starts),
        )
        word_bytes = texts.excerpts(words.starts, words.ends).to_pylist()
        window_texts = [
            b" ".join(word_bytes[start : start + length])
            for start, length in zip(starts.tolist(), lengths.tolist())
        ]
        columns = [
            batch["item"].take(item_indices),
            pa.array(window_texts, pa.binary()).view(pa.string()),
            widths,
            shingles,
        ]
        yield pa.record_batch(columns, ["item", "window", "width", "shingles"])


def _filter_shingles(
    words: PackedWords, wanted: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the shingles that pass the bit filter `wanted`, in word order."""
    hashes = words.hashes()
    matches = [(np.zeros(0, np.int64),) * 2]
    for width in widths:
        shingles, remaining = words.shingles(hashes, width)
        shingles = shingles.view(np.int64)
        is_set = wanted[(shingles >> 6) & (len(wanted) - 1)] >> (shingles & 63) & 1
        positions = np.flatnonzero(is_set.astype(bool) & (remaining >= width))
        matches.append((positions, shingles[positions]))
    positions, shingles = map(np.concatenate, zip(*matches))
    order = np.argsort(positions, kind="stable")
    return positions[order], shingles[order]


def _count_shingles(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for _, texts in split_batches(batches, "text"):
        _, shingles = _filter_shingles(
            texts.lowered().split(LETTER_OR_DIGIT), wanted.value, widths
        )
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), ["shingle", "count"]
        )


def _extract_probes(
    batches: Iterable[pa.RecordBatch],
    wanted: Broadcast,
    widths: Sequence[int],
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefix shingles, with up to `reach` words of `context` on either side."""
    for batch, texts in split_batches(batches, "text"):
        texts = texts.lowered()
        words = texts.split(LETTER_OR_DIGIT)
        positions, shingles = _filter_shingles(words, wanted.value, widths)
        row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        first = np.maximum(positions - reach, words.bounds[row_indices])
        last = np.minimum(positions + reach, words.bounds[row_indices + 1] - 1)
        fields = [
            shingles,
            positions - words.bounds[row_indices],
            positions - first,
            texts.excerpts(words.starts[first], words.ends[last]),
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["shingle", "position", "before", "context"]
        )
        columns = [
            batch["id"],
            batch["key"],
            words.counts(),
            _group_into_lists(probes, row_indices, len(batch)),
        ]
        yield pa.record_batch(columns, ["id", "key", "n_words", "probes"])


def _group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Group `values` into `num_groups` lists. The values must already be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )
