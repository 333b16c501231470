"""Near-duplicate document clustering with a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search", 2005.

1. Documents with identical shingle sets collapse into one node, so exact duplicates cost the same as one document.
2. Each tree sorts the nodes by a sequence of min-hashes. A region (LSH bucket) holds the nodes that share the
   first `min_depth` hashes. Trees are range-partitioned evenly, so a skewed region is spread over many tasks.
3. A node's candidates are its neighbours with the longest common prefix. The depth is adaptive: a short prefix is
   enough in a sparse region, while only the deepest matches count in a dense one. Candidates therefore grow linearly
   with the node count. They are verified on the full shingle sets, and the edges are merged into connected components.
4. Neighbour search can miss edges, so each region that still has several components is compared block by block,
   using a similarity upper bound that never rejects a true edge. Nodes in the same component aren't compared.

The result is the connected components of all edges whose nodes share a region in any tree, regardless of region size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from flightloom.llm.arrays import PackedTexts, to_list_array, mix64, split_batches
from flightloom.llm.components import connected_components
from flightloom.llm.frames import (
    Workspace,
    select_keyed_texts,
    temp_column_name,
    row_digest,
    row_key,
)
from flightloom.llm.shingle_sets import ShingleSets
from flightloom.session import materialize

# Number of tree levels below the region prefix, each labelled with one byte.
_PATH_LEVELS = 4


@dataclass(frozen=True)
class LSHForest:
    """Settings for matching texts whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    A pair with similarity s shares no region with probability (1 - s ** min_depth) ** trees: by default 3 in a
    million at 0.8, and 4 in ten trillion at 0.9. Reduce `min_depth` for a lower threshold. `neighbours` and
    `block_size` affect only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    min_depth: int = 5
    neighbours: int = 2
    block_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.shingle_words,
            self.trees,
            self.min_depth,
            self.neighbours,
            self.block_size,
        )
        if min(counts) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Counts must be positive, and threshold above 0 and at most 1"
            )

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        """Check `intersection / union >= threshold` in integer arithmetic, rounding the threshold to six decimals."""
        return intersection * 1_000_000 >= union * round(self.threshold * 1_000_000)


def find_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `key`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle counts as a single
    shingle. Null and empty texts have no shingles and never match. `kept` marks the row with the smallest id in
    each component, with nulls last and ties broken by a hash of the text; rows with the same id and text get
    the same result. Empty input produces empty output.
    """
    docs = select_keyed_texts(docs, id_column, text_column)
    schema = f"id {docs.schema['id'].dataType.simpleString()}, key string, n_shingles long, digest binary"
    with Workspace(docs.sparkSession) as workspace:
        compute_sketches = partial(_compute_sketches, forest=forest)
        sketches = workspace.table(
            docs.mapInArrow(
                compute_sketches, f"{schema}, regions array<long>, paths array<long>"
            )
        )
        first_doc = F.min(struct(isnull("id").alias("unnamed"), "id", "key")).alias(
            "first"
        )
        nodes = sketches.where("n_shingles > 0").groupBy("digest").agg(first_doc)
        nodes = workspace.table(nodes.withColumn("node", monotonically_increasing_id()))

        nodes = _with_component(
            nodes,
            _find_components(
                workspace, docs, sketches, nodes.select("first.key", "node"), forest
            ),
        )
        representatives = workspace.table(
            nodes.groupBy("component").agg(F.min("first").alias("leader"))
        )
        representative_by_digest = workspace.table(
            nodes.join(representatives, "component").select("digest", "leader")
        )
        return materialize(
            sketches.join(representative_by_digest, "digest", "left").select(
                col("id").alias(id_column),
                "key",
                "n_shingles",
                expr("if(leader IS NULL, id, leader.id) AS component_id"),
                expr("leader IS NULL OR leader.key = key AS kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per `find_near_duplicates` component, even if that row has exact duplicates."""
    key_column = temp_column_name()
    rank_column = temp_column_name()
    representatives = find_near_duplicates(
        docs, forest, id_column=id_column, text_column=text_column
    ).where("kept")
    docs = docs.withColumns(
        {key_column: row_key(id_column, text_column), rank_column: row_digest(docs)}
    )
    docs = docs.join(
        representatives.select(col("key").alias(key_column)), key_column, "left_semi"
    )
    docs = docs.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(rank_column)),
    )
    return docs.where(col(rank_column) == 1).drop(key_column, rank_column)


def _find_components(
    workspace: Workspace,
    docs: DataFrame,
    sketches: DataFrame,
    nodes: DataFrame,
    forest: LSHForest,
) -> DataFrame:
    region_paths = arrays_zip(
        col("regions").alias("region"), col("paths").alias("path")
    )
    entries = (
        sketches.join(nodes, "key")
        .dropDuplicates(["key"])
        .select("node", inline(region_paths))
    )
    shared_regions = workspace.table(
        entries.groupBy("region").count().where("count > 1").select("region")
    )
    entries = workspace.table(entries.join(shared_regions, "region", "left_semi"))
    candidate_nodes = nodes.join(entries.select("node").distinct(), "node")
    texts = workspace.table(
        docs.join(candidate_nodes, "key").dropDuplicates(["key"]).select("node", "text")
    )

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        pairs = (
            pairs.distinct()
            .join(texts, "node")
            .join(texts.toDF("other", "other_text"), "other")
        )
        return pairs.mapInArrow(
            partial(_verify_pairs, forest=forest), "node long, other long"
        )

    components = connected_components(
        workspace, verify_candidates(_top_candidates(entries, forest))
    )
    bitmaps = texts.mapInArrow(
        partial(_compute_bitmaps, forest=forest), "node long, size long, bitmap binary"
    )
    # One edge is enough to merge two components, so each pass verifies only their most likely pairs. Regions with
    # truncated candidates are retried with a higher limit, for the components that are still disconnected.
    bitmaps, max_pairs = workspace.table(bitmaps), 4
    while True:
        candidates = _find_cross_component_pairs(
            workspace, _with_component(entries, components), bitmaps, forest, max_pairs
        )
        pairs, truncated_count = workspace.counted_table(candidates, col("more"))
        edges, edge_count = workspace.counted_table(verify_candidates(pairs))
        components = (
            connected_components(workspace, components.union(edges))
            if edge_count
            else components
        )
        if not truncated_count:
            return components
        entries = workspace.table(
            entries.join(pairs.where("more"), "region", "left_semi")
        )
        max_pairs *= forest.block_size + 1


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _top_candidates(entries: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each node's top candidates, ranked by common prefix length summed over the trees."""
    sort_keys = ["region", "path", xxhash64("region", "node")]
    trees = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    candidates = trees.mapInArrow(
        partial(_longest_prefix_neighbours, reach=forest.neighbours),
        "node long, other long, depth long",
    )
    candidates = candidates.groupBy("node", "other").agg(
        F.sum(col("depth") + forest.min_depth).alias("depth")
    )
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("depth"), "other"))
    return candidates.withColumn("rank", rank).where(col("rank") <= forest.neighbours)


def _find_cross_component_pairs(
    workspace: Workspace,
    members: DataFrame,
    bitmaps: DataFrame,
    forest: LSHForest,
    max_pairs: int,
) -> DataFrame:
    """Return candidate pairs that share a region but belong to different components.

    A region's largest component is its core. Core and non-core nodes are hashed into separate blocks, and each
    non-core block is compared with every block. Cost scales with the non-core nodes; regions without any are skipped.
    """
    component_stats = members.groupBy("region", "component").agg(
        count("*").alias("count"), bit_xor(xxhash64("node")).alias("members")
    )
    regions = component_stats.groupBy("region").agg(
        max_by("component", "count").alias("core"),
        ceil((F.sum("count") - F.max("count")) / forest.block_size).alias(
            "stray_blocks"
        ),
        ceil(F.max("count") / forest.block_size).alias("core_blocks"),
        bit_xor("members").alias("members"),
    )
    # Deduplicate regions, since several trees often produce one with the same members.
    regions = workspace.table(
        regions.where("stray_blocks > 0").dropDuplicates(["members"])
    )

    in_core = expr("component = core")
    node_hash = xxhash64("node")
    non_core_blocks = col("stray_blocks")
    block = when(in_core, non_core_blocks + pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, non_core_blocks)
    )
    paired_blocks = sequence(
        lit(0).cast("bigint"),
        non_core_blocks - 1 + when(in_core, 0).otherwise(col("core_blocks")),
    )
    assignments = members.join(regions, "region").join(bitmaps, "node")
    assignments = assignments.select(
        "region",
        "component",
        *bitmaps.columns,
        block.alias("block"),
        explode(paired_blocks).alias("meets"),
    )
    block_pairs = assignments.groupBy(
        "region", least("block", "meets"), greatest("block", "meets")
    )
    schema = "region long, node long, other long, more boolean"
    return block_pairs.applyInArrow(
        lambda block_pair: _select_candidate_links(block_pair, forest, max_pairs),
        schema,
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    depth = forest.min_depth + _PATH_LEVELS
    salts = np.arange(forest.trees * depth, dtype=np.uint64) << 32
    shifts = 8 * np.arange(_PATH_LEVELS, dtype=np.uint64)[::-1]
    for batch, texts in split_batches(batches, "text"):
        sets = ShingleSets.of(texts, forest.shingle_words)
        labels = mix64(sets.min_hashes(len(salts), forest.seed) + salts).reshape(
            len(batch), forest.trees, depth
        )
        regions = labels[..., : forest.min_depth].sum(axis=2).view(np.int64)
        paths = (
            ((labels[..., forest.min_depth :] & 255) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )
        columns = [
            batch["id"],
            batch["key"],
            sets.sizes(),
            sets.digests(),
            to_list_array(regions),
            to_list_array(paths),
        ]
        yield pa.record_batch(
            columns, ["id", "key", "n_shingles", "digest", "regions", "paths"]
        )


def _longest_prefix_neighbours(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted entry's neighbours, shortening its prefix until `reach` match or only the region remains."""
    for batch in batches:
        regions, paths, nodes = (
            batch[name].to_numpy() for name in ("region", "path", "node")
        )
        window_indices = np.arange(len(batch))[:, None] + np.r_[-reach:0, 1 : reach + 1]
        neighbours = window_indices.clip(0, len(batch) - 1)
        path_diffs = paths[neighbours] ^ paths[:, None]
        depths = sum(
            (path_diffs >> 8 * level == 0).astype(np.int64)
            for level in range(_PATH_LEVELS)
        )
        depths[
            (neighbours != window_indices) | (regions[neighbours] != regions[:, None])
        ] = -1
        cutoff_depth = np.sort(depths, axis=1)[:, -reach].clip(0)
        rows, cols = np.nonzero(depths >= cutoff_depth[:, None])
        columns = [nodes[rows], nodes[neighbours[rows, cols]], depths[rows, cols]]
        yield pa.record_batch(columns, ["node", "other", "depth"])


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for batch, texts in split_batches(batches, "text"):
        left, right = (
            ShingleSets.of(side, forest.shingle_words)
            for side in (texts, PackedTexts.of(batch["other_text"]))
        )
        intersection = left.overlaps(right)
        is_match = forest.reaches_threshold(
            intersection, left.sizes() + right.sizes() - intersection
        )
        yield batch.select(["node", "other"]).filter(is_match)


def _compute_bitmaps(
    batches: Iterable[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for batch, texts in split_batches(batches, "text"):
        sets = ShingleSets.of(texts, forest.shingle_words)
        yield pa.record_batch(
            [batch["node"], sets.sizes(), sets.parity_bits()],
            ["node", "size", "bitmap"],
        )


def _select_candidate_links(
    block_pair: pa.Table, forest: LSHForest, max_pairs: int
) -> pa.Table:
    """Return the top `max_pairs` candidates per component pair in a block pair. `more` flags truncated results."""
    block_pair = block_pair.sort_by("size")
    nodes = block_pair["node"].to_pylist()
    components = block_pair["component"].to_pylist()
    pairs_by_components = defaultdict(list)
    for upper_bound, left, right in _filter_pairs_by_parity(block_pair, forest):
        pairs_by_components[frozenset((components[left], components[right]))].append(
            (-upper_bound, nodes[left], nodes[right])
        )
    top_pairs = [
        (*pair[1:], len(pairs) > max_pairs)
        for pairs in pairs_by_components.values()
        for pair in sorted(pairs)[:max_pairs]
    ]
    pair_type = pa.struct(
        [("node", pa.int64()), ("other", pa.int64()), ("more", pa.bool_())]
    )
    region = pa.repeat(block_pair["region"][0], len(top_pairs))
    return pa.Table.from_struct_array(pa.array(top_pairs, pair_type)).add_column(
        0, "region", region
    )


def _filter_pairs_by_parity(
    block_pair: pa.Table, forest: LSHForest
) -> Iterator[tuple[float, int, int]]:
    """Yield (similarity upper bound, row, row) for pairs that pass the parity filter. Rows must be sorted by size."""
    components, sizes, blocks, paired_blocks = (
        block_pair[name].to_numpy() for name in ("component", "size", "block", "meets")
    )
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in block_pair["bitmap"].to_pylist()
    ]
    folded_offset = 0
    folded_bitmaps = np.zeros((0, 0), np.uint64)
    for row, bitmap in enumerate(bitmaps[:-1]):
        later_rows = slice(row + 1, None)
        should_compare = (blocks[later_rows] == paired_blocks[row]) & (
            components[later_rows] != components[row]
        )
        candidates = (
            row
            + 1
            + np.flatnonzero(
                should_compare & forest.reaches_threshold(sizes[row], sizes[later_rows])
            )
        )
        if not len(candidates):
            continue
        if folded_bitmaps.shape[1] != len(bitmap):
            folded_bitmaps = np.stack(
                [
                    np.bitwise_xor.reduce(longer.reshape(-1, len(bitmap)))
                    for longer in bitmaps[row:]
                ]
            )
            folded_offset = row
        hamming = np.bitwise_count(
            folded_bitmaps[candidates - folded_offset] ^ bitmap
        ).sum(axis=1, dtype=np.int64)
        numerator = sizes[row] + sizes[candidates] - hamming
        denominator = sizes[row] + sizes[candidates] + hamming
        may_match = forest.reaches_threshold(numerator, denominator)
        yield from zip(
            (numerator / denominator)[may_match].tolist(),
            repeat(row),
            candidates[may_match].tolist(),
        )
