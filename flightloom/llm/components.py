"""Distributed connected components for graphs of any size.

Each task first contracts its local subgraph. Components that span partitions are merged with the large-star and
small-star steps from Kiveris et al., "Connected components in MapReduce and beyond", 2014.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from flightloom.llm.frames import Workspace

EDGES_PER_TASK = 1_000_000


def connected_components(
    workspace: Workspace, pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in an edge list of two long columns with its minimum reachable node id as `component`.

    The minimum node of each component is omitted from the result. Iterates until convergence.
    """
    src, dst = map(col, pairs.columns)
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    while True:
        edges, num_edges = workspace.counted_table(edges)
        coalesced = edges.coalesce(max(1, math.ceil(num_edges / edges_per_task)))
        edges = workspace.table(
            coalesced.mapInArrow(
                lambda batches: _contract(batches, edges_per_task),
                "node long, component long",
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(workspace, workspace.table(_large_star(workspace, edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("node", "1 AS down").union(
        edges.selectExpr("component", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("edges")
    )
    return degrees.where("down > 0 AND edges > 1").isEmpty()


def _min_neighbours(workspace: Workspace, edges: DataFrame) -> DataFrame:
    # Materialize the aggregate so it is a plain join input, which lets Spark split skewed nodes' edges across tasks.
    return workspace.table(edges.groupBy("node").agg(F.min("component").alias("least")))


def _large_star(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum neighbour."""
    joined = edges.join(
        _min_neighbours(workspace, edges).toDF("component", "least"),
        "component",
        "left",
    )
    return joined.select("node", coalesce("least", "component").alias("component"))


def _small_star(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(workspace, edges)
    neighbour_edges = (
        edges.join(min_neighbours, "node")
        .where("component != least")
        .select("component", "least")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "component").distinct()


def _contract(
    batches: Iterable[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= edges_per_task:
            yield _local_components(pa.Table.from_batches(pending))
            pending = []
    if pending:
        yield _local_components(pa.Table.from_batches(pending))


def _local_components(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find in memory and return an edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes[children], nodes[parents[children]]], ["node", "component"]
    )
