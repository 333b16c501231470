"""Iterative graph operators over an edge list with the columns `source` and `target`.

Each iteration is a join and an aggregation. Results are checkpointed to shared storage, which truncates
lineage and limits recomputation after an executor failure to the work since the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from flightloom.session import materialize, temporary_table


class IterationCheckpoint(ExitStack):
    """Retains only the latest checkpoint until the context exits, so disk usage doesn't grow with iterations."""

    def advance(self, df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
        """Checkpoint the next iteration's result and compute its convergence `metric` in the same job."""
        observation = Observation()
        with self.pop_all():
            checkpointed_df = self.enter_context(
                temporary_table(df.observe(observation, metric.alias("metric")))
            )
        return checkpointed_df, observation.get["metric"]


def shortest_hops(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the minimum `hops` from each node to every other reachable node, per `within` group.

    Each iteration extends only the longest known paths, using known paths of up to half their length.
    Early iterations, where hubs make the frontier large, therefore add single edges, while a long
    chain still needs only a logarithmic number of iterations.
    """
    path_keys = [*within, "source", "target"]
    not_loop = col("source") != col("target")
    direct = (
        edges.where(not_loop).select(path_keys).distinct().withColumn("hops", lit(1))
    )
    with IterationCheckpoint() as checkpoint:
        paths, max_hops = checkpoint.advance(direct, F.max("hops"))
        depth = 1
        while max_hops == depth:
            stride = max(1, depth // 2)
            frontier = paths.where(col("hops") == depth).select(
                *within, "source", col("target").alias("_via")
            )
            tails = paths.where(col("hops") <= stride).withColumnRenamed(
                "source", "_via"
            )
            extended = frontier.join(tails, [*within, "_via"]).select(
                *path_keys, (col("hops") + depth).alias("hops")
            )
            shortest = (
                paths.unionByName(extended.where(not_loop))
                .groupBy(path_keys)
                .agg(F.min("hops").alias("hops"))
            )
            paths, max_hops = checkpoint.advance(shortest, F.max("hops"))
            depth += stride
        return materialize(paths)


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    steps_per_check: int = 8,
) -> DataFrame:
    """Compute each `node`'s PageRank `score` within a relative `tolerance`. Edges must have a positive `weight`.

    Iterates visits = 1 + damping * (incoming contributions) and normalizes the result to sum to 1, which is
    equivalent to redistributing the score of dangling nodes uniformly. In this form, each node's relative
    error is bounded by the largest change in the last step, so convergence can be checked explicitly.
    `edges` is read several times, so materialize it if it is expensive to compute.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("_leaving"))
    transitions = edges.join(out_weights, "source").select(
        "source", "target", expr("weight / _leaving AS share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
    )
    links = materialize(transitions.unionByName(self_loops)).withColumnRenamed(
        "source", "node"
    )

    new_visits = 1 + damping * F.sum(col("visits") * col("share"))
    prev_visits = F.max(when(col("node") == col("target"), col("visits")))
    visits = nodes.withColumn("visits", lit(1 / (1 - damping)))
    max_delta = float("inf")
    with IterationCheckpoint() as checkpoint:
        # Normalizing by the sum can double the relative error.
        while max_delta is not None and max_delta > tolerance / 2:
            for _ in range(steps_per_check):
                incoming = links.join(visits, "node").groupBy("target")
                visits = incoming.agg(
                    new_visits.alias("visits"),
                    F.abs(new_visits - prev_visits).alias("change"),
                )
                visits = visits.withColumnRenamed("target", "node")
            visits, max_delta = checkpoint.advance(visits, F.max("change"))
        score = col("visits") / visits.select(F.sum("visits")).scalar()
        return materialize(visits.select("node", score.alias("score")))
