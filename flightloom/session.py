"""Spark session setup, shared scratch storage, and helpers for materialization and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from flightloom.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # AQE regenerates the plan description on every update, and the default format is verbose.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. Job results don't depend on these settings."""
    builder = SparkSession.builder.appName("flightloom").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flightloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, retained for the lifetime of the application."""
    return ScratchFolder(spark, get_shared_folder(spark)).new_path(label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and truncate the lineage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet, so broadcast decisions use the actual table size."""
    return _round_trip_parquet(rows, new_scratch_location(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for a `with` block. Unlike caching, this survives executor loss and saves executor memory."""
    with ScratchFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ).temporary_path() as path:
        yield _round_trip_parquet(rows, path)


@contextmanager
def totalled_table(
    rows: DataFrame, /, **totals: Column
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield a `temporary_table` and the counts or sums observed while writing it. Null metrics default to 0."""
    observation = Observation()
    with temporary_table(
        rows.observe(observation, *(expr.alias(name) for name, expr in totals.items()))
    ) as table:
        metrics = observation.get
        yield table, {name: metrics.get(name) or 0 for name in totals}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
