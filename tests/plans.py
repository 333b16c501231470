"""Helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def watched_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics for the block's queries; `plans`, `shuffled_records` and `read_records` are set on exit."""
    spark_context = spark._jsc.sc()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    sql_status_store = spark._jsparkSession.sharedState().statusStore()
    metrics = SimpleNamespace()
    start_time_ms = spark._jvm.System.currentTimeMillis()
    yield metrics
    spark_context.listenerBus().waitUntilEmpty()
    recent_executions = as_java(
        sql_status_store.executionsList(
            max(0, sql_status_store.executionsCount() - 100), 100
        )
    )
    executions = [
        execution
        for execution in recent_executions
        if execution.submissionTime() >= start_time_ms
    ]
    stage_ids = {
        stage_id for execution in executions for stage_id in as_java(execution.stages())
    }
    stages = []
    for stage_id in stage_ids:
        try:
            stages.append(spark_context.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first, even recent ones. They processed no records.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
    metrics.plans = [execution.physicalPlanDescription() for execution in executions]
    metrics.shuffled_records = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.read_records = sum(stage.inputRecords() for stage in stages)
