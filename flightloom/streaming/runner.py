"""Streaming sources, and the sink that publishes each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from flightloom.schema import Table
from flightloom.sources.store import Draft, TableStore


def stream_parquet(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's declared schema."""
    return _file_stream(spark, files_per_batch).schema(table.schema).parquet(folder)


def stream_csv_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw CSV lines from a folder and its subfolders, each with its file's `_metadata`."""
    return (
        _file_stream(spark, files_per_batch).text(folder).select("value", "_metadata")
    )


def publish_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes each micro-batch as one version of `store`.

    The batch ID is committed with the tables. Spark replays the last batch after a failure, and the
    replay is skipped if that batch was already published, which gives exactly-once semantics.

    With a trigger `interval` such as "1 minute", the query keeps running. Without one, it processes all
    available data and stops; a restart resumes from the checkpoint.
    """

    def publish_once(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Track batch IDs per query ID: a new checkpoint resets the batch IDs and gets a new query ID.
        last_batch_key = f"last_batch_of_{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        draft = TableStore(spark, store.root.location).draft()
        if batch_id > draft.marks.get(last_batch_key, -1):
            apply_batch(draft, batch)
            draft.marks[last_batch_key] = batch_id
            draft.publish()
        else:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(publish_once)
    )
    return writer.option(
        "checkpointLocation", store.root.path(f"_streams/{name}")
    ).start()


def _file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
