"""Stage flight CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from flightloom.plans.staging import FLIGHT_FILES, append_lines
from flightloom.sources.csv_input import to_line_table
from flightloom.sources.store import Draft, TableStore, Version
from flightloom.streaming.runner import publish_batches
from flightloom.tables import REJECTED_LINES, FLIGHTS_WITH_LINEAGE


def start_flight_staging(
    lines_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append each new file's valid rows to the staged flights and quarantine its rejected lines.

    `lines_df` comes from `stream_csv_text`, or is a stream of line tables in which each batch holds whole files.
    Source sequence numbers continue from those already staged, so deduplication prefers earlier deliveries.
    """
    return publish_batches(lines_df, store, "flight_staging", _stage_batch, interval)


def staged_file_counts(version: Version) -> DataFrame:
    """Return the read, staged and rejected row counts and a control total for each flight file."""
    staged_df = version.scan_table(FLIGHTS_WITH_LINEAGE).select(
        "file_name", "departure_delay"
    )
    rejected_df = version.scan_table(REJECTED_LINES, [(FLIGHT_FILES.label,)]).select(
        "file_name", "reason"
    )
    lines_df = staged_df.unionByName(rejected_df, allowMissingColumns=True)
    return lines_df.groupBy("file_name").agg(
        count("*").alias("rows_read"),
        count_if(col("reason").isNull()).alias("rows_staged"),
        count("reason").alias("rows_rejected"),
        F.sum("departure_delay").alias("sum_departure_delay"),
    )


def _stage_batch(draft: Draft, batch: DataFrame) -> None:
    append_lines(
        draft,
        FLIGHT_FILES,
        batch if "line_id" in batch.columns else to_line_table(batch),
    )
