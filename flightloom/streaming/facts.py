"""Load facts from a stream of staged flights, deduplicating across micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.dates import to_year_month
from flightloom.plans.cleaning import (
    CodeLists,
    zero_fill_operated,
    first_records,
    validate_records,
)
from flightloom.schema import Field, Table
from flightloom.sources.store import Draft, TableStore, Version
from flightloom.streaming.runner import publish_batches
from flightloom.streaming.upsert import upserted
from flightloom.tables import FACT_SOURCE, FLIGHT_DETAILS, FLIGHTS

# The earliest record of each flight. Records with an exclusion `reason` aren't facts, but they are
# retained so that a later duplicate isn't loaded instead.
STREAMED_FLIGHTS = Table(
    "streamed_flights",
    (
        *FLIGHTS.pick("src_seq", *FACT_SOURCE),
        Field("flight_date", "date"),
        Field("reason", "string"),
        Field("flight_month", "int"),
    ),
    primary_key=("src_seq",),
    partition_by=("flight_month",),
    cluster_by=("flight_date",),
    sort_by=("reason", "flight_date"),
)

_COUNTS = ("rows_read", "rows_excluded", "rows_loaded")


def start_fact_load(
    flights: DataFrame, lists: CodeLists, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming fact load that matches a batch load of all records so far, regardless of arrival order."""
    # Spark can't prune source columns from inside `foreachBatch`, so select them up front.
    projected_df = flights.select("src_seq", *FACT_SOURCE)
    return publish_batches(
        projected_df, store, "fact_load", partial(_load_batch, lists), interval
    )


def streamed_facts(version: Version) -> DataFrame:
    """Return the loaded flights, identified by their natural key."""
    return (
        version.scan_table(STREAMED_FLIGHTS)
        .where(col("reason").isNull())
        .select("src_seq", *FLIGHT_DETAILS)
    )


def running_counts(version: Version) -> dict[str, int]:
    """Return cumulative counts of records read, excluded, loaded and removed as duplicates."""
    counts = {name: version.marks.get(name, 0) for name in _COUNTS}
    return {
        **counts,
        "duplicates_removed": counts["rows_read"]
        - counts["rows_excluded"]
        - counts["rows_loaded"],
    }


def _load_batch(lists: CodeLists, draft: Draft, batch: DataFrame) -> None:
    # Map all invalid dates to month 0 so that bad data can't inflate the partition count.
    month = coalesce(to_year_month(col("flight_date")), lit(0))
    incoming_df = zero_fill_operated(
        validate_records(first_records(batch), lists)
    ).withColumn("flight_month", month)
    inverted_src_seq = bitwise_not("src_seq")
    with upserted(draft, STREAMED_FLIGHTS, incoming_df, inverted_src_seq) as upsert:
        outcome = when(col("reason").isNull(), "rows_loaded").otherwise("rows_excluded")
        deltas_df = (
            upsert.arrived.select(lit("rows_read").alias("figure"), "copies")
            .union(upsert.added.select(outcome, lit(1)))
            .union(upsert.displaced.select(outcome, lit(-1)))
        )
        for counter_name, delta in deltas_df.groupBy("figure").sum().collect():
            draft.advance(counter_name, delta)
