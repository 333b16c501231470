"""Stream staged flights and later reports into the star schema that all reports, dashboards and exports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from flightloom.plans.incremental import merge_reports, merge_staged_flights
from flightloom.session import temporary_table
from flightloom.sources.store import Draft, TableStore
from flightloom.streaming.runner import publish_batches
from flightloom.tables import FACT_SOURCE, FLIGHT_FEED


def start_star_load(
    flights: DataFrame,
    feed: DataFrame,
    warehouse: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge two streams into an existing, possibly empty, star schema. Each batch publishes a complete version.

    A flight's fact row comes from its latest valid report, or else its earliest staged record, regardless of
    arrival order. One query handles both streams because a warehouse supports only one writer at a time.
    """
    combined_df = flights.select("src_seq", *FACT_SOURCE).unionByName(
        feed, allowMissingColumns=True
    )
    return publish_batches(combined_df, warehouse, "star_load", _load_batch, interval)


def _load_batch(draft: Draft, batch: DataFrame) -> None:
    # Filters aren't pushed down to a batch's sources, so each use scans both streams. Materialize the reports once.
    observation = Observation()
    observed_df = batch.observe(
        observation,
        count("src_seq").alias("records"),
        count("report_id").alias("reports"),
    )
    with temporary_table(
        observed_df.where(col("report_id").isNotNull()).select(FLIGHT_FEED.columns)
    ) as feed:
        record_count, report_count = map(observation.get.get, ("records", "reports"))
        if record_count:
            merge_staged_flights(
                draft,
                batch.where(col("src_seq").isNotNull()),
                feed if report_count else None,
            )
        elif report_count:
            merge_reports(draft, feed)
