"""Maintain the current version of each flight and live KPIs from a stream of flight reports."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide
from pyspark.sql.streaming import StreamingQuery

from flightloom.plans.cleaning import (
    CodeLists,
    latest_reports,
    select_loadable,
    report_version,
    validate_reports,
)
from flightloom.plans.gates import quarantine_rows
from flightloom.schema import Field, Table
from flightloom.session import run_concurrently
from flightloom.sources.store import Draft, TableStore, Version
from flightloom.streaming.runner import publish_batches
from flightloom.streaming.upsert import upserted
from flightloom.tables import (
    FLIGHT_DETAILS,
    FLIGHT_FEED,
    MEASURES,
    MONTH,
    NATURAL_KEY,
    REJECTED_REPORTS,
)

CURRENT_FLIGHTS = Table(
    "current_flights",
    (
        *FLIGHT_FEED.pick(
            "report_id", "reported_at", *NATURAL_KEY, *MEASURES, "cancelled"
        ),
        Field("flight_date", "date"),
    ),
    primary_key=("report_id",),
    partition_by=MONTH,
    cluster_by=("flight_date",),
    sort_by=("flight_date",),
)

# Daily pre-aggregates, so each batch only has to re-aggregate the flights on the dates it affects.
AIRLINE_DAYS = Table(
    "airline_days",
    (
        *CURRENT_FLIGHTS.pick("flight_date", "airline_code", *MONTH),
        *(Field(name, "bigint") for name in ("flights", "cancellations", "delays")),
        Field("delay_minutes", "double"),
    ),
)

AIRLINE_KPIS = Table(
    "airline_kpis",
    (
        *FLIGHT_FEED.pick("airline_code", *MONTH),
        Field("flights", "bigint"),
        Field("cancellation_rate", "double"),
        Field("avg_departure_delay", "double"),
    ),
)


def start_latest_flights(
    feed: DataFrame, lists: CodeLists, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid report for each flight and quarantine invalid reports."""
    return publish_batches(
        feed, store, "latest_flights", partial(_upsert_reports, lists), interval
    )


def start_airline_kpis(
    feed: DataFrame, lists: CodeLists, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Like `start_latest_flights`, but also publish each airline's monthly KPIs with every batch."""
    return publish_batches(
        feed, store, "airline_kpis", partial(_update_kpis, lists), interval
    )


def current_flights(version: Version) -> DataFrame:
    return version.scan_table(CURRENT_FLIGHTS).select(
        "report_id", "reported_at", *FLIGHT_DETAILS
    )


def _upsert_reports(
    lists: CodeLists, draft: Draft, batch: DataFrame
) -> list[datetime.date]:
    """Upsert a batch into the current flights and return the affected flight dates."""
    validated_df = validate_reports(batch, lists)

    def upsert() -> list[datetime.date]:
        with upserted(
            draft,
            CURRENT_FLIGHTS,
            latest_reports(select_loadable(validated_df)),
            report_version(),
        ) as result:
            return result.dates

    dates, _ = run_concurrently(
        draft.spark,
        upsert,
        lambda: quarantine_rows(draft, REJECTED_REPORTS, validated_df),
    )
    return dates


def _update_kpis(lists: CodeLists, draft: Draft, batch: DataFrame) -> None:
    """Upsert a batch and refresh the KPIs, recomputing affected dates so superseded reports no longer count."""
    flights_df = draft.scan_dates(CURRENT_FLIGHTS, _upsert_reports(lists, draft, batch))
    updated_days_df = flights_df.groupBy("flight_date", "airline_code", *MONTH).agg(
        count("*").alias("flights"),
        F.sum("cancelled").alias("cancellations"),
        count("departure_delay").alias("delays"),
        F.sum("departure_delay").alias("delay_minutes"),
    )
    draft.ensure_table(AIRLINE_DAYS)
    unchanged_days_df = draft.scan_table(AIRLINE_DAYS).join(
        updated_days_df, "flight_date", "left_anti"
    )
    draft.replace_table(
        AIRLINE_DAYS, unchanged_days_df.unionByName(updated_days_df).hint("rebalance")
    )
    by_airline_month = draft.scan_table(AIRLINE_DAYS).groupBy("airline_code", *MONTH)
    kpis_df = by_airline_month.agg(
        F.sum("flights").alias("flights"),
        (F.sum("cancellations") / F.sum("flights")).alias("cancellation_rate"),
        try_divide(F.sum("delay_minutes"), F.sum("delays")).alias(
            "avg_departure_delay"
        ),
    )
    draft.replace_table(AIRLINE_KPIS, kpis_df)
