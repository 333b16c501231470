"""Precomputed aggregate tables that let dashboards avoid scanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.plans.olap import STANDARD_MEASURES, aggregate_measures, cube
from flightloom.plans.star import Star
from flightloom.schema import Field, Table
from flightloom.session import temporary_table
from flightloom.sources.store import Draft, TableStore, Version, collect_flight_dates
from flightloom.tables import FACT_FLIGHTS, MONTH

_DAY_AND_AIRLINE = ("flight_date", "airline_id")

DAILY_SUMMARY = Table(
    "daily_summary",
    (
        Field("flight_date", "date"),
        Field("airline_code", "string"),
        Field("flights", "bigint"),
        Field("cancellations", "bigint"),
        Field("avg_departure_delay", "double"),
        Field("avg_arrival_delay", "double"),
        *FACT_FLIGHTS.pick("airline_id", *MONTH),
    ),
    primary_key=_DAY_AND_AIRLINE,
    partition_by=MONTH,
)

SUMMARY_CUBE = Table(
    "summary_cube",
    (
        *(
            Field(name, "string")
            for name in ("airline_code", "origin_airport", "year_month")
        ),
        Field("is_weekend", "boolean"),
        *(
            Field(name, "bigint" if name == "flights" else "double")
            for name in STANDARD_MEASURES
        ),
    ),
)


def daily_summary(star: Star) -> DataFrame:
    """Aggregate flights, cancellations and average delays by date and airline."""
    return aggregate_measures(star, [*_DAY_AND_AIRLINE, "airline_code", *MONTH]).select(
        DAILY_SUMMARY.columns
    )


def create_daily_summary(warehouse: TableStore) -> Version:
    """Write the daily summary table. Once it exists, every job that modifies the facts keeps it in sync."""
    draft = warehouse.draft()
    draft.replace_table(DAILY_SUMMARY, daily_summary(Star.stored(draft)))
    return draft.publish()


def update_daily_summary(draft: Draft, changed_facts: DataFrame) -> None:
    """Incrementally refresh the summary rows for the old and new grouping keys of the changed facts.

    Rows are recomputed from the fact table instead of applying deltas, so errors can't accumulate.
    """
    with temporary_table(
        changed_facts.select(*_DAY_AND_AIRLINE, *MONTH).distinct()
    ) as affected_df:
        dates = collect_flight_dates(affected_df)
        keys = list(_DAY_AND_AIRLINE)
        star = Star.stored(draft).with_facts(
            draft.scan_dates(FACT_FLIGHTS, dates).join(affected_df, keys, "left_semi")
        )
        stale_df = draft.scan_dates(DAILY_SUMMARY, dates, with_file=True).join(
            affected_df, keys, "left_semi"
        )
        draft.replace_rows(
            DAILY_SUMMARY, outgoing=stale_df, incoming=daily_summary(star)
        )


def summary_cube(star: Star) -> DataFrame:
    """Compute a cube of the measures by airline, origin airport, month and weekend flag."""
    cube_df = cube(star, ["airline_code", "origin_code", "year_month", "is_weekend"])
    return cube_df.withColumnRenamed("origin_code", "origin_airport")


def build_summary_cube(star: Star, store: TableStore) -> DataFrame:
    """Write the `summary_cube` table and read it back."""
    return store.replace_table(SUMMARY_CUBE, summary_cube(star))
