"""Build the date, airline and airport dimensions, and update them while preserving existing surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, min_by, struct, when

from flightloom.functions.dates import (
    day_name,
    is_weekend,
    iso_week,
    month_name,
    quarter_of,
)
from flightloom.operators.cleaning import conform_types
from flightloom.operators.constraints import rejection_reason
from flightloom.operators.dedupe import dedupe_keep_first
from flightloom.operators.keys import assign_dimension_keys, extend_dimension
from flightloom.operators.lookups import Lookup
from flightloom.plans.cleaning import HAS_VALID_DATE, flight_date
from flightloom.plans.gates import enforce_constraints, quarantine_rows
from flightloom.schema import Table
from flightloom.session import run_concurrently
from flightloom.sources.store import Draft, TableStore
from flightloom.tables import (
    AIRLINES,
    AIRPORTS,
    APPLIED_AIRPORT_UPDATES,
    DATE_PARTS,
    DIM_AIRPORTS,
    DIM_DATE,
    FACT_FLIGHTS,
    REJECTED_AIRPORT_UPDATES,
)


def observed_dates(records: DataFrame) -> DataFrame:
    """Return calendar attributes for each date that has a record with a valid date and weekday.

    The weekday comes from the source data, not the calendar. If records disagree, the most frequent
    value is used, with ties resolved to the lowest.
    """
    return resolve_dates(count_by_date_and_weekday(records))


def count_by_date_and_weekday(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the record `count` and any additional `aggregates` per source date and weekday."""
    return records.groupBy(*DATE_PARTS, "day_of_week").agg(
        count("*").alias("count"), *aggregates
    )


def resolve_dates(weekday_counts: DataFrame) -> DataFrame:
    """Compute `observed_dates` from the output of `count_by_date_and_weekday`."""
    weekday_counts = weekday_counts.withColumn("flight_date", flight_date())
    weekday = min_by("day_of_week", struct(-col("count"), "day_of_week")).alias(
        "day_of_week"
    )
    dates = (
        weekday_counts.where(HAS_VALID_DATE)
        .groupBy(*DATE_PARTS, "flight_date")
        .agg(weekday)
    )
    return dates.select(
        "year",
        quarter_of(col("month")).alias("quarter"),
        "month",
        month_name(col("month")).alias("month_name"),
        iso_week(col("flight_date")).alias("week"),
        "day",
        "day_of_week",
        day_name(col("day_of_week")).alias("day_name"),
        is_weekend(col("day_of_week")).alias("is_weekend"),
    )


def date_dimension(flights: DataFrame) -> DataFrame:
    """Build the date dimension from all staged records, loaded or not, keyed in date order. Gaps aren't filled."""
    return assign_dimension_keys(observed_dates(flights), DATE_PARTS, "date_id")


def airline_dimension(airlines: DataFrame) -> DataFrame:
    """Build the airline dimension, including airlines with no flights, keyed in IATA code order."""
    return assign_dimension_keys(
        airlines.select(AIRLINES.columns), ["iata_code"], "airline_id"
    )


def airport_dimension(airports: DataFrame) -> DataFrame:
    """Build the airport dimension, keyed in IATA code order. It is used for both departures and arrivals."""
    return assign_dimension_keys(
        airports.select(AIRPORTS.columns), ["iata_code"], "airport_id"
    )


def date_lookup(dates: DataFrame) -> Lookup:
    return Lookup("date_id", dates, {part: part for part in DATE_PARTS}, "date_id")


def replace_dimension(
    warehouse: TableStore, table: Table, members: DataFrame
) -> DataFrame:
    """Validate and publish a single dimension, and return the published table."""
    draft = warehouse.draft()
    if draft.has(FACT_FLIGHTS):
        raise ValueError(
            f"Stored facts refer to the keys of {table.name}; refresh the whole warehouse"
        )
    draft.replace_table(table, members)
    enforce_constraints(draft, [table])
    return draft.publish().scan_table(table)


def add_dates(draft: Draft, records: DataFrame) -> None:
    """Append new dates to the date dimension with the next available keys. Existing dates keep key and weekday."""
    dates = extend_dimension(
        draft.scan_table(DIM_DATE), observed_dates(records), DATE_PARTS, "date_id"
    )
    draft.replace_table(DIM_DATE, dates.hint("rebalance"))


def upsert_airports(updates: DataFrame, warehouse: TableStore) -> DataFrame:
    """Upsert full airport records into the dimension (SCD Type 1), using the latest valid update per code.

    Applied updates are persisted, so an older update that arrives in a later batch has no effect.
    Existing airports keep their keys, new ones get the next keys in code order, and none are deleted.
    Returns the dimension with each airport's `action`: inserted, updated or unchanged.
    """
    draft = warehouse.draft()
    old_dim = draft.scan_table(DIM_AIRPORTS)
    validated_df = updates.withColumn("reason", rejection_reason(AIRPORTS))
    draft.ensure_table(APPLIED_AIRPORT_UPDATES)
    valid_updates = conform_types(
        validated_df.where(col("reason").isNull()), APPLIED_AIRPORT_UPDATES
    )
    all_updates = draft.scan_table(APPLIED_AIRPORT_UPDATES).union(valid_updates)
    latest_updates = dedupe_keep_first(
        all_updates, ["iata_code"], [desc("changed_at"), desc("change_id")]
    )
    draft.replace_table(APPLIED_AIRPORT_UPDATES, latest_updates)
    latest_airports = draft.scan_table(APPLIED_AIRPORT_UPDATES).select(AIRPORTS.columns)

    updated_airports = latest_airports.join(
        old_dim.select("iata_code", "airport_id"), "iata_code"
    )
    existing_airports = old_dim.join(
        latest_airports, "iata_code", "left_anti"
    ).unionByName(updated_airports)
    new_dim = extend_dimension(
        existing_airports, latest_airports, ["iata_code"], "airport_id"
    )
    run_concurrently(
        draft.spark,
        lambda: draft.replace_table(DIM_AIRPORTS, new_dim.hint("rebalance")),
        lambda: quarantine_rows(draft, REJECTED_AIRPORT_UPDATES, validated_df),
    )
    enforce_constraints(draft, [DIM_AIRPORTS])
    return _with_action(draft.publish().scan_table(DIM_AIRPORTS), old_dim)


def _with_action(new_dim: DataFrame, old_dim: DataFrame) -> DataFrame:
    attributes = struct(*AIRPORTS.columns)
    old_attributes = old_dim.select("airport_id", attributes.alias("_before"))
    action = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == attributes, "unchanged")
        .otherwise("updated")
    )
    return new_dim.join(old_attributes, "airport_id", "left").select(
        *DIM_AIRPORTS.columns, action.alias("action")
    )
