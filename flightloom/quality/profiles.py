"""Profiles of the staged flights before cleaning: missing values, cardinality and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from flightloom.operators.dedupe import duplicate_count, duplicate_groups
from flightloom.operators.profiling import (
    cardinality_profile,
    missing_columns_report,
    null_profile,
    table_counts,
)
from flightloom.plans.cleaning import Staging, first_records
from flightloom.sources.store import scan_table
from flightloom.tables import FLIGHT_RECORD, FLIGHTS, NATURAL_KEY


def staged_table_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each of the three staging tables."""
    staging = Staging.read(spark, location)
    return table_counts(
        {
            "airline": staging.airlines,
            "airport": staging.airports,
            "flight": staging.flights,
        }
    )


def assess_missing_values(spark: SparkSession, location: str) -> DataFrame:
    """Count missing values per flight column, omitting fully populated columns."""
    return missing_columns_report(
        scan_table(spark, location, FLIGHTS), FLIGHT_RECORD.columns
    )


def missing_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Profile missing values by status (cancelled, diverted, other) to separate expected nulls from data errors."""
    status = (
        when(col("cancelled") == 1, "cancelled")
        .when(col("diverted") == 1, "diverted")
        .otherwise("other")
    )
    flights = scan_table(spark, location, FLIGHTS).withColumn("status", status)
    return null_profile(flights, FLIGHT_RECORD.columns, by=["status"])


def approx_column_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each column's distinct count, to distinguish attributes from identifiers."""
    return cardinality_profile(
        scan_table(spark, location, FLIGHTS), FLIGHT_RECORD.columns
    )


def dedupe_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return the first record of each flight unchanged, with its staged record count in `copies`."""
    # All columns are needed, and shuffling one struct is faster than shuffling two dozen separate columns.
    details = struct(
        *(name for name in FLIGHT_RECORD.columns if name not in NATURAL_KEY)
    ).alias("details")
    deduped_df = first_records(
        scan_table(spark, location, FLIGHTS).select("src_seq", *NATURAL_KEY, details),
        wide=True,
    )
    return deduped_df.select("*", "details.*").select(*FLIGHTS.columns, "copies")


def count_duplicate_flights(spark: SparkSession, location: str) -> DataFrame:
    """Count the flights that have duplicates and the records that deduplication will remove."""
    return duplicate_count(scan_table(spark, location, FLIGHTS), NATURAL_KEY)


def duplicate_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per duplicated flight. `versions` > 1 means the duplicates have conflicting values."""
    groups = duplicate_groups(
        scan_table(spark, location, FLIGHTS), NATURAL_KEY, "src_seq"
    )
    return groups.select(
        "kept_src_seq", *NATURAL_KEY, "last_src_seq", "surplus_rows", "versions"
    )
