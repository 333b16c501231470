"""Deduplication, validation and null-handling rules for flight records, shared by all loads and reports.

Each record is assigned the first matching outcome:

* duplicate: an earlier record has the same natural key;
* invalid: its airline, origin or destination code isn't in the reference data;
* broken: its date isn't a valid calendar date, its weekday isn't 1-7, or its cancelled flag isn't 0 or 1;
* loaded.

A later duplicate never replaces a first record that fails validation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from flightloom.functions.dates import assemble_date
from flightloom.operators.cleaning import fill_nulls_where, nan_to_null, normalize_flags
from flightloom.operators.dedupe import dedupe_with_counts, dedupe_keep_first
from flightloom.operators.lookups import (
    Lookup,
    any_unresolved,
    keep_valid_references,
    lookup_keys,
)
from flightloom.sources.store import Version, scan_tables
from flightloom.tables import (
    AIRLINES,
    AIRPORTS,
    DATE_PARTS,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    FLIGHT_RECORD,
    FLIGHTS,
    NATURAL_KEY,
)

INVALID = "invalid"
BROKEN = "broken"

# Validation predicates that require the `flight_date` column. A null result counts as a failure.
HAS_VALID_DATE = "flight_date IS NOT NULL AND day_of_week BETWEEN 1 AND 7"
IS_WELL_FORMED = f"{HAS_VALID_DATE} AND cancelled IN (0, 1)"

# Measures where null means zero for operated flights. A missing distance stays null.
ZERO_FILLED = (
    "departure_delay",
    "arrival_delay",
    "air_time",
    "weather_delay",
    "airline_delay",
)


@dataclass(frozen=True)
class CodeLists:
    """Airline and airport reference data, each with an `iata_code` and the key referenced by fact rows."""

    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def keyed_by_code(cls, airlines: DataFrame, airports: DataFrame) -> CodeLists:
        """Use IATA codes as keys, since staged reference data has no surrogate keys yet."""
        code = col("iata_code")
        return cls(
            airlines.withColumn("airline_id", code),
            airports.withColumn("airport_id", code),
        )

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> CodeLists:
        return cls.keyed_by_code(*scan_tables(spark, location, AIRLINES, AIRPORTS))

    @classmethod
    def of_warehouse(cls, version: Version) -> CodeLists:
        return cls(version.scan_table(DIM_AIRLINES), version.scan_table(DIM_AIRPORTS))

    @property
    def lookups(self) -> list[Lookup]:
        return [
            Lookup(
                "airline_id", self.airlines, {"airline_code": "iata_code"}, "airline_id"
            ),
            Lookup(
                "airport_dep_id",
                self.airports,
                {"origin_airport": "iata_code"},
                "airport_id",
            ),
            Lookup(
                "airport_arr_id",
                self.airports,
                {"destination_airport": "iata_code"},
                "airport_id",
            ),
        ]


@dataclass(frozen=True)
class Staging:
    """The three staging tables, from any source."""

    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Staging:
        return cls(*scan_tables(spark, location, FLIGHTS, AIRLINES, AIRPORTS))

    @property
    def code_lists(self) -> CodeLists:
        return CodeLists.keyed_by_code(self.airlines, self.airports)


def flight_date() -> Column:
    """Build a record's date from its date parts, or null if they don't form a valid date."""
    return assemble_date(*map(col, DATE_PARTS))


def first_records(flights: DataFrame, wide: bool = False) -> DataFrame:
    """Deduplicate across the whole input, keeping each flight's earliest record and its count in `copies`."""
    return dedupe_with_counts(flights, NATURAL_KEY, "src_seq", wide)


def validate_records(records: DataFrame, lists: CodeLists) -> DataFrame:
    """Add the airline and airport keys, `flight_date`, and a rejection `reason` that is null for valid records."""
    lookups = lists.lookups
    reason = (
        when(any_unresolved(lookups), INVALID)
        .when(expr(IS_WELL_FORMED), None)
        .otherwise(BROKEN)
    )
    return (
        lookup_keys(records, lookups)
        .withColumn("flight_date", flight_date())
        .withColumn("reason", reason)
    )


def zero_fill_operated(records: DataFrame) -> DataFrame:
    """Fill null delays and air time with zero, except for cancelled flights, where nulls are expected."""
    return fill_nulls_where(records, col("cancelled") == 0, ZERO_FILLED, 0.0)


def select_loadable(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, with measures zero-filled."""
    return zero_fill_operated(validated_df.where(col("reason").isNull()).drop("reason"))


def accepted_flights(staging: Staging) -> DataFrame:
    """Return valid, deduplicated records with all staged columns unchanged, plus `flight_date`."""
    # The codes are part of the natural key, so filtering before deduplication is equivalent and shuffles less data.
    matched_df = keep_valid_references(staging.flights, staging.code_lists.lookups)
    return (
        first_records(matched_df)
        .drop("copies")
        .withColumn("flight_date", flight_date())
        .where(IS_WELL_FORMED)
    )


def loaded_flights(staging: Staging) -> DataFrame:
    """Return the accepted flights with measures zero-filled as in the fact table."""
    return zero_fill_operated(accepted_flights(staging))


def validate_reports(raw_reports: DataFrame, lists: CodeLists) -> DataFrame:
    """Validate raw flight reports, treating NaN as null and unset flags as 0."""
    return validate_records(
        normalize_flags(nan_to_null(raw_reports), FLIGHT_RECORD), lists
    )


def report_version() -> Column:
    """Return a sort key that is highest for a flight's latest report: by report time, then arrival order."""
    return struct("reported_at", "report_id")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each flight."""
    return dedupe_keep_first(reports, NATURAL_KEY, [report_version().desc()])
