"""Unmatched airline and airport codes: report the affected flights and infer likely replacements."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from flightloom.operators.dedupe import dedupe_keep_first
from flightloom.operators.lookups import Lookup, invalid_references, lookup_keys
from flightloom.plans.cleaning import Staging, flight_date
from flightloom.quality.load_impact import load_outcomes
from flightloom.schema import Field, Table
from flightloom.session import materialize, new_scratch_location
from flightloom.sources.store import TableStore, scan_tables
from flightloom.tables import AIRPORTS, CODES, FLIGHTS, MONTH, NATURAL_KEY

# Role -> (code column, foreign key returned by its lookup).
_ROLES = {
    "airline": ("airline_code", "airline_id"),
    "origin": ("origin_airport", "airport_dep_id"),
    "destination": ("destination_airport", "airport_arr_id"),
}
_FLAGS = [f"bad_{role}" for role in _ROLES]

INVALID_FLIGHTS = Table(
    "invalid_flights", (*FLIGHTS.fields, *(Field(flag, "boolean") for flag in _FLAGS))
)

# Some source batches identify airports by a five-digit number instead of an IATA code.
_NUMERIC_CODE = r"^[0-9]{5}\z"

_SLOT = ["airline_code", "flight_number", "role"]


def invalid_flights(staging: Staging) -> DataFrame:
    """Return the first record of each flight that has an unmatched code, with a `bad_` flag per role."""
    # Duplicates have the same codes, so only the few invalid records need to be deduplicated.
    invalid_df = invalid_references(staging.flights, staging.code_lists.lookups)
    flags = (
        col(key).isNull().alias(f"bad_{role}") for role, (_, key) in _ROLES.items()
    )
    return dedupe_keep_first(
        invalid_df.select(*FLIGHTS.columns, *flags), NATURAL_KEY, ["src_seq"]
    )


def invalid_code_flights(
    spark: SparkSession, location: str, quarantine_location: str | None = None
) -> DataFrame:
    """Quarantine the full records of flights with unmatched codes, and return their codes and flags."""
    store = TableStore(
        spark, quarantine_location or new_scratch_location(spark, "quarantine")
    )
    quarantined_df = store.replace_table(
        INVALID_FLIGHTS, invalid_flights(Staging.read(spark, location))
    )
    return quarantined_df.select("src_seq", *CODES, *_FLAGS)


def unmatched_codes(spark: SparkSession, location: str) -> DataFrame:
    """Return the excluded flight count and date range for each unmatched code and role."""
    code_columns = [
        when(col(f"bad_{role}"), col(code)).alias(role)
        for role, (code, _) in _ROLES.items()
    ]
    flights = invalid_flights(Staging.read(spark, location)).select(
        flight_date().alias("flight_date"), *code_columns
    )
    unmatched_df = flights.unpivot("flight_date", list(_ROLES), "role", "code").where(
        col("code").isNotNull()
    )
    return unmatched_df.groupBy("role", "code").agg(
        count("*").alias("flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )


def infer_airport_matches(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the most likely known airport for each unmatched numeric code, with vote counts.

    Airlines reuse a flight number on the same route, so a numeric code and an IATA code that share a slot
    (airline, flight number and role) are probably the same airport. Each shared slot counts as one vote.
    """
    numeric_slots, iata_slots = _get_code_slots(flights, airports)
    candidates = numeric_slots.join(iata_slots, _SLOT, "left")
    votes = candidates.groupBy("numeric_code", "iata_code").agg(
        count("iata_code").alias("votes")
    )
    return votes.groupBy("numeric_code").agg(
        min_by("iata_code", struct(-col("votes"), "iata_code")).alias("iata_code"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )


def find_majority_matches(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the numeric codes that are safe to replace: exactly one known airport shares over half their slots."""
    numeric_slots, iata_slots = _get_code_slots(
        flights.dropna(subset="flight_number"), airports
    )
    slot_counts = numeric_slots.groupBy("numeric_code").agg(count("*").alias("slots"))
    votes = (
        numeric_slots.join(iata_slots, _SLOT)
        .groupBy("numeric_code", "iata_code")
        .agg(count("*").alias("votes"))
    )
    majority_matches = votes.join(slot_counts, "numeric_code").where(
        "2 * votes > slots"
    )
    other_match_count = count("*").over(Window.partitionBy("numeric_code")) - 1
    return (
        majority_matches.withColumn("rivals", other_match_count)
        .where("rivals = 0")
        .drop("rivals")
    )


def replace_numeric_codes(flights: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace origin and destination codes using a mapping from `numeric_code` to `iata_code`."""
    airport_columns = ("origin_airport", "destination_airport")
    lookups = [
        Lookup(f"inferred_{name}", mapping_df, {name: "numeric_code"}, "iata_code")
        for name in airport_columns
    ]
    resolved_codes = {
        name: coalesce(f"inferred_{name}", name) for name in airport_columns
    }
    return (
        lookup_keys(flights, lookups)
        .withColumns(resolved_codes)
        .select(flights.columns)
    )


def infer_airport_codes(spark: SparkSession, location: str) -> DataFrame:
    """Infer an airport for each numeric code so that its flights can be recovered."""
    return infer_airport_matches(*scan_tables(spark, location, FLIGHTS, AIRPORTS))


def with_inferred_airports(staging: Staging, min_share: float = 0.5) -> Staging:
    """Return `staging` with numeric codes replaced by inferred IATA codes, for use in any load or report.

    A match is applied only if its share of the code's votes exceeds `min_share`.
    """
    matches = infer_airport_matches(staging.flights, staging.airports)
    accepted_matches = materialize(
        matches.where(col("votes") > min_share * col("total_votes"))
    )
    return replace(
        staging, flights=replace_numeric_codes(staging.flights, accepted_matches)
    )


def load_audit_with_inferred_airports(spark: SparkSession, location: str) -> DataFrame:
    """Run the monthly load audit with inferred airport codes, to show how many rows they would recover."""
    return load_outcomes(with_inferred_airports(Staging.read(spark, location)), MONTH)


def _get_code_slots(
    flights: DataFrame, airports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (airline, flight number, role) slots for unmatched numeric codes and for known IATA codes."""
    slots = flights.unpivot(
        _SLOT[:2], ["origin_airport", "destination_airport"], "role", "code"
    ).distinct()
    slots = materialize(
        slots.join(
            airports.select("iata_code"), col("code") == col("iata_code"), "left"
        )
    )
    numeric_df = slots.where(
        col("iata_code").isNull() & col("code").rlike(_NUMERIC_CODE)
    )
    return numeric_df.select(*_SLOT, col("code").alias("numeric_code")), slots.drop(
        "code"
    ).dropna(subset="iata_code")
