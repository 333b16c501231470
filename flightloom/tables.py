"""Table definitions for the flight warehouse: incremental feeds, staging tables and the star schema."""

from __future__ import annotations

from dataclasses import replace

from flightloom.schema import Field, Table

CODES = ("airline_code", "origin_airport", "destination_airport")
MONTH = ("year", "month")
DATE_PARTS = ("year", "month", "day")

# Records that match on these columns (using null-safe equality) describe the same flight.
NATURAL_KEY = (
    *DATE_PARTS,
    "airline_code",
    "flight_number",
    "origin_airport",
    "destination_airport",
)

MEASURES = (
    "departure_delay",
    "arrival_delay",
    "distance",
    "air_time",
    "weather_delay",
    "airline_delay",
)
DELAY_CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# Output columns for results that list individual loaded flights.
FLIGHT_DETAILS = (
    "flight_date",
    *NATURAL_KEY[len(DATE_PARTS) :],
    *MEASURES,
    "cancelled",
)

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def _double_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "double") for name in names)


def _unconstrained_fields(table: Table) -> tuple[Field, ...]:
    return tuple(Field(field.name, field.type) for field in table.fields)


# Staging tables: typed but otherwise unmodified copies of the CSV files.

AIRLINES = Table(
    "airlines",
    (
        Field("iata_code", "string", required=True, max_length=5),
        Field(
            "airline_name", "string", required=True, max_length=100, header="AIRLINE"
        ),
    ),
    primary_key=("iata_code",),
)

AIRPORTS = Table(
    "airports",
    (
        Field("iata_code", "string", required=True, max_length=5),
        Field(
            "airport_name", "string", required=True, max_length=150, header="AIRPORT"
        ),
        Field("city", "string", max_length=100),
        Field("state", "string", max_length=50),
        Field("country", "string", max_length=50),
        *_double_fields("latitude", "longitude"),
    ),
    primary_key=("iata_code",),
)

# Flight records have no primary or foreign keys: duplicates and unknown codes are handled after staging.
FLIGHT_RECORD = Table(
    "flight_record",
    (
        *(Field(name, "int", required=True) for name in (*DATE_PARTS, "day_of_week")),
        Field("airline_code", "string", required=True, max_length=5, header="AIRLINE"),
        Field("flight_number", "bigint"),
        Field("tail_number", "string", max_length=10),
        Field("origin_airport", "string", required=True, max_length=5),
        Field("destination_airport", "string", required=True, max_length=5),
        Field("scheduled_departure", "int"),
        *_double_fields(
            "departure_time",
            "departure_delay",
            "taxi_out",
            "wheels_off",
            "scheduled_time",
        ),
        *_double_fields("elapsed_time", "air_time", "distance", "wheels_on", "taxi_in"),
        Field("scheduled_arrival", "int"),
        *_double_fields("arrival_time", "arrival_delay"),
        Field("diverted", "int", required=True, default=0),
        Field("cancelled", "int", required=True, default=0),
        Field("cancellation_reason", "string", max_length=1),
        *_double_fields(*DELAY_CAUSES),
    ),
)

# src_seq is the source sequence number: unique and increasing in source order, with gaps allowed.
FLIGHTS = Table(
    "flights",
    (Field("src_seq", "bigint", required=True), *FLIGHT_RECORD.fields),
    primary_key=("src_seq",),
    cluster_by=DATE_PARTS,
    sort_by=(*DATE_PARTS, "airline_code"),
    interleave=("origin_airport", "destination_airport"),
)

_CSV_POSITION = (Field("file_name", "string"), Field("row_no", "bigint"))

# FLIGHTS plus lineage columns (source file and line), which are null for records not read from CSV.
FLIGHTS_WITH_LINEAGE = replace(FLIGHTS, fields=(*_CSV_POSITION, *FLIGHTS.fields))

REJECTED_LINES = Table(
    "rejected_lines",
    (
        Field("table_name", "string"),
        *_CSV_POSITION,
        Field("reason", "string"),
        Field("line_text", "string"),
    ),
    partition_by=("table_name",),
    sort_by=("file_name", "row_no"),
)

# Incremental feeds: typed but not yet validated. Rows with the same ID are exact duplicates.

FLIGHT_FEED = Table(
    "flight_feed",
    (
        Field("report_id", "bigint"),
        Field("reported_at", "timestamp"),
        *_unconstrained_fields(FLIGHT_RECORD),
    ),
)

AIRPORT_UPDATES = Table(
    "airport_updates",
    (
        Field("change_id", "bigint"),
        Field("changed_at", "timestamp"),
        *_unconstrained_fields(AIRPORTS),
    ),
)

REJECTED_REPORTS = Table(
    "rejected_reports",
    (*FLIGHT_FEED.fields, Field("reason", "string")),
    primary_key=("report_id",),
)

REJECTED_AIRPORT_UPDATES = Table(
    "rejected_airport_updates",
    (*AIRPORT_UPDATES.fields, Field("reason", "string")),
    primary_key=("change_id",),
)

# Track applied changes so that replayed or out-of-order batches cannot reapply or revert them.
APPENDED_REPORTS = Table("appended_reports", FLIGHT_FEED.pick("report_id"))
APPLIED_AIRPORT_UPDATES = Table("applied_airport_updates", AIRPORT_UPDATES.fields)

# Star schema.

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", "int", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True, bounds=(1, 4)),
        Field("month", "int", required=True, bounds=(1, 12)),
        Field("month_name", "string", required=True, max_length=10),
        Field("week", "int", required=True),
        Field("day", "int", required=True, bounds=(1, 31)),
        Field("day_of_week", "int", required=True, bounds=(1, 7)),
        Field("day_name", "string", required=True, max_length=10),
        Field("is_weekend", "boolean", required=True),
    ),
    primary_key=("date_id",),
    unique=(DATE_PARTS,),
)

DIM_AIRLINES = Table(
    "dim_airlines",
    (Field("airline_id", "int", required=True), *AIRLINES.fields),
    primary_key=("airline_id",),
    unique=(AIRLINES.primary_key,),
)

DIM_AIRPORTS = Table(
    "dim_airports",
    (Field("airport_id", "int", required=True), *AIRPORTS.fields),
    primary_key=("airport_id",),
    unique=(AIRPORTS.primary_key,),
)

FACT_FLIGHTS = Table(
    "fact_flights",
    (
        Field("flight_id", "bigint", required=True),
        Field("date_id", "int", required=True, references=DIM_DATE),
        Field("airport_dep_id", "int", required=True, references=DIM_AIRPORTS),
        Field("airport_arr_id", "int", required=True, references=DIM_AIRPORTS),
        Field("airline_id", "int", required=True, references=DIM_AIRLINES),
        *_double_fields(*MEASURES),
        Field("cancelled", "int", required=True, default=0, domain=(0, 1)),
        # Additive count measure: sum it to get the number of flights.
        Field("nb_vols", "int", required=True, default=1),
        # Degenerate dimension: with the four dimension keys, it identifies the flight for later corrections.
        Field("flight_number", "bigint"),
        # Lineage: the staged source record and the report that last updated the row.
        Field("src_seq", "bigint"),
        *FLIGHT_FEED.pick("report_id", "reported_at"),
        # Denormalized so that date filters prune partitions and row groups without a join.
        Field("flight_date", "date", required=True),
        *DIM_DATE.pick(*MONTH),
    ),
    primary_key=("flight_id",),
    partition_by=MONTH,
    cluster_by=("flight_date",),
    sort_by=("flight_date", "airline_id"),
    interleave=("airport_dep_id", "airport_arr_id"),
)

# The natural key expressed in fact table columns.
FACT_KEY = (
    "flight_date",
    "airline_id",
    "flight_number",
    "airport_dep_id",
    "airport_arr_id",
)

DIMENSIONS = (DIM_DATE, DIM_AIRLINES, DIM_AIRPORTS)
STAR_TABLES = (*DIMENSIONS, FACT_FLIGHTS)

# Source columns needed to build a fact row.
FACT_SOURCE = (*NATURAL_KEY, "day_of_week", *MEASURES, "cancelled")

# Flights excluded from the load, with all the columns needed to reprocess them later.
EXCLUDED_FLIGHTS = Table(
    "excluded_flights",
    (*FLIGHTS.pick("src_seq", *FACT_SOURCE), Field("reason", "string")),
    primary_key=("src_seq",),
)
