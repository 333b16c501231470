"""Single-call entry points that run each load job on a data directory, for trying it out or validating a batch.

Each function builds the job's inputs, runs the job in a new scratch location, and returns the
stored output. To persist the results, call the jobs directly with your own locations.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightloom.operators.profiling import union_all
from flightloom.plans import (
    dimensions,
    end_to_end,
    exports,
    history,
    incremental,
    recovery,
    selections,
    staging,
    summaries,
    warehouse,
)
from flightloom.plans.cleaning import Staging
from flightloom.plans.olap import aggregate_measures
from flightloom.plans.star import Star
from flightloom.plans.warehouse import scratch_warehouse, load_star
from flightloom.reports.cube_views import MAIN_HUB
from flightloom.session import checkpoint, new_scratch_location
from flightloom.sources.store import TableStore, Version, scan_table, scan_tables
from flightloom.tables import (
    AIRLINES,
    AIRPORT_UPDATES,
    AIRPORTS,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    FLIGHT_FEED,
    FLIGHTS,
    MEASURES,
    MONTH,
    REJECTED_LINES,
    FLIGHTS_WITH_LINEAGE,
)

_AIRPORT_CODES = {
    "origin_code": "origin_airport",
    "destination_code": "destination_airport",
}


def _load_scratch_staging(
    spark: SparkSession, data_dir: str, *sources: staging.CsvSource
) -> Version:
    return staging.load_staging(
        spark, data_dir, new_scratch_location(spark, "staging"), sources
    )


def _denormalize_facts(star: Star, *leading_columns: str) -> DataFrame:
    """Denormalize stored facts, with the date, codes and flight number in place of the surrogate keys."""
    flight_columns = (
        "flight_date",
        "airline_code",
        "flight_number",
        *_AIRPORT_CODES,
        *MEASURES,
        "cancelled",
    )
    return star.denormalize(*leading_columns, *flight_columns).withColumnsRenamed(
        _AIRPORT_CODES
    )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three CSV sources, and count the lines read, rejected and stored."""
    return staging.staging_counts(
        _load_scratch_staging(spark, data_dir, *staging.ALL_FILES)
    )


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the flight files as a typed table, with each row's source file and line."""
    return (
        _load_scratch_staging(spark, data_dir, staging.FLIGHT_FILES)
        .scan_table(FLIGHTS_WITH_LINEAGE)
        .drop("src_seq")
    )


def stage_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the airline files as a typed table with one row per code."""
    return _load_scratch_staging(spark, data_dir, staging.AIRLINE_FILES).scan_table(
        AIRLINES
    )


def stage_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the airport files as a typed table with one row per code. Coordinates are optional."""
    return _load_scratch_staging(spark, data_dir, staging.AIRPORT_FILES).scan_table(
        AIRPORTS
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV line rejected during staging, with the reason, for the supplier to fix."""
    return _load_scratch_staging(spark, data_dir, *staging.ALL_FILES).scan_table(
        REJECTED_LINES
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the date dimension, with one row per distinct date in staging."""
    members = dimensions.date_dimension(scan_table(spark, data_dir, FLIGHTS))
    return dimensions.replace_dimension(
        TableStore.scratch(spark, "warehouse"), DIM_DATE, members
    )


def build_dim_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the airline dimension."""
    members = dimensions.airline_dimension(scan_table(spark, data_dir, AIRLINES))
    return dimensions.replace_dimension(
        TableStore.scratch(spark, "warehouse"), DIM_AIRLINES, members
    )


def build_dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the airport dimension."""
    members = dimensions.airport_dimension(scan_table(spark, data_dir, AIRPORTS))
    return dimensions.replace_dimension(
        TableStore.scratch(spark, "warehouse"), DIM_AIRPORTS, members
    )


def build_fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with their surrogate keys and the corresponding airline and airport codes."""
    keys = ("flight_id", "date_id", "airport_dep_id", "airport_arr_id", "airline_id")
    star = load_star(spark, data_dir)
    facts = star.denormalize(
        *keys, "airline_code", *_AIRPORT_CODES, *MEASURES, "cancelled", "nb_vols"
    )
    return facts.withColumnsRenamed(_AIRPORT_CODES)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return its audit counts: rows read, rows removed by reason, and rows written per table."""
    version = warehouse.refresh_warehouse(
        spark, data_dir, new_scratch_location(spark, "warehouse")
    )
    return warehouse.refresh_counts(version)


def export_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 100,000 facts, with airline and airport names, to one CSV file."""
    location = scratch_warehouse(spark, data_dir).root.location
    return exports.export_extract(
        spark, location, new_scratch_location(spark, "export")
    )


def export_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all facts, with their date, airline and airports, to CSV files."""
    star = load_star(spark, data_dir)
    return exports.export_dashboard_extract(star, new_scratch_location(spark, "export"))


def sample_extract(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Export a weighted 2% sample of flights, stratified by airline and month, to CSV files."""
    return exports.export_sample(
        Staging.read(spark, data_dir), new_scratch_location(spark, "export"), seed
    )


def csv_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw CSV files through staging and the star schema to the extract."""
    locations = (
        new_scratch_location(spark, label)
        for label in ("staging", "warehouse", "export")
    )
    return end_to_end.csv_to_extract(spark, data_dir, *locations)


def append_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new flights from the flight feed and return the inserted facts."""
    store = scratch_warehouse(spark, data_dir)
    is_new = col("flight_id") > store.latest().marks[warehouse.LAST_FLIGHT_ID]
    version = incremental.append_new_flights(
        scan_table(spark, data_dir, FLIGHT_FEED), store
    )
    return _denormalize_facts(
        Star.stored(version).where(is_new), "flight_id", "report_id"
    )


def merge_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the flight feed and return all facts, each marked as kept, updated or inserted."""
    feed = scan_table(spark, data_dir, FLIGHT_FEED)
    star = Star.stored(
        incremental.merge_flight_corrections(feed, scratch_warehouse(spark, data_dir))
    )
    lineage = ("src_seq", "report_id")
    return (
        _denormalize_facts(star, *lineage)
        .withColumn("action", incremental.fact_merge_status())
        .drop(*lineage)
    )


def reload_month(
    spark: SparkSession, data_dir: str, year: int = 2015, month: int = 3
) -> DataFrame:
    """Overwrite one month's facts from the flight feed and return monthly totals."""
    feed = scan_table(spark, data_dir, FLIGHT_FEED)
    version = incremental.reload_month(
        feed, scratch_warehouse(spark, data_dir), year, month, allow_empty=True
    )
    monthly_totals = aggregate_measures(Star.stored(version), MONTH)
    return monthly_totals.select(
        *MONTH, "flights", "cancellations", "sum_departure_delay"
    )


def upsert_dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the airport updates and return the dimension, each row marked as inserted, updated or unchanged."""
    store = TableStore.scratch(spark, "warehouse")
    members = dimensions.airport_dimension(scan_table(spark, data_dir, AIRPORTS))
    dimensions.replace_dimension(store, DIM_AIRPORTS, members)
    return dimensions.upsert_airports(
        scan_table(spark, data_dir, AIRPORT_UPDATES), store
    )


def readmit_rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the airport updates, reprocess the excluded flights, and return those that are loaded."""
    store = scratch_warehouse(spark, data_dir)
    is_new = col("flight_id") > store.latest().marks[warehouse.LAST_FLIGHT_ID]
    dimensions.upsert_airports(scan_table(spark, data_dir, AIRPORT_UPDATES), store)
    return _denormalize_facts(
        Star.stored(incremental.reprocess_excluded_flights(store)).where(is_new),
        "src_seq",
    )


def recover_numeric_code_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map numeric airport codes to inferred IATA codes and return the excluded flights loaded as a result."""
    store = scratch_warehouse(spark, data_dir)
    is_new = col("flight_id") > store.latest().marks[warehouse.LAST_FLIGHT_ID]
    version = recovery.recover_numeric_codes(
        scan_table(spark, data_dir, FLIGHTS), store
    )
    return _denormalize_facts(
        Star.stored(version).where(is_new), "flight_id", "src_seq"
    )


def build_airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every airport version with the departure and arrival counts for its validity interval."""
    airport_inputs = scan_tables(spark, data_dir, AIRPORTS, AIRPORT_UPDATES)
    store = TableStore.scratch(spark, "history")
    return history.traffic_by_version(
        history.build_airport_history(
            load_star(spark, data_dir), *airport_inputs, store
        )
    )


def select_stored_flights(
    spark: SparkSession,
    data_dir: str,
    date: datetime.date = datetime.date(2015, 2, 9),
    airline: str = "Z9",
    airport: str = MAIN_HUB,
) -> DataFrame:
    """Select staged records and facts separately by date, airline, origin and destination, plus the cancelled facts."""
    flights, *lookup_tables = scan_tables(spark, data_dir, FLIGHTS, AIRLINES, AIRPORTS)
    flights = staging.import_flights(
        flights, TableStore.scratch(spark, "staging")
    ).scan_table(FLIGHTS)
    star = Star.stored(
        warehouse.build_star(
            Staging(flights, *lookup_tables), TableStore.scratch(spark, "warehouse")
        )
    )

    def label_selection(
        table_name: str, selection: str, df: DataFrame, id_col: str
    ) -> DataFrame:
        labels = lit(table_name).alias("table_name"), lit(selection).alias("selection")
        return df.select(
            *labels,
            col(id_col).alias("row_id"),
            "departure_delay",
            "arrival_delay",
            "cancelled",
        )

    filters = [
        ("date", date),
        ("airline", airline),
        ("origin", airport),
        ("destination", airport),
    ]
    results = [
        label_selection(
            "flight", by, selections.select_staged(flights, by, value), "src_seq"
        )
        for by, value in filters
    ]
    for by, value in [*filters, ("cancelled", 1)]:
        results.append(
            label_selection(
                "fact_flights",
                by,
                selections.select_facts(star, by, value),
                "flight_id",
            )
        )
    return union_all(results)


def maintain_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary per airline after a flight feed merge has updated it incrementally."""
    store = scratch_warehouse(spark, data_dir)
    summaries.create_daily_summary(store)
    version = incremental.merge_flight_corrections(
        scan_table(spark, data_dir, FLIGHT_FEED), store
    )
    return version.scan_table(summaries.DAILY_SUMMARY).drop("airline_id", *MONTH)


def build_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the cube over airline, departure airport, month and weekend."""
    return summaries.build_summary_cube(
        Star.read(spark, data_dir), TableStore.scratch(spark, "summaries")
    )
