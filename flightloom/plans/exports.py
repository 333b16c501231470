"""The third pipeline job: export CSV extracts for tools that can't read the warehouse.

Each export overwrites its own directory under the output location and returns the rows read back from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightloom.operators.sampling import stratified_sample
from flightloom.plans.cleaning import Staging, loaded_flights
from flightloom.plans.star import Star
from flightloom.session import temporary_table
from flightloom.sources.csv_output import write_csv, write_single_csv
from flightloom.sources.store import TableStore
from flightloom.tables import MEASURES, MONTH

log = logging.getLogger(__name__)

EXTRACT_ROWS = 100_000


def build_extract(star: Star, rows: int = EXTRACT_ROWS) -> DataFrame:
    """Return fact rows with `flight_id` up to `rows`, replacing dimension keys with names."""
    renames = {
        "origin_name": "origin_airport",
        "destination_name": "destination_airport",
    }
    extract_df = star.where(col("flight_id") <= rows).denormalize(
        "flight_id",
        "airline_name",
        *renames,
        "departure_delay",
        "arrival_delay",
        "distance",
        "air_time",
    )
    return extract_df.withColumnsRenamed(renames)


def export_extract(
    spark: SparkSession,
    warehouse_location: str,
    output_location: str,
    rows: int = EXTRACT_ROWS,
) -> DataFrame:
    """Write the extract as the single file `extract/extract.csv`."""
    star = Star.stored(TableStore(spark, warehouse_location).latest())
    exported_df = write_single_csv(
        build_extract(star, rows), output_location, "extract", order="flight_id"
    )
    log.info(
        "Exported %d rows with the columns %s", exported_df.count(), exported_df.columns
    )
    return exported_df


def export_dashboard_extract(star: Star, output_location: str) -> DataFrame:
    """Write all fact rows, with the dimension attributes used by dashboards, to `dashboard_extract/`."""
    airport_cols = (
        f"{role}_{attribute}"
        for role in ("origin", "destination")
        for attribute in ("code", "name", "state", "latitude", "longitude")
    )
    extract_df = star.denormalize(
        "flight_id",
        "flight_date",
        "is_weekend",
        "airline_code",
        "airline_name",
        *airport_cols,
        *MEASURES,
        "cancelled",
    )
    return write_csv(
        extract_df,
        output_location,
        "dashboard_extract",
        expected_rows=star.facts.count(),
    )


def export_sample(
    staging: Staging, output_location: str, seed: int, one_in: int = 50
) -> DataFrame:
    """Write a weighted random sample, stratified by airline and month, to `sample_extract/`.

    The first rows of the fact table cover only the earliest dates; this sample represents the whole table.
    """
    strata = ["airline_code", *MONTH]
    columns = [
        "src_seq",
        *strata,
        "departure_delay",
        "arrival_delay",
        "distance",
        "cancelled",
    ]
    with temporary_table(loaded_flights(staging).select(columns)) as flights:
        sample = stratified_sample(flights, strata, "src_seq", one_in, seed)
        return write_csv(sample, output_location, "sample_extract")
