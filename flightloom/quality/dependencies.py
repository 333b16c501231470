"""Functional dependency profiling of staged attributes, to distinguish hierarchies from identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length

from flightloom.operators.profiling import dependency_profile
from flightloom.sources.store import scan_table
from flightloom.tables import DATE_PARTS, FLIGHTS

_PLAIN_ATTRIBUTES = (
    "day_of_week",
    "airline_code",
    "flight_number",
    "tail_number",
    "scheduled_departure",
)


def profile_dependencies(spark: SparkSession, location: str) -> DataFrame:
    """Measure pairwise functional dependency strength across eight attributes of the staged flights."""
    attributes = {
        "date": concat_ws("/", *DATE_PARTS),
        # The length prefix prevents route key collisions when a code contains the delimiter.
        "route": concat_ws(
            "/", length("origin_airport"), "origin_airport", "destination_airport"
        ),
        **{name: col(name).cast("string") for name in _PLAIN_ATTRIBUTES},
        # Adding zero normalizes -0.0 to 0.0.
        "distance": (col("distance") + 0.0).cast("string"),
    }
    return dependency_profile(scan_table(spark, location, FLIGHTS), attributes)
