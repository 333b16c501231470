"""Reports on the impact of cleaning: rows removed and changes to key metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from flightloom.plans.cleaning import (
    BROKEN,
    INVALID,
    Staging,
    zero_fill_operated,
    first_records,
    validate_records,
)
from flightloom.plans.olap import airport_totals
from flightloom.plans.star import Star
from flightloom.tables import MONTH

_AVERAGED = ("departure_delay", "arrival_delay", "air_time")


def load_outcomes(staging: Staging, by: tuple[str, ...] = ()) -> DataFrame:
    """Count the rows a load would read, remove and write, optionally grouped by natural key columns."""
    flights = validate_records(first_records(staging.flights), staging.code_lists)
    rows_read = coalesce(F.sum("copies"), lit(0))
    outcomes = flights.groupBy(*by).agg(
        rows_read.alias("rows_read"),
        (rows_read - count("*")).alias("duplicates_removed"),
        count_if(col("reason") == INVALID).alias("invalid_removed"),
        count_if(col("reason") == BROKEN).alias("broken_removed"),
        count_if(col("reason").isNull()).alias("rows_loaded"),
    )
    return outcomes.withColumn("loaded_share", try_divide("rows_loaded", "rows_read"))


def load_audit(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the load and count the records it would remove by reason, without writing anything."""
    return load_outcomes(Staging.read(spark, location))


def load_audit_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Compare rows read with rows loaded per staged month, to detect periods that cleaning drops entirely."""
    return load_outcomes(Staging.read(spark, location), MONTH)


def cleaning_effect(spark: SparkSession, location: str) -> DataFrame:
    """Compute key metrics on the raw records and after deduplication, validation and zero-filling."""
    staging = Staging.read(spark, location)

    def build_metrics(stage: str, condition: Column, prefix: str = "") -> Column:
        return struct(
            lit(stage).alias("stage"),
            count_if(condition).alias("flights"),
            *(
                avg(when(condition, col(prefix + name))).alias(f"avg_{name}")
                for name in _AVERAGED
            ),
            avg(when(condition, (col("cancelled") == 1).cast("int"))).alias(
                "cancellation_rate"
            ),
        )

    validated_df = validate_records(first_records(staging.flights), staging.code_lists)
    filled_df = zero_fill_operated(
        validated_df.withColumns({f"staged_{name}": col(name) for name in _AVERAGED})
    )
    all_rows = lit(True)
    is_valid = col("reason").isNull()
    cleaned_metrics = array(
        build_metrics("deduplicated", all_rows, "staged_"),
        build_metrics("validated", is_valid, "staged_"),
        build_metrics("filled", is_valid),
    )
    raw_metrics_df = staging.flights.select(
        inline(array(build_metrics("raw", all_rows)))
    )
    return raw_metrics_df.unionByName(filled_df.select(inline(cleaned_metrics)))


def missing_coordinates(spark: SparkSession, location: str) -> DataFrame:
    """Return airports with a null latitude, with the departure and arrival counts that a map would omit."""
    star = Star.read(spark, location)
    traffic = (
        airport_totals(star)
        .groupBy("iata_code")
        .pivot("role", ["departure", "arrival"])
        .sum("flights")
    )
    missing_coords_df = star.lists.airports.where(col("latitude").isNull()).join(
        traffic, "iata_code", "left"
    )
    counts = (
        coalesce(role, lit(0)).alias(f"{role}s") for role in ("departure", "arrival")
    )
    return missing_coords_df.select("iata_code", "airport_name", *counts)


def calendar_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find date ranges with no loaded flights, which daily or monthly charts would silently skip."""
    dates = Star.read(spark, location).facts.select("flight_date").distinct()
    # Each date emits a gap start (+1) on the next day and a gap end (-1) on itself. Consecutive dates cancel out.
    boundaries = dates.selectExpr(
        "stack(2, date_add(flight_date, 1), 1, flight_date, -1) AS (first_date, opens)"
    )
    boundaries = (
        boundaries.groupBy("first_date")
        .agg(F.sum("opens").alias("opens"))
        .where(col("opens") != 0)
    )
    next_date = lead("first_date").over(Window.orderBy("first_date"))
    gaps = boundaries.withColumns(
        {"last_date": date_sub(next_date, 1), "days": datediff(next_date, "first_date")}
    )
    return gaps.where("opens > 0 AND days IS NOT NULL").drop("opens")
