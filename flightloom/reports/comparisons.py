"""Comparison reports: point-in-time KPI restatements and airline peer benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, try_divide, when

from flightloom.functions.dates import utc_date
from flightloom.operators.dedupe import dedupe_keep_first, null_safe_join
from flightloom.plans.cleaning import (
    Staging,
    select_loadable,
    loaded_flights,
    report_version,
    validate_reports,
)
from flightloom.plans.olap import base_totals
from flightloom.plans.star import Star
from flightloom.session import materialize
from flightloom.sources.store import scan_table
from flightloom.tables import FLIGHT_FEED, MONTH, NATURAL_KEY


def restate_monthly_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Compute each month's KPIs as of every date on which a report for that month was issued.

    Each version of a flight has a validity interval. Versions are pre-aggregated by month and interval, so only
    the aggregates are joined to the as-of dates, and superseded values never need to be subtracted.
    """
    staging = Staging.read(spark, location)
    columns = (*NATURAL_KEY, "cancelled", "departure_delay")
    valid_reports = select_loadable(
        validate_reports(scan_table(spark, location, FLIGHT_FEED), staging.code_lists)
    )
    dated_reports = valid_reports.withColumn("since", utc_date(col("reported_at")))
    latest_per_day = dedupe_keep_first(
        dated_reports, [*NATURAL_KEY, "since"], [report_version().desc()]
    )
    valid_to = lead("since").over(Window.partitionBy(*NATURAL_KEY).orderBy("since"))
    reports = materialize(
        latest_per_day.select(*columns, "since", valid_to.alias("until"))
    )

    first_reported = reports.groupBy(*NATURAL_KEY).agg(F.min("since").alias("until"))
    staged = null_safe_join(
        loaded_flights(staging).select(*columns), first_reported, NATURAL_KEY, "left"
    )
    intervals = staged.unionByName(reports, allowMissingColumns=True).groupBy(
        *MONTH, "since", "until"
    )
    intervals = intervals.agg(
        count("*").alias("flights"),
        F.sum("cancelled").alias("cancellations"),
        F.sum("departure_delay").alias("minutes"),
        count("departure_delay").alias("delays"),
    )
    as_of_dates = reports.select(*MONTH, col("since").alias("as_of_date")).distinct()
    is_effective = (
        "coalesce(since <= as_of_date, true) AND coalesce(as_of_date < until, true)"
    )
    return (
        intervals.join(as_of_dates, list(MONTH))
        .where(is_effective)
        .groupBy(*MONTH, "as_of_date")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("cancellations").alias("cancellations"),
            try_divide(F.sum("minutes"), F.sum("delays")).alias("avg_departure_delay"),
        )
    )


def compare_airlines_with_peers(spark: SparkSession, location: str) -> DataFrame:
    """Compare each airline's delays and cancellations with other airlines at the same origin airport and date."""
    peer_keys = ["airport_dep_id", "flight_date"]
    totals = base_totals(
        Star.read(spark, location), ["airline_code", *peer_keys]
    ).selectExpr(
        "airline_code",
        *peer_keys,
        """stack(
            3,
            'departure_delay', count_departure_delay, sum_departure_delay,
            'arrival_delay', count_arrival_delay, sum_arrival_delay,
            'cancelled', flights, double(cancellations)
        ) AS (measure, count, total)""",
    )
    peer_window = Window.partitionBy(*peer_keys, "measure")
    peer_average = try_divide(
        *(F.sum(name).over(peer_window) - col(name) for name in ("total", "count"))
    )
    compared_flights = F.sum(when(col("peers").isNotNull(), col("count")).otherwise(0))
    return (
        totals.withColumn("peers", peer_average)
        .groupBy("airline_code", "measure")
        .agg(
            F.sum("count").alias("measured_flights"),
            compared_flights.alias("compared_flights"),
            try_divide(
                F.sum(when(col("peers").isNotNull(), col("total"))), compared_flights
            ).alias("own_average"),
            try_divide(F.sum(col("peers") * col("count")), compared_flights).alias(
                "peer_average"
            ),
        )
    )
