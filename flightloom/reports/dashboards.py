"""Datasets for the three dashboards. Each is built in a single scan of the star schema and stored as one table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_multiply

from flightloom.operators.profiling import row_count, union_all
from flightloom.plans.olap import aggregate_totals, aggregate_many
from flightloom.plans.star import Star
from flightloom.plans.summaries import SUMMARY_CUBE, summary_cube
from flightloom.plans.warehouse import load_star
from flightloom.schema import Field, Table
from flightloom.session import run_concurrently, temporary_table
from flightloom.sources.store import Draft, TableStore, Version

_POINT = (Field("chart", "string"), Field("label", "string"))

OVERVIEW = Table("dashboard_overview", (*_POINT, Field("value", "double")))

DELAYS = Table(
    "dashboard_delays",
    (
        *_POINT,
        Field("flights", "bigint"),
        Field("avg_departure_delay", "double"),
        Field("avg_arrival_delay", "double"),
    ),
)

CANCELLATIONS = Table(
    "dashboard_cancellations",
    (
        *_POINT,
        Field("flights", "bigint"),
        Field("cancellations", "bigint"),
        Field("cancellation_rate", "double"),
        Field("is_peak", "boolean"),
    ),
)

DISTANCE_BAND_MILES = 100


def refresh_dashboards(star: Star, store: TableStore) -> Version:
    """Overwrite the three dashboards and the summary cube in one version, so they all reflect the same snapshot."""
    draft = store.draft()
    writes = (
        partial(write, star, draft)
        for write in (write_overview, write_delays, write_cancellations)
    )
    run_concurrently(
        store.spark,
        *writes,
        lambda: draft.replace_table(SUMMARY_CUBE, summary_cube(star)),
    )
    return draft.publish()


def write_overview(star: Star, draft: Draft) -> None:
    """Overwrite the data for the KPI cards, airline bar charts, monthly line chart and airport map."""
    views = {
        "airline": ["airline_code"],
        "month": ["year_month"],
        "airport": ["origin_code", "origin_latitude", "origin_longitude"],
    }
    with temporary_table(aggregate_many(star, views)) as aggregates:
        airlines, months, airports = (
            aggregates.where(col("view") == view) for view in views
        )
        kpis = aggregate_totals(months.groupBy()).select(
            coalesce("flights", lit(0)).alias("flights"),
            "avg_departure_delay",
            "cancellation_rate",
            row_count(star.lists.airlines).alias("airlines"),
        )
        charts = {
            "kpi": kpis.unpivot([], kpis.columns, "label", "value"),
            "airline_flights": airlines.select("airline_code", "flights"),
            "airline_departure_delay": airlines.select(
                "airline_code", "avg_departure_delay"
            ),
            "month_flights": months.select("year_month", "flights"),
            "airport_flights": airports.dropna(subset=views["airport"]).select(
                "origin_code", "flights"
            ),
        }
        points = (
            df.toDF("label", "value").withColumn("chart", lit(name))
            for name, df in charts.items()
        )
        draft.replace_table(OVERVIEW, union_all(points).hint("rebalance"))


def write_delays(star: Star, draft: Draft) -> None:
    """Overwrite the average delays by weekday, by airline and by distance band."""
    distance_band = try_multiply(
        floor(col("distance") / DISTANCE_BAND_MILES), lit(DISTANCE_BAND_MILES)
    )
    banded_star = star.with_facts(star.facts.withColumn("distance_band", distance_band))
    points = _aggregate_chart_measures(
        banded_star,
        weekday="day_name",
        airline="airline_code",
        distance="distance_band",
    )
    draft.replace_table(DELAYS, points)


def write_cancellations(star: Star, draft: Draft) -> None:
    """Overwrite the cancellations by airline and by month, flagging the highest rate in each chart."""
    is_peak = col("cancellation_rate") == F.max("cancellation_rate").over(
        Window.partitionBy("chart")
    )
    points = _aggregate_chart_measures(
        star, airline="airline_code", month="year_month"
    ).withColumn("is_peak", is_peak)
    draft.replace_table(CANCELLATIONS, points)


def dashboard_overview(spark: SparkSession, location: str) -> DataFrame:
    """Build the overview dashboard table in a scratch location and return it."""
    return _build_scratch_table(spark, location, write_overview, OVERVIEW)


def dashboard_delays(spark: SparkSession, location: str) -> DataFrame:
    """Build the delay dashboard table in a scratch location and return it."""
    return _build_scratch_table(spark, location, write_delays, DELAYS)


def dashboard_cancellations(spark: SparkSession, location: str) -> DataFrame:
    """Build the cancellation dashboard table in a scratch location and return it."""
    return _build_scratch_table(spark, location, write_cancellations, CANCELLATIONS)


def _build_scratch_table(
    spark: SparkSession,
    location: str,
    write: Callable[[Star, Draft], None],
    table: Table,
) -> DataFrame:
    draft = TableStore.scratch(spark, "dashboards").draft()
    write(load_star(spark, location), draft)
    return draft.publish().scan_table(table)


def _aggregate_chart_measures(star: Star, **attributes: str) -> DataFrame:
    """Aggregate the measures by `chart` and `label`, where each chart groups by a single attribute."""
    label = coalesce(*(col(name).cast("string") for name in attributes.values()))
    aggregates = aggregate_many(
        star, {chart: [name] for chart, name in attributes.items()}
    )
    return aggregates.withColumns({"chart": col("view"), "label": label}).where(
        col("label").isNotNull()
    )
