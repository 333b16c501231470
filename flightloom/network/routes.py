"""Route network analysis. Flights are aggregated to routes first, so iteration cost is independent of flight count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightloom.operators.graph import page_rank, shortest_hops
from flightloom.plans.olap import base_totals
from flightloom.plans.star import Star
from flightloom.session import materialize


def flown_routes(star: Star, *by: str) -> DataFrame:
    """Return one edge per route, weighted by the number of operated flights. Self-loops are excluded."""
    routes = base_totals(
        star.where(col("cancelled") == 0), [*by, "origin_code", "destination_code"]
    )
    edges = routes.select(*by, "origin_code", "destination_code", "flights").toDF(
        *by, "source", "target", "weight"
    )
    return edges.where(col("source") != col("target"))


def route_hops(spark: SparkSession, location: str) -> DataFrame:
    """Return the minimum number of flights between each pair of connected airports on a single airline."""
    hops = shortest_hops(
        flown_routes(Star.read(spark, location), "airline_code"),
        within=["airline_code"],
    )
    return hops.withColumnsRenamed(
        {"source": "origin_airport", "target": "destination_airport"}
    )


def airport_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each airport's PageRank centrality, with routes weighted by flight count."""
    routes = materialize(flown_routes(Star.read(spark, location)))
    departures = routes.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    ranked = (
        page_rank(routes).join(departures, "node", "left").fillna(0, ["departures"])
    )
    return ranked.select(col("node").alias("iata_code"), "departures", "score")
