"""Cluster airports by traffic, departure delay and cancellation rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    lit,
    stddev_pop,
    struct,
    when,
)

from flightloom.functions.numbers import has_multiple_values
from flightloom.plans.olap import aggregate_measures
from flightloom.plans.star import Star
from flightloom.session import checkpoint

_FEATURES = ("ln(departures)", "avg_departure_delay", "cancellation_rate")

# Retry with another seed if a cluster is empty or within-cluster variance exceeds this fraction of the total.
_GOOD_ENOUGH = 0.5
_MAX_STARTS = 10


def airport_profiles(star: Star) -> DataFrame:
    """Return departures, average departure delay and cancellation rate for each airport with a non-null delay."""
    airports = aggregate_measures(star, ["origin_code"]).where(
        F.col("avg_departure_delay").isNotNull()
    )
    return airports.selectExpr(
        "origin_code AS iata_code",
        "flights AS departures",
        "avg_departure_delay",
        "cancellation_rate",
    )


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a k-means `cluster` label. Features are standardized so that they have equal weight."""
    profiles = checkpoint(profiles.orderBy("iata_code"))
    features = [F.expr(expr) for expr in _FEATURES]
    moments = (
        struct(avg(col), when(has_multiple_values(col), stddev_pop(col)))
        for col in features
    )
    distinct_count, *stats = profiles.select(
        count_distinct(*features), *moments
    ).first()
    clusters = min(clusters, distinct_count)
    if clusters < 2:
        return profiles.withColumn("cluster", lit(0))

    scaled = (
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    candidates = []
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=clusters, seed=seed + attempt, maxIter=100, predictionCol="cluster"
        ).fit(features_df)
        sizes = model.summary.clusterSizes
        empty_clusters = clusters - sum(size > 0 for size in sizes)
        unexplained_ratio = model.summary.trainingCost / (
            sum(sizes) * sum(bool(stddev) for _, stddev in stats)
        )
        candidates.append((empty_clusters, unexplained_ratio, attempt, model))
        if not empty_clusters and unexplained_ratio <= _GOOD_ENOUGH:
            break
    return min(candidates)[-1].transform(features_df).drop("features")


def cluster_airports(
    spark: SparkSession, location: str, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each departure airport with its profile and cluster label."""
    return cluster_profiles(
        airport_profiles(Star.read(spark, location)), clusters, seed
    )
