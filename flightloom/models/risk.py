"""Predict the probability of a late arrival or cancellation from features known before departure."""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightloom.functions.clock import hour_of_day
from flightloom.functions.dates import quarter_of
from flightloom.models import HOLDOUT_START
from flightloom.operators.keys import exclusive_running_sum
from flightloom.plans.cleaning import Staging, accepted_flights
from flightloom.session import checkpoint, materialize, new_scratch_location
from flightloom.sources.files import Folder
from flightloom.tables import LATE_MINUTES

log = logging.getLogger(__name__)

_HASH_BUCKETS = 2**14


@dataclass(frozen=True)
class RiskSpec:
    """A logistic regression for a binary `outcome`, with `factors` as its categorical features.

    `penalty` is an L2 regularization strength that doesn't scale with the data, so airports with fewer
    flights are shrunk more towards the average. Null and unseen values have no effect.
    """

    outcome: str
    factors: tuple[str, ...]
    penalty: float

    def train(self, flights: DataFrame, model_location: str) -> None:
        """Fit the model and save it in a folder named after the outcome."""
        counts = flights.groupBy(
            *self.factors, col(self.outcome).cast("double").alias("label")
        ).count()
        # A pseudocount of 0.5 per class keeps the fit finite even if one class never occurs.
        prior = flights.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "0.5D AS count"
        )
        train_df = self._features(
            checkpoint(
                counts.unionByName(prior, allowMissingColumns=True).hint("rebalance")
            )
        )
        (total,) = train_df.select(F.sum("count")).first()
        lr = LogisticRegression(
            weightCol="count",
            regParam=self.penalty / total,
            standardization=False,
            tol=1e-5,
        )
        with Folder(flights.sparkSession, model_location).replacing(
            self.outcome
        ) as folder:
            lr.fit(train_df).save(folder.location)

    def score(self, flights: DataFrame, model_location: str) -> DataFrame:
        """Score flights with the saved model, adding a `probability` column."""
        model = LogisticRegressionModel.load(f"{model_location}/{self.outcome}")
        probability = vector_to_array("probability")[1].alias("probability")
        return model.transform(self._features(flights)).select(
            *flights.columns, probability
        )

    def _features(self, rows: DataFrame) -> DataFrame:
        feature_columns = list(self.factors)
        hasher = FeatureHasher(
            inputCols=feature_columns,
            categoricalCols=feature_columns,
            numFeatures=_HASH_BUCKETS,
        )
        return hasher.setOutputCol("features").transform(rows)


LATE_ARRIVAL = RiskSpec(
    "is_late",
    ("airline_code", "origin_airport", "departure_hour", "day_of_week"),
    penalty=20,
)
CANCELLATION = RiskSpec("cancelled", ("airline_code", "quarter"), penalty=2)


def with_factors(flights: DataFrame) -> DataFrame:
    """Add the derived features that aren't in staging: `departure_hour` and `quarter`."""
    hour = hour_of_day(col("scheduled_departure"))
    return flights.withColumns(
        {"departure_hour": hour, "quarter": quarter_of(col("month"))}
    )


def evaluate_predictions(scored: DataFrame, label_column: str) -> DataFrame:
    """Return one row with the flight count, observed and predicted rates, and area under the ROC curve."""
    label = col(label_column).cast("int")
    # Bin probabilities to five decimal places to bound the number of rows to sort.
    bins = scored.groupBy(F.round("probability", 5).alias("band")).agg(
        F.sum(label).cast("double").alias("positives"),
        F.sum(1 - label).cast("double").alias("negatives"),
        F.sum("probability").alias("expected"),
    )
    ranked = bins.withColumn(
        "outranked", exclusive_running_sum("negatives", ["band"]) + col("negatives") / 2
    )
    return ranked.selectExpr(
        "bigint(sum(positives + negatives)) AS flights",
        "sum(positives) / sum(positives + negatives) AS observed_rate",
        "sum(expected) / sum(positives + negatives) AS predicted_rate",
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS area_under_roc",
    )


def backtest(
    spec: RiskSpec,
    flights: DataFrame,
    model_location: str,
    holdout_start: datetime.date,
) -> DataFrame:
    """Train and save a model on flights before `holdout_start`, score the holdout set, and log the metrics."""
    dataset = with_factors(flights).select(
        "src_seq", "flight_date", spec.outcome, *spec.factors
    )
    is_holdout = col("flight_date") >= holdout_start
    # The date is part of the natural key, so each split deduplicates only its own flights.
    spec.train(dataset.where(~is_holdout), model_location)
    scored = spec.score(dataset.where(is_holdout), model_location)
    scored = materialize(scored.select("src_seq", spec.outcome, "probability"))
    log.info(
        "Quality of %s on the later flights: %s",
        spec.outcome,
        evaluate_predictions(scored, spec.outcome).first(),
    )
    return scored


def predict_late_arrival(
    spark: SparkSession,
    location: str,
    model_location: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Return the `is_late` label and predicted probability for each holdout flight that arrived."""
    arrived = accepted_flights(Staging.read(spark, location)).where(
        "cancelled = 0 AND arrival_delay IS NOT NULL"
    )
    labelled = arrived.withColumn("is_late", col("arrival_delay") >= LATE_MINUTES)
    return backtest(
        LATE_ARRIVAL,
        labelled,
        model_location or new_scratch_location(spark, "models"),
        holdout_start,
    )


def predict_cancellation(
    spark: SparkSession,
    location: str,
    model_location: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Return the `cancelled` label and predicted probability for each holdout flight."""
    flights = accepted_flights(Staging.read(spark, location))
    return backtest(
        CANCELLATION,
        flights,
        model_location or new_scratch_location(spark, "models"),
        holdout_start,
    )
