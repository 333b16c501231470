"""Evaluate models on holdout flights against simple baselines."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from flightloom.models import (
    HOLDOUT_START,
    air_time,
    anomalies,
    clustering,
    forecast,
    risk,
)
from flightloom.plans.cleaning import Staging, accepted_flights
from tests.builders import (
    make_df,
    record,
    small_tables,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import read_relation


@pytest.fixture(scope="module")
def accepted(sample_dir) -> pd.DataFrame:
    return read_relation("accepted", sample_dir)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positive = scores[labels == 1].to_numpy()[:, None]
    negative = scores[labels == 0].to_numpy()
    return (positive > negative).mean() + (positive == negative).mean() / 2


def compare_with_airline_rates(
    flights: pd.DataFrame, predictions: pd.DataFrame, label_col: str
) -> float:
    """Return the model's ROC AUC gain over a baseline that predicts each airline's training-set rate."""
    train = flights[flights.flight_date < HOLDOUT_START]
    holdout = flights[flights.flight_date >= HOLDOUT_START]
    assert len(predictions) == len(holdout)
    holdout = holdout.merge(predictions, on=["src_seq", label_col])
    assert len(predictions) == len(holdout) and holdout.probability.between(0, 1).all()
    assert 0.5 < holdout.probability.mean() / train[label_col].mean() < 2
    baseline_rates = holdout.airline_code.map(
        train.groupby("airline_code")[label_col].mean()
    ).fillna(train[label_col].mean())
    return area_under_roc(holdout[label_col], holdout.probability) - area_under_roc(
        holdout[label_col], baseline_rates
    )


def test_late_arrival_auc_beats_airline_baseline(spark, sample_dir, accepted):
    arrived = (
        accepted.query("cancelled == 0")
        .dropna(subset="arrival_delay")
        .eval("is_late = arrival_delay >= 15")
    )
    predictions = risk.predict_late_arrival(spark, sample_dir).toPandas()
    assert compare_with_airline_rates(arrived, predictions, "is_late") > 0.03


def test_cancellation_auc_is_comparable_to_airline_baseline(
    spark, sample_dir, accepted
):
    predictions = risk.predict_cancellation(spark, sample_dir).toPandas()
    assert compare_with_airline_rates(accepted, predictions, "cancelled") > -0.02


def test_holdout_labels_do_not_leak_into_risk_predictions(spark, awkward_dir, tmp_path):
    flights_df = accepted_flights(Staging.read(spark, awkward_dir))
    flipped_label = when(
        col("flight_date") >= HOLDOUT_START, 1 - col("cancelled")
    ).otherwise(col("cancelled"))
    original_scores, flipped_label_scores = (
        dict(
            collect_sorted_tuples(
                risk.backtest(risk.CANCELLATION, df, str(tmp_path), HOLDOUT_START),
                "src_seq",
                "probability",
            )
        )
        for df in (flights_df, flights_df.withColumn("cancelled", flipped_label))
    )
    assert original_scores == pytest.approx(flipped_label_scores)


def test_risk_probability_is_half_without_training_data(spark, small_dir):
    predictions_df = risk.predict_late_arrival(
        spark, small_dir, holdout_start=datetime.date(2000, 1, 1)
    )
    assert [row.probability for row in predictions_df.collect()] == pytest.approx(
        [0.5] * 4
    )


def test_auc_counts_ties_as_half(spark):
    predictions_df = make_df(
        spark, "late int, probability double", [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    )
    assert collect_sorted_tuples(risk.evaluate_predictions(predictions_df, "late")) == [
        pytest.approx((4, 0.5, 0.5, 0.875))
    ]


def test_air_time_estimate_beats_mean_baseline(spark, sample_dir, accepted):
    operated = accepted.query("cancelled == 0")
    estimates = air_time.estimate_air_time(spark, sample_dir).toPandas()
    is_holdout = operated.flight_date >= HOLDOUT_START
    assert sorted(estimates.src_seq) == sorted(
        operated.src_seq[is_holdout | operated.air_time.isna()]
    )
    baseline_mae = (
        (estimates.air_time - operated.air_time[~is_holdout].mean()).abs().mean()
    )
    assert (estimates.air_time - estimates.estimate).abs().mean() < baseline_mae / 8


def test_air_time_estimate_falls_back_to_available_features(spark):
    schema = "scheduled_time double, distance double, air_time double"
    train_rows = [
        (60, 100, 40),
        (120, 100, 70),
        (60, 500, 80),
        (120, 500, 110),
        (999, 999, None),
    ]
    estimate = air_time.air_time_estimate(
        air_time.fit_air_time(make_df(spark, schema, train_rows))
    )
    test_df = make_df(
        spark,
        schema,
        [(100, 200, 0), (100, None, 0), (None, 200, 0), (None, None, 0), (-500, 0, 0)],
    )
    assert [row[0] for row in test_df.select(estimate).collect()] == pytest.approx(
        [70, 80, 65, 75, 1]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_clusters_are_compact_and_non_empty(spark, request, folder):
    airports = clustering.cluster_airports(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = np.column_stack(
        [
            np.log(airports.departures),
            airports.avg_departure_delay,
            airports.cancellation_rate,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(airports.cluster) == set(range(5))
    centroids = np.array(
        [features[airports.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == airports.cluster).all()
    assert squared_distances.min(axis=1).sum() < 0.5 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, kinds):
    schema = "iata_code string, departures bigint, avg_departure_delay double, cancellation_rate double"
    profiles_df = make_df(
        spark, schema, [(f"A{i}", 7, i % kinds, 0.1) for i in range(9)]
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    clustering.cluster_profiles(profiles_df, 5, seed=1), "cluster"
                )
            )
        )
        == kinds
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, accepted):
    predictions = forecast.forecast_daily_flights(spark, sample_dir).toPandas()
    counts = accepted.groupby(["airline_code", "flight_date"]).size().to_dict()
    assert (
        len(predictions)
        == 28
        * accepted.airline_code[
            accepted.flight_date < forecast.FORECAST_START
        ].nunique()
    )
    assert list(predictions.actual_flights) == [
        counts.get(key, 0)
        for key in zip(predictions.airline_code, predictions.flight_date)
    ]
    last_week = [
        forecast.FORECAST_START + datetime.timedelta(date.weekday() - 7)
        for date in predictions.flight_date
    ]
    baseline = [counts.get(key, 0) for key in zip(predictions.airline_code, last_week)]
    assert (predictions.forecast - predictions.actual_flights).abs().mean() < (
        baseline - predictions.actual_flights
    ).abs().mean()


def test_forecast_ignores_missing_dates_and_future_data(spark):
    def get_flight_count(date):
        return 50 if date.weekday() == 5 else 100

    start = forecast.FORECAST_START
    train_dates = [start - datetime.timedelta(days_ago) for days_ago in range(8, 64)]
    history = [("AA", date, get_flight_count(date)) for date in train_dates] + [
        ("OLD", datetime.date(1, 1, 1), 5)
    ]
    daily_df = make_df(
        spark,
        "airline_code string, flight_date date, flights bigint",
        [*history, ("AA", start, 10**6)],
    )
    forecast_dates = [start + datetime.timedelta(offset) for offset in range(7)]
    expected = [
        ("AA", date, pytest.approx(get_flight_count(date))) for date in forecast_dates
    ] + [("OLD", date, 0) for date in forecast_dates]
    assert (
        collect_sorted_tuples(forecast.forecast_counts(daily_df, start, 7)) == expected
    )


def test_forecast_captures_annual_seasonality_at_high_volume(spark):
    start = forecast.FORECAST_START

    def get_flight_count(offset: int) -> int:
        return int(
            1e7
            * (1 - 0.2 * np.cos((offset - 12) / 365.25 * 2 * np.pi))
            * (0.6 if offset % 7 == 5 else 1)
        )

    history = [
        ("AA", start + datetime.timedelta(offset), get_flight_count(offset))
        for offset in range(-399, 0)
    ]
    daily_df = make_df(
        spark, "airline_code string, flight_date date, flights bigint", history
    )
    predictions = [
        value
        for *_, value in collect_sorted_tuples(
            forecast.forecast_counts(daily_df, start, 28)
        )
    ]
    error = sum(
        abs(predictions[offset] - get_flight_count(offset)) for offset in range(28)
    )
    assert (
        error
        < sum(
            abs(get_flight_count(offset % 7 - 7) - get_flight_count(offset))
            for offset in range(28)
        )
        / 2
    )


def test_detects_only_injected_anomalies(spark, tmp_path):
    cancellation_date, delay_date, outage_date, spike_date = (
        datetime.date(2015, 2, day) for day in (3, 9, 18, 26)
    )
    flights = []
    for date in (
        datetime.date(2015, 1, 1) + datetime.timedelta(offset) for offset in range(90)
    ):
        baseline_count = 8 if date.weekday() == 5 else 40 + date.day % 3
        for flight_number in range(
            {outage_date: 0, spike_date: 2 * baseline_count}.get(date, baseline_count)
        ):
            date_fields = {"year": date.year, "month": date.month, "day": date.day}
            status_fields = {
                "cancelled": int(date == cancellation_date),
                "departure_delay": 60 if date == delay_date or flight_number < 4 else 0,
            }
            flights.append(
                record(
                    src_seq=len(flights),
                    flight_number=flight_number,
                    **date_fields,
                    **status_fields,
                )
            )
    anomalies_df = anomalies.detect_unusual_days(
        spark, write_tables(tmp_path, **small_tables() | {"flights": flights})
    )
    injected_anomalies = [
        (cancellation_date, "many_cancellations"),
        (delay_date, "many_late_departures"),
        (outage_date, "no_flights"),
        (spike_date, "many_flights"),
    ]
    # With a single origin airport, each anomaly is also reported at network level.
    expected = [
        (code, *event) for code in (None, "AAA") for event in injected_anomalies
    ]
    assert (
        collect_sorted_tuples(anomalies_df, "iata_code", "flight_date", "finding")
        == expected
    )


def test_long_trailing_and_network_wide_outages_are_reported_as_single_intervals(spark):
    def offset_to_date(day: int) -> datetime.date:
        return datetime.date(2015, 1, 1) + datetime.timedelta(day)

    outages = {
        "AAA": range(100, 149),
        "BBB": range(60, 180),
        "CCC": range(290, 300),
        None: range(230, 233),
    }
    operating_days = [day for day in range(300) if day not in outages[None]]
    daily_counts = [
        (code, offset_to_date(day), 30, 3, 0)
        for code in ("AAA", "BBB", "CCC")
        for day in operating_days
        if day not in outages[code]
    ]
    sparse_counts = np.random.default_rng(0).poisson(0.15, 300)
    daily_counts += [
        ("TINY", offset_to_date(day), int(sparse_counts[day]), 0, 0)
        for day in operating_days
        if sparse_counts[day]
    ]
    counts_schema = "flights bigint, late_departures bigint, cancellations bigint"
    daily_counts = make_df(
        spark, f"iata_code string, flight_date date, {counts_schema}", daily_counts
    )

    anomalies_df = anomalies.find_anomalies(
        daily_counts, daily_counts.select("flight_date"), threshold=4
    )
    expected_outages = [
        *outages.items(),
        *((code, outages[None]) for code in ("AAA", "BBB", "CCC")),
    ]
    detected_outages = set(
        collect_sorted_tuples(
            anomalies_df.where("finding = 'no_flights'"),
            "iata_code",
            "flight_date",
            "last_date",
        )
    )
    assert detected_outages == {
        (code, offset_to_date(interval[0]), offset_to_date(interval[-1]))
        for code, interval in expected_outages
    }
    assert anomalies_df.where("iata_code = 'TINY'").isEmpty()


def test_month_with_numeric_airport_codes_is_flagged_as_outage(spark, sample_dir):
    network_outages_df = anomalies.detect_unusual_days(spark, sample_dir).where(
        "iata_code IS NULL AND finding = 'no_flights'"
    )
    assert (
        datetime.date(2015, 10, 1),
        datetime.date(2015, 10, 31),
    ) in collect_sorted_tuples(network_outages_df, "flight_date", "last_date")


def test_weekly_seasonality_uses_history_older_than_one_year(spark):
    start = forecast.FORECAST_START
    old_dates = [start - datetime.timedelta(days_ago) for days_ago in range(400, 750)]
    recent_weekdays = [start - datetime.timedelta(days_ago) for days_ago in range(3, 8)]
    history = [
        ("AA", date, 20 if date.weekday() == 5 else 100)
        for date in old_dates + recent_weekdays
    ]
    daily_df = make_df(
        spark, "airline_code string, flight_date date, flights bigint", history
    )
    predictions = [
        value
        for *_, value in collect_sorted_tuples(
            forecast.forecast_counts(daily_df, start, 7)
        )
    ]
    assert predictions == pytest.approx([100] * 5 + [20, 100])
