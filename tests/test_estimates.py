"""Check that sketch and sample estimates are within their error bounds of exact pandas results."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from flightloom.plans.queries import sample_extract
from flightloom.quality.profiles import approx_column_cardinality
from flightloom.reports import estimates
from flightloom.tables import FLIGHT_RECORD
from tests.compare import read_relation


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_column_cardinality(spark, data_dir):
    flights_pdf = read_relation("flights", data_dir)
    profile = {
        name: stats
        for name, *stats in approx_column_cardinality(spark, data_dir).collect()
    }
    assert profile == {
        name: [flights_pdf[name].count(), approx_count(flights_pdf[name].nunique())]
        for name in FLIGHT_RECORD.columns
    }


def test_delay_percentiles(spark, data_dir):
    delays_by_airport = (
        read_relation("loaded", data_dir)
        .dropna(subset="departure_delay")
        .groupby("origin_airport")
        .departure_delay
    )
    percentile_rows = estimates.approx_delay_percentiles(spark, data_dir).collect()
    assert {
        row.origin_airport: row.measured_flights for row in percentile_rows
    } == delays_by_airport.size().to_dict()
    for row in percentile_rows:
        delays = delays_by_airport.get_group(row.origin_airport)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (delays == estimate).any()
            assert (delays <= estimate).mean() >= quantile - 0.005
            assert (delays < estimate).mean() <= quantile + 0.005


def test_active_aircraft(spark, data_dir):
    operated_pdf = (
        read_relation("loaded", data_dir)
        .query("cancelled == 0")
        .dropna(subset="tail_number")
    )
    rollup_levels = {
        "month": operated_pdf,
        "year": operated_pdf.assign(month=0),
        "all": operated_pdf.assign(year=0, month=0),
    }
    expected = {
        (airline, level, year or None, month or None): (
            len(tail_numbers),
            approx_count(tail_numbers.nunique()),
        )
        for level, flights_pdf in rollup_levels.items()
        for (airline, year, month), tail_numbers in flights_pdf.groupby(
            ["airline_code", "year", "month"]
        ).tail_number
    }
    assert {
        row[:4]: row[4:]
        for row in estimates.approx_active_aircraft(spark, data_dir).collect()
    } == expected


def test_busiest_routes(spark, data_dir):
    counts = read_relation("flights", data_dir).value_counts(
        ["origin_airport", "destination_airport"]
    )
    routes = estimates.approx_busiest_routes(spark, data_dir).collect()
    assert {row[:2]: row.rows_estimate for row in routes} == counts[
        counts >= 0.0015 * counts.sum()
    ].to_dict()
    assert {row.total_rows for row in routes} == {counts.sum()}


def test_sample_is_subset_of_flights_and_represents_every_stratum(spark, data_dir):
    loaded_pdf = read_relation("loaded", data_dir)
    sample_pdf = sample_extract(spark, data_dir).toPandas()
    unweighted_pdf = sample_pdf.drop(columns="weight").set_index("src_seq")
    pd.testing.assert_frame_equal(
        unweighted_pdf,
        loaded_pdf.set_index("src_seq").loc[
            unweighted_pdf.index, unweighted_pdf.columns
        ],
    )

    stratum_columns = ["airline_code", "year", "month"]
    stratum_sizes = loaded_pdf.groupby(stratum_columns).size()
    weights = sample_pdf.groupby(stratum_columns).weight
    assert unweighted_pdf.index.is_unique
    assert weights.size().to_dict() == {
        key: math.ceil(size / 50) for key, size in stratum_sizes.items()
    }
    assert weights.sum().to_dict() == pytest.approx(stratum_sizes.to_dict())
