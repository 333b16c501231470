from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightloom.network.connections import reachable_from, timetable
from flightloom.network.rotations import delay_chains
from flightloom.network.routes import airport_rank
from flightloom.operators.graph import IterationCheckpoint, page_rank, shortest_hops
from flightloom.plans.cleaning import Staging
from flightloom.sources.files import Folder
from flightloom.specs import load_spec_sql
from tests.builders import (
    make_df,
    record,
    small_tables,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_same_result, run_sql


def exact_page_rank(edges: list[tuple]) -> dict:
    """Compute reference PageRank scores as the stationary distribution of the full transition matrix."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1000)[0]))


def test_only_latest_checkpoint_is_retained(spark):
    files = []
    with IterationCheckpoint() as checkpoint:
        df = spark.range(3)
        for iteration in range(3):
            df, max_id = checkpoint.advance(df.selectExpr("id + 1 AS id"), F.max("id"))
            files.append(df.inputFiles()[0].rsplit("/", 1))
            assert max_id == iteration + 3
            assert [Folder(spark, folder).exists(name) for folder, name in files] == [
                False
            ] * iteration + [True]
    assert not any(Folder(spark, folder).exists(name) for folder, name in files)


def test_shortest_hops_handles_long_paths_and_cycles(spark):
    cycle_edges = [(node, (node + 1) % 30) for node in range(30)]
    hops_df = shortest_hops(
        make_df(spark, "source int, target int", [*cycle_edges, *cycle_edges, (3, 3)])
    )
    assert collect_sorted_tuples(hops_df) == [
        (a, b, (b - a) % 30) for a in range(30) for b in range(30) if a != b
    ]


def test_page_rank_converges_with_dangling_nodes_disconnected_components_and_cycles(
    spark,
):
    rng = random.Random(2)
    edges = [
        (rng.randrange(20), rng.randrange(25), rng.randint(1, 1000)) for _ in range(50)
    ]
    edges += [(30, 31, 1), (31, 30, 1), (32, 30, 1), (33, 0, 5)]
    scores_df = page_rank(
        make_df(spark, "source int, target int, weight bigint", edges)
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        exact_page_rank(edges), rel=1e-4
    )


def test_airport_rank_is_weighted_by_operated_flights(spark, small_dir):
    ranked = collect_sorted_tuples(airport_rank(spark, small_dir))
    assert [(code, departures) for code, departures, _ in ranked] == [
        ("AAA", 2),
        ("BBB", 3),
        ("CCC", 0),
    ]
    expected = exact_page_rank(
        [("AAA", "BBB", 2), ("BBB", "AAA", 2), ("BBB", "CCC", 1)]
    )
    assert {code: score for code, _, score in ranked} == pytest.approx(
        expected, rel=1e-4
    )


def test_earliest_arrival_and_fewest_legs_may_come_from_different_itineraries(spark):
    legs = [
        ("HUB", "A", 600, 645),
        ("A", "B", 715, 800),
        ("HUB", "B", 1900, 2000),
        ("B", "C", 830, 2400),
        ("A", "MISSED", 714, 900),
        ("A", "OVERNIGHT", 2300, 100),
        ("A", "HUB", 800, 900),
    ]
    schema = "origin_airport string, destination_airport string, scheduled_departure int, scheduled_arrival int"
    flight_date = datetime.date(2015, 1, 1)
    flights_df = make_df(
        spark,
        f"{schema}, flight_date date, cancelled int",
        [(*leg, flight_date, 0) for leg in legs],
    )
    reachable_df = reachable_from(timetable(flights_df), "HUB")
    assert collect_sorted_tuples(reachable_df) == [
        (flight_date, "A", 645, 1),
        (flight_date, "B", 800, 1),
        (flight_date, "C", 2400, 3),
    ]


@pytest.mark.parametrize("slice_bits", [10, 17, 63])
def test_splitting_skewed_days_preserves_delay_chains(spark, tmp_path, slice_bits):
    rng = random.Random(slice_bits)
    flights = [
        record(
            src_seq=src_seq,
            flight_number=src_seq,
            tail_number=rng.choice(["BUSY"] * 20 + ["CALM"]),
            scheduled_departure=rng.choice([600, 601, 900]),
            origin_airport=rng.choice(["AAA"] * 6 + ["BBB"]),
            destination_airport="AAA",
            departure_delay=rng.choice([None, *range(14, 24)]),
            arrival_delay=rng.choice([None, *range(14, 24)]),
        )
        for src_seq in rng.sample(range(500_000), 600)
    ]
    data_dir = write_tables(tmp_path, **small_tables() | {"flights": flights})
    chains_df = delay_chains(
        Staging.read(spark, data_dir), crowded_flights=100, slice_bits=slice_bits
    )
    assert_same_result(
        chains_df,
        run_sql(load_spec_sql("flightloom.network", "aircraft_delay_chains"), data_dir),
    )
