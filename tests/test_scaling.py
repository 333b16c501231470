"""Test the query plan properties needed to scale to large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from flightloom.catalog import REPORTS
from flightloom.operators.dedupe import dedupe_keep_first
from flightloom.operators.keys import assign_fact_keys
from flightloom.plans.cleaning import Staging
from flightloom.plans.olap import slice_cube
from flightloom.plans.staging import AIRLINE_FILES
from flightloom.plans.star import Star
from flightloom.plans.warehouse import refresh_warehouse
from flightloom.schema import Table
from flightloom.sources.csv_input import parse_csv
from tests.builders import collect_sorted_tuples
from tests.plans import get_query_plan, session_settings, watched_work

# Simulate large inputs on a cluster by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_INPUT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "departure_delay_by_airline",
        "airport_map",
        "rollup_date",
        "rollup_geography",
        "drill_down_date",
    ],
)
def test_report_scans_flights_once_and_avoids_expensive_operators(
    spark, small_dir, name
):
    plan = get_query_plan(REPORTS[name](spark, small_dir))
    assert plan.count("flights.parquet") == 1
    assert not re.search(
        "Python|Cartesian|NestedLoop|SortMergeJoin|SortAggregate", plan
    )


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_query_plan(REPORTS["flights_per_month"](spark, small_dir))
    assert not re.search("_delay|distance|tail_number|airline_name", plan)


def test_dice_filters_are_pushed_down_through_deduplication(spark, small_dir):
    plan = get_query_plan(REPORTS["dice_airline_month"](spark, small_dir))
    pushed_filters = re.search(r"flights.parquet]\nPushedFilters: (.*)", plan).group(1)
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(year,2015)", "In(month,", "In(airline_code,")
    )


@pytest.mark.parametrize(
    "attribute, column",
    [("airline_code", "airline_code"), ("origin_code", "origin_airport")],
)
def test_slice_filter_is_pushed_down_through_deduplication(
    spark, small_dir, attribute, column
):
    code = "AA" if attribute == "airline_code" else "AAA"
    plan = get_query_plan(
        slice_cube(
            Star.read(spark, small_dir), {"only": (attribute, code)}, by=["month"]
        )
    )
    assert f"EqualTo({column},{code})" in re.search(
        r"flights.parquet]\nPushedFilters: (.*)", plan
    ).group(1)


def test_refresh_scans_staging_twice_and_shuffles_flights_three_times(
    spark, sample_dir, tmp_path
):
    flight_count = Staging.read(spark, sample_dir).flights.count()
    with watched_work(spark) as metrics:
        refresh_warehouse(spark, sample_dir, str(tmp_path))
    assert sum("flights.parquet" in plan for plan in metrics.plans) == 2
    assert not any("rangepartitioning" in plan for plan in metrics.plans)
    # One shuffle each for deduplication, key assignment and file layout. The key check shuffles only bitmaps.
    assert 2 * flight_count < metrics.shuffled_records < 3 * flight_count


def test_duplicates_are_reduced_before_shuffle(spark, small_dir):
    assert "partial_min_by" in get_query_plan(
        REPORTS["dedupe_flights"](spark, small_dir)
    )
    duplicates_df = spark.range(9).withColumn("key", col("id") % 2)
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(dedupe_keep_first(duplicates_df, ["key"], ["id"])),
    )


def test_full_rows_are_sorted_only_for_duplicate_candidates(spark, small_dir):
    plan = get_query_plan(REPORTS["dedupe_flights"](spark, small_dir))
    sorted_inputs = re.findall(r"- Sort \(\d+\)\n[ :]*\+- (\w+(?: Left\w+)?)", plan)
    assert sorted_inputs == ["Exchange", "ShuffledHashJoin LeftSemi"]


def test_dimensions_above_threshold_are_not_broadcast(spark, small_dir):
    expected = collect_sorted_tuples(REPORTS["state_flows"](spark, small_dir))
    with session_settings(spark, LARGE_INPUT):
        flows_df = REPORTS["state_flows"](spark, small_dir)
        assert "Broadcast" not in get_query_plan(flows_df)
        assert collect_sorted_tuples(flows_df) == expected


def test_fact_key_assignment_is_distributed_across_tasks(spark):
    with session_settings(spark, LARGE_INPUT):
        keyed_df = assign_fact_keys(spark.range(1_000_000), "id", "key").where(
            col("key") == col("id") + 1
        )
        assert largest_task_share(keyed_df) < 0.3


def test_parsing_single_large_file_is_distributed_across_tasks(spark):
    line_text = when(col("id") == 0, "IATA_CODE,AIRLINE").otherwise("AA,Alpha Air")
    lines_df = spark.range(20_000).select(
        (col("id") * 50).alias("line_id"), line_text.alias("line_text")
    )
    lines_df = lines_df.withColumn("file_name", lit("airlines.csv"))
    with session_settings(spark, LARGE_INPUT):
        assert (
            largest_task_share(
                parse_csv(lines_df, Table("keyless", AIRLINE_FILES.record.fields))
            )
            < 0.3
        )
