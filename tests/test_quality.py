from __future__ import annotations

from flightloom.plans.cleaning import Staging, loaded_flights
from flightloom.quality.codes import (
    INVALID_FLIGHTS,
    invalid_code_flights,
    load_audit_with_inferred_airports,
    with_inferred_airports,
)
from flightloom.quality.load_impact import load_audit_by_month
from flightloom.quality.rules import audit_star
from flightloom.sources.store import scan_table
from flightloom.tables import FLIGHTS
from tests.builders import record, small_tables, collect_sorted_tuples, write_tables


def test_numeric_code_replacement_requires_clear_majority(spark, tmp_path):
    legs = [
        (1, 1, "AAA"),
        (10, 1, "10001"),
        (10, None, "10001"),
        (10, 1, "AAA"),
        (1, 2, "CCC"),
        (2, 2, "DDD"),
        (10, 2, "10002"),
        (10, 3, "10003"),
    ]
    flights = [
        record(
            src_seq=src_seq,
            month=month,
            flight_number=flight_number,
            origin_airport=origin,
        )
        for src_seq, (month, flight_number, origin) in enumerate(legs)
    ]
    staging = Staging.read(
        spark, write_tables(tmp_path, **small_tables() | {"flights": flights})
    )
    october_df = loaded_flights(with_inferred_airports(staging)).where("month = 10")
    assert collect_sorted_tuples(october_df, "src_seq", "origin_airport") == [
        (1, "AAA"),
        (2, "AAA"),
    ]


def test_inferred_airports_recover_month_excluded_by_cleaning(spark, sample_dir):
    before, after = (
        {(row.year, row.month): row for row in audit(spark, sample_dir).collect()}
        for audit in (load_audit_by_month, load_audit_with_inferred_airports)
    )
    assert all(after[month].rows_read == row.rows_read for month, row in before.items())
    assert before[2015, 10].loaded_share == 0
    assert after[2015, 10].loaded_share > 0.9


def test_new_star_schema_satisfies_every_constraint_type(spark, small_dir):
    checks = audit_star(spark, small_dir).collect()
    assert {check.rule for check in checks} == {
        "not_null",
        "max_length",
        "range",
        "domain",
        "unique",
        "foreign_key",
    }
    assert {
        (check.table_name, check.rows_checked, check.violations) for check in checks
    } == {
        ("dim_date", 7, 0),
        ("dim_airlines", 3, 0),
        ("dim_airports", 4, 0),
        ("fact_flights", 7, 0),
    }


def test_invalid_flights_are_quarantined_with_all_columns(spark, small_dir, tmp_path):
    invalid_code_flights(spark, small_dir, str(tmp_path))
    quarantined = collect_sorted_tuples(
        scan_table(spark, str(tmp_path), INVALID_FLIGHTS), *FLIGHTS.columns
    )
    assert quarantined == collect_sorted_tuples(
        scan_table(spark, small_dir, FLIGHTS).where("src_seq IN (9, 11)")
    )
