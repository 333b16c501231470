"""Test data skipping for filtered reads of stored tables."""

from __future__ import annotations

import datetime

import pytest

from flightloom.plans.cleaning import CodeLists
from flightloom.plans.selections import select_facts, select_staged
from flightloom.plans.star import Star
from flightloom.session import materialize
from flightloom.sources.store import TableStore
from flightloom.tables import CODES, FACT_FLIGHTS, FLIGHTS
from tests.plans import watched_work

# One flight per combination of day, airline, origin and destination, with eight values each.
ROW_COUNT = 8**4
SELECTIONS = {
    "date": datetime.date(2015, 2, 3),
    "airline": "3",
    "origin": "3",
    "destination": "3",
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    column_exprs = {
        "year": "2015",
        "month": "2",
        "day": "id % 8 + 1",
        "flight_date": "make_date(2015, 2, int(id % 8 + 1))",
    }
    for shift_bits, code_col, key_col in zip(
        (3, 6, 9), CODES, ("airline_id", "airport_dep_id", "airport_arr_id")
    ):
        column_exprs |= dict.fromkeys(
            (code_col, key_col), f"shiftright(id, {shift_bits}) % 8"
        )
    store = TableStore(spark, str(tmp_path_factory.mktemp("stored")))
    # Use tiny Parquet pages to simulate a large table that spans many pages.
    spark.conf.set("parquet.page.row.count.limit", "4")
    spark.conf.set("parquet.page.size.row.check.min", "4")
    try:
        for table in (FLIGHTS, FACT_FLIGHTS):
            columns = (
                f"CAST({column_exprs.get(f.name, 'NULL')} AS {f.type}) AS {f.name}"
                for f in table.fields
            )
            store.replace_table(
                table,
                materialize(
                    spark.range(ROW_COUNT, numPartitions=1).selectExpr(*columns)
                ),
            )
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
        spark.conf.unset("parquet.page.size.row.check.min")
    return store.latest()


@pytest.mark.parametrize("selection", SELECTIONS)
def test_selection_skips_most_non_matching_rows(spark, stored, selection):
    dimension_df = spark.range(8).selectExpr(
        "string(id) AS iata_code", "int(id) AS airline_id", "int(id) AS airport_id"
    )
    star = Star(
        stored.scan_table(FACT_FLIGHTS), None, CodeLists(dimension_df, dimension_df)
    )
    for select_fn, source in (
        (select_staged, stored.scan_table(FLIGHTS)),
        (select_facts, star),
    ):
        filtered_df = select_fn(source, selection, SELECTIONS[selection])
        with watched_work(spark) as metrics:
            assert len(filtered_df.collect()) == ROW_COUNT / 8
        assert ROW_COUNT / 8 <= metrics.read_records <= ROW_COUNT / 4
