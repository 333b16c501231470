"""Tests for CSV parsing and export. All input lines are synthetic, and many are deliberately corrupt."""

from __future__ import annotations

import csv
import gzip
import random

import pytest

from flightloom.operators.constraints import ConstraintError
from flightloom.plans.staging import FLIGHT_FILES
from flightloom.schema import Field, Table
from flightloom.sources.csv_input import parse_csv, scan_csv_lines
from flightloom.sources.csv_output import write_csv, write_single_csv
from tests.builders import make_df, collect_sorted_tuples
from tests.plans import get_query_plan, session_settings

ITEMS = Table(
    "items",
    (
        Field("code", "string", required=True, max_length=6),
        Field("amount", "int"),
        Field("price", "double"),
    ),
    primary_key=("code",),
)


def parse(spark, *lines: str, **options):
    rows = [(10 * i, "items.csv", line) for i, line in enumerate(lines)]
    return parse_csv(make_df(spark, FLIGHT_FILES.line_table, rows), ITEMS, **options)


def test_each_line_is_parsed_or_rejected_with_first_error(spark):
    accepted = {
        "a,1,2.5": ("a", 1, 2.5),
        '"b","4.0",""': ("b", 4, None),
        '"c,""\\", 1e2 ,NA': ('c,"\\', 100, None),
        " NA": (" NA", None, None),
        "007,-2147483648,1e20": ("007", -(2**31), 1e20),
    }
    rejected = {
        'd"d,1,1': "malformed",
        '"e"e,x,1': "malformed",
        "f,1,1,": "malformed",
        ",2147483648,1": "bad_type",
        "g,1.5,1": "bad_type",
        "CODE,AMOUNT,PRICE": "bad_type",
        '"None",1,1': "null_required",
        "toolong,1,1": "too_long",
        "a,9,9": "duplicate_key",
    }
    rows = (
        parse(spark, "", "CODE,AMOUNT,PRICE", *accepted, "", *rejected)
        .orderBy("row_no")
        .collect()
    )
    assert [row.row_no for row in rows] == list(
        range(1, len(accepted) + len(rejected) + 1)
    )
    assert [
        (row.code, row.amount, row.price) for row in rows if not row.reason
    ] == list(accepted.values())
    assert {row.line_text: row.reason for row in rows if row.reason} == rejected


def test_columns_map_to_first_matching_header(spark):
    parsed_df = parse(
        spark, '"PRICE",NOTE,AMOUNT,CODE,AMOUNT', "1.5,anything,2,x,not a number"
    )
    assert collect_sorted_tuples(parsed_df, "code", "amount", "price", "reason") == [
        ("x", 2, 1.5, None)
    ]


def test_null_tokens_are_configurable(spark):
    parsed_df = parse(spark, "CODE,AMOUNT,PRICE", "NA,-999,-9990", null_tokens=["-999"])
    assert collect_sorted_tuples(parsed_df, "code", "amount", "price") == [
        ("NA", None, -9990)
    ]


def test_long_line_is_not_truncated(spark):
    parsed_df = parse(
        spark, "NOTE,CODE,AMOUNT,PRICE", '"' + 'ab"",' * 200_000 + '",x,1,2'
    )
    assert collect_sorted_tuples(parsed_df, "code", "reason") == [("x", None)]


@pytest.mark.parametrize("split_bytes", [3000, 10**8])
def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, split_bytes):
    lines = [f"c{i},{i},0" + "\r\n" * (i % 7 == 0) for i in range(3000)]
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(["\ufeffCODE,AMOUNT,PRICE", *lines[:2990], ""]).encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(["", "CODE,AMOUNT,PRICE", *lines[2990:]]).encode())
    )
    split_conf = {
        "maxPartitionBytes": str(split_bytes),
        "openCostInBytes": str(split_bytes // 3),
    }
    with session_settings(
        spark, {f"spark.sql.files.{name}": value for name, value in split_conf.items()}
    ):
        lines_df = scan_csv_lines(spark, str(tmp_path))
    assert (lines_df.rdd.getNumPartitions() > 10) == (split_bytes == 3000)

    parsed_df = parse_csv(lines_df, Table("keyless", ITEMS.fields))
    numbered_rows = [
        row[1:]
        for row in collect_sorted_tuples(parsed_df, "src_seq", "amount", "row_no")
    ]
    assert numbered_rows == [(i, i % 2990 + 1) for i in range(3000)]
    # The scanned lines feed directly into a broadcast join; only the counts on the other side are shuffled.
    plan_above_scan = get_query_plan(parsed_df).partition("Scan ExistingRDD")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_exported_text_round_trips_through_spark_and_csv_reader(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('a,"\\ \t\n\r#é😀', k=rng.randint(1, 5)))
        for _ in range(1500)
    ]
    rows = [(text, i, text) for i, text in enumerate([*texts, None])]
    exported_df = write_single_csv(
        make_df(spark, "first string, id int, last string", rows),
        str(tmp_path),
        "texts",
        "id",
    )
    assert [tuple(row) for row in exported_df.orderBy("id").collect()] == rows
    with open(tmp_path / "texts" / "texts.csv", newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            exported_df.columns,
            *([text or "", str(n), text or ""] for text, n, _ in rows),
        ]


def test_export_overwrites_only_its_own_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_csv(spark.range(100), str(tmp_path), "ids")
    assert collect_sorted_tuples(write_csv(spark.range(2), str(tmp_path), "ids")) == [
        (0,),
        (1,),
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_row_count_mismatch_preserves_previous_export(spark, tmp_path):
    previous_df = write_csv(spark.range(3), str(tmp_path), "ids", expected_rows=3)
    with pytest.raises(ConstraintError, match="5 rows instead of 6"):
        write_csv(spark.range(5), str(tmp_path), "ids", expected_rows=6)
    assert previous_df.count() == 3
