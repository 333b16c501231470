"""Test data builders. All names, codes and flights are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightloom.plans.staging import ALL_FILES
from flightloom.schema import Table
from flightloom.tables import (
    AIRLINES,
    AIRPORT_UPDATES,
    AIRPORTS,
    FLIGHT_FEED,
    FLIGHT_RECORD,
    FLIGHTS,
)

INPUT_TABLES = (
    FLIGHTS,
    AIRLINES,
    AIRPORTS,
    FLIGHT_FEED,
    AIRPORT_UPDATES,
    *(s.line_table for s in ALL_FILES),
)
FLIGHT_HEADER = ",".join(field.csv_header for field in FLIGHT_RECORD.fields)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_df(spark: SparkSession, schema: str | Table, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. The schema is a Table or a DDL string such as "a int, b string"."""
    return spark.createDataFrame(_arrow_table(schema, rows))


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = _arrow_table(table, rows.get(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def record(**overrides) -> dict:
    """Build a valid default flight record and apply the given overrides."""
    date = {"year": 2015, "month": 1, "day": 1, "day_of_week": 4}
    route = {
        "airline_code": "AA",
        "flight_number": 1,
        "origin_airport": "AAA",
        "destination_airport": "BBB",
    }
    return {**date, **route, "diverted": 0, "cancelled": 0, **overrides}


def make_report(report_id: int, hour: int = 0, **overrides) -> dict:
    return record(report_id=report_id, reported_at=make_timestamp(hour), **overrides)


def make_timestamp(hours: int) -> datetime.datetime:
    return datetime.datetime(2015, 3, 31, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def csv_line(values: dict, columns: list[str] = FLIGHT_RECORD.columns) -> str:
    return ",".join(
        "" if values.get(name) is None else str(values[name]) for name in columns
    )


def small_tables() -> dict[str, list]:
    """Build a 12-record dataset that can be verified by hand: 3 duplicates, 2 invalid and 7 loaded."""
    columns = (
        "year month day day_of_week airline_code flight_number origin_airport destination_airport "
        "departure_delay arrival_delay distance air_time weather_delay airline_delay diverted cancelled"
    ).split()
    _ = None
    records = [
        (2015, 1, 1, 4, "AA", 10, "AAA", "BBB", -5, -10, 400, 60, _, _, 0, 0),
        (2015, 1, 1, 4, "AA", 10, "AAA", "BBB", 99, 99, 400, 61, _, _, 0, 0),
        (2015, 1, 31, 6, "AA", 11, "BBB", "AAA", 30, 25, 400, 65, 5, 20, 0, 0),
        (2015, 2, 1, 7, "BB", 20, "AAA", "CCC", _, _, 900, _, _, _, 0, 1),
        (2015, 2, 1, 7, "BB", 21, "CCC", "AAA", 12, _, 900, _, _, _, 0, 1),
        (2015, 2, 2, 1, "BB", 22, "BBB", "CCC", 8, _, 700, _, _, _, 1, 0),
        (2015, 2, 2, 1, "AA", _, "AAA", "BBB", _, 4, _, 58, _, _, 0, 0),
        (2015, 2, 2, 1, "AA", _, "AAA", "BBB", 50, 50, 400, 59, _, _, 0, 0),
        (2015, 10, 5, 1, "AA", 30, "10397", "BBB", 1, 1, 300, 50, _, _, 0, 0),
        (2015, 10, 5, 1, "AA", 30, "10397", "BBB", 2, 2, 300, 51, _, _, 0, 0),
        (2015, 12, 31, 4, "ZZ", 40, "AAA", "XXX", 3, 3, 500, 70, _, _, 0, 0),
        (2016, 1, 1, 5, "BB", 23, "BBB", "AAA", 10, -2, 400, 62, _, _, 0, 0),
    ]
    return {
        "flights": [
            dict(zip(columns, values), src_seq=src_seq)
            for src_seq, values in enumerate(records, 1)
        ],
        "airlines": [("AA", "Alpha Air"), ("BB", "Beta Lines"), ("CC", "Gamma, Inc.")],
        "airports": [
            ("AAA", "Aster Field", "Springfield", "IL", "USA", 39.5, -89.5),
            ("BBB", "Birch Field", "Springfield", "MO", "USA", 37.25, -93.5),
            ("CCC", 'Cedar "North", Strip', "Salem", "IL", "USA", None, None),
            ("DDD", "Dune Field", "Reno", "NV", "USA", 39.5, None),
        ],
    }


def edge_case_tables(seed: int, num_flights: int = 1500) -> dict[str, list]:
    """Generate all input tables from small pools of unusual values to force ties, duplicates and edge cases."""
    rng = random.Random(seed)
    airlines = [
        ("Q1", "Twin"),
        ("X2", "Twin"),
        ("Z6", ' a,"b"\\ '),
        ("Q1 ", "two\r\nlines\n"),
        ("😀" * 5, ""),
    ]
    airports = [
        ("QHB", "#Hub", "Port", "QA", "Northland", 40.0, -100.0),
        ("AAA", 'say \\"hi\\"', "Port", "QB", "Northland", 40.0, -100.0),
        ("BBB", "lone\rreturn", None, "QA", "Southland", -40.0, 80.0),
        ("aaa", "\tNULL", "Bay", None, None, 41.5, None),
        ("12345", "Ｆull 😀", "", "", "", None, -99.0),
        ("", '""', "Bay", "QB", "Northland", 40.5, -99.5),
        ("IDLE", "Unused", None, None, None, None, None),
    ]

    def biased_choice(common: list, rare: list, rare_prob: float = 0.04):
        return rng.choice(rare if rng.random() < rare_prob else common)

    def generate_flight() -> dict:
        dates = [
            (2015, 2, 1),
            (2015, 2, 7),
            (2015, 2, 8),
            (2015, 3, 9),
            (2015, 12, 31),
            (2016, 1, 1),
        ]
        edge_dates = [
            (2016, 2, 29),
            (2015, 2, 29),
            (1900, 2, 29),
            (2015, 13, 1),
            (0, 1, 1),
            (-5, -1, 32),
        ]
        edge_dates += [
            (1, 1, 1),
            (1582, 10, 10),
            (9999, 12, 31),
            (10000, 1, 1),
            (2**31 - 1, 2**31 - 1, 0),
        ]
        values = dict(
            zip(("year", "month", "day"), biased_choice(dates, edge_dates, 0.12))
        )
        for field in FLIGHT_RECORD.fields:
            if field.type == "double":
                values[field.name] = biased_choice(
                    [-5.0, 0.0, 14.5, 15.0, 40.0, 1445.0], [None], 0.15
                )
        for name in (
            "scheduled_departure",
            "scheduled_arrival",
            "departure_time",
            "arrival_time",
        ):
            values[name] = biased_choice(
                [0, 500, 529, 530, 600, 900, 930, 1500, 2359, 2400],
                [None, -1, 960, 2401],
                0.1,
            )
        for name in ("origin_airport", "destination_airport"):
            values[name] = biased_choice(
                [row[0] for row in airports[:-1]],
                ["NEW", "10001", "10002", "１2345"],
                0.08,
            )
        return values | {
            "day_of_week": biased_choice([1, 6, 7], [0, 8]),
            "airline_code": biased_choice([row[0] for row in airlines], ["q1", " Q1"]),
            "flight_number": biased_choice([1, 2], [None, 2**62], 0.2),
            "tail_number": biased_choice(["T1", "T2", "t1"], [None, "", "😀" * 10]),
            "distance": biased_choice(
                [0.0, 43.5, 99.75, 100.0, 12437.0], [None, -1.0], 0.1
            ),
            "diverted": biased_choice([0], [1, 2], 0.1),
            "cancelled": biased_choice([0, 0, 0, 0, 1], [2, -1]),
            "cancellation_reason": rng.choice([None, "A", "a", "😀"]),
        }

    def generate_dirty_flight() -> dict:
        values = generate_flight()
        for field in rng.sample(FLIGHT_RECORD.fields, 2):
            values[field.name] = rng.choice(
                [None, {"double": float("nan"), "string": "x" * 11}.get(field.type)]
            )
        return values

    def corrupt_line(line: str) -> str:
        fields = line.split(",")
        edge_values = [
            "NA",
            '"None"',
            "",
            "abc",
            " 7 ",
            "+1e1",
            "4.0",
            "4.5",
            ".5",
            "7.",
            "1e999",
            "Infinity",
            "1d",
            "٣",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(
            [*edge_values, "99999999999", 'a"b', '"a""b"', '"1,2"', "1,2"]
        )
        return ",".join(fields[: biased_choice([len(fields)], [3, 26], 0.1)])

    def generate_flight_csv(
        columns: list[str], quote: str = "", suffix: str = ""
    ) -> list[str]:
        header = (
            ",".join(field.csv_header for field in FLIGHT_RECORD.pick(*columns))
            + suffix
        )
        lines = [
            header,
            *(
                csv_line(generate_flight(), columns) + suffix
                for _ in range(num_flights // 15)
            ),
        ]
        lines = [
            quote + line.replace(",", f"{quote},{quote}") + quote for line in lines
        ]
        return [
            "",
            lines[0],
            *(
                biased_choice([line], [corrupt_line(line)] * 8 + ["", " ", header], 0.5)
                for line in lines[1:]
            ),
        ]

    def build_line_table(files: dict[str, list[str]]) -> list[tuple]:
        ids = iter(rng.sample(range(-(10**6), 10**6), sum(map(len, files.values()))))
        return [
            (line_id, name, line)
            for name, lines in files.items()
            for line_id, line in zip(sorted(next(ids) for _ in lines), lines)
        ]

    columns = FLIGHT_RECORD.columns
    flight_files = {
        "b.csv": generate_flight_csv(columns),
        "a.csv": generate_flight_csv(
            rng.sample(columns, len(columns)), suffix=",YEAR,NOTE"
        ),
        "Z.csv": generate_flight_csv(columns, quote='"'),
        "short.csv": generate_flight_csv(columns[1:]),
        "broken.csv": [f'"{FLIGHT_HEADER}', csv_line(record())],
        "bare.csv": [FLIGHT_HEADER],
    }
    airline_files = {
        "2.csv": [
            "IATA_CODE,AIRLINE",
            "Q1,Later",
            'X2,"A, ""B"" \\"',
            "Z6, spaced ",
            "NA,Gone",
            "TOOLONG,X",
        ],
        "1.csv": [
            "AIRLINE,IATA_CODE",
            ",Q1",
            "First,Q1",
            "Other,q1",
            "Too,many,fields",
            "Padded,Q1 ",
        ],
    }
    airport_header = ",".join(field.csv_header for field in AIRPORTS.fields)
    airport_lines = [
        "QHB,Hub,,,,1e1, -2.5",
        "AAA,A,,,,north,1",
        "AAA,Second",
        "BBB,B,N/A,,,,3",
        "aaa,a",
        "BBB,Again",
    ]

    feed = [
        generate_dirty_flight()
        | {
            "report_id": report_id,
            "reported_at": make_timestamp(rng.choice([0, 13, 23, 24, -400_000])),
        }
        for report_id in rng.sample(range(-(10**5), 10**5), num_flights // 3)
    ]
    airport_versions = [
        airports[0],
        ("NEW", "New", None, None, None, 1.0, 2.0),
        ("NEW", "Newer", "x" * 100, None, None, None, None),
        ("10001", "Too long", None, "x" * 51, None, None, None),
        ("AAA", "Renamed", None, None, None, None, None),
        ("0AA", "Sorts first", None, None, None, None, None),
        ("BBB", None, None, None, None, None, None),
        (None, "No code", None, None, None, None, None),
        airports[3],
    ]
    updates = [
        (change_id, make_timestamp(rng.randrange(2)), *rng.choice(airport_versions))
        for change_id in range(30)
    ]
    src_seqs = [-(2**62), 2**62, *rng.sample(range(-(10**5), 10**5), num_flights - 2)]
    return {
        "flights": [generate_flight() | {"src_seq": src_seq} for src_seq in src_seqs],
        "airlines": airlines,
        "airports": airports,
        "flight_feed": feed + rng.choices(feed, k=num_flights // 15),
        "airport_updates": updates + updates[:5],
        "flight_lines": build_line_table(flight_files),
        "airline_lines": build_line_table(airline_files),
        "airport_lines": build_line_table(
            {"airports.csv": [airport_header, *airport_lines]}
        ),
    }


def _arrow_table(schema: str | Table, rows: list) -> pa.Table:
    ddl = (schema if isinstance(schema, str) else schema.schema).replace("`", "")
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, ddl.split(","))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(types))
