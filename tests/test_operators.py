from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif, when, xxhash64

from flightloom.operators import cleaning, constraints, dedupe, keys, lookups, profiling
from flightloom.operators.sampling import stratified_sample
from flightloom.schema import Field, Table
from tests.builders import make_df, collect_sorted_tuples

PARENT = Table("parent", (Field("id", "int", required=True),), primary_key=("id",))
CHILD = Table(
    "child",
    (
        Field("number", "bigint", required=True),
        Field("code", "string", max_length=2),
        Field("month", "int", bounds=(1, 12)),
        Field("flag", "int", default=0, domain=(0, 1)),
        Field("parent_id", "int", references=PARENT),
    ),
    primary_key=("number",),
)


def test_conform_types_matches_by_name_and_applies_defaults(spark):
    df = make_df(
        spark,
        "extra int, parent_id int, month string, code string, number int",
        [(9, 1, "3", "x", 7)],
    )
    conformed_df = cleaning.conform_types(df, CHILD)
    assert conformed_df.dtypes == [(field.name, field.type) for field in CHILD.fields]
    assert collect_sorted_tuples(conformed_df) == [(7, "x", 3, 0, 1)]
    with pytest.raises(ValueError, match="month"):
        cleaning.conform_types(df.drop("month"), CHILD)


def test_null_flags_are_filled_only_by_normalize_flags(spark):
    df = make_df(spark, "flag int", [(None,), (2,)])
    assert collect_sorted_tuples(cleaning.apply_defaults(df, CHILD)) == [(None,), (2,)]
    assert collect_sorted_tuples(cleaning.normalize_flags(df, CHILD)) == [(0,), (2,)]


def test_fill_nulls_where_preserves_other_rows_and_columns(spark):
    df = make_df(
        spark,
        "id int, a double, b double",
        [(1, None, None), (2, None, None), (None, None, 1), (1, -3, 1)],
    )
    filled_df = cleaning.fill_nulls_where(df, col("id") == 1, ["a"], 0.0)
    assert collect_sorted_tuples(filled_df) == [
        (None, None, 1),
        (1, -3, 1),
        (1, 0, None),
        (2, None, None),
    ]


def test_role_playing_lookups_match_join_keys_exactly(spark):
    places_df = make_df(spark, "code string, id int", [("A", 1), ("B", 2)])
    trips_df = make_df(
        spark,
        "trip int, start string, end string",
        [(1, "A", "B"), (2, "a", "B "), (3, "B", None)],
    )
    role_lookups = [
        lookups.Lookup(f"{role}_id", places_df, {role: "code"}, "id")
        for role in ("start", "end")
    ]
    assert collect_sorted_tuples(
        lookups.lookup_keys(trips_df, role_lookups), "trip", "start_id", "end_id"
    ) == [
        (1, 1, 2),
        (2, None, None),
        (3, 2, None),
    ]
    assert collect_sorted_tuples(
        lookups.keep_valid_references(trips_df, role_lookups), "trip"
    ) == [(1,)]
    assert collect_sorted_tuples(
        lookups.invalid_references(trips_df, role_lookups), "trip"
    ) == [(2,), (3,)]


def test_dedupe_keeps_first_row_across_partitions_and_preserves_nulls(spark):
    records = [
        (None, 5, None),
        (None, 9, 1.0),
        (None, 7, 1.0),
        ("k", 3, 2.0),
        ("K", 4, 3.0),
    ]
    df = make_df(
        spark, "key string, position bigint, value double", records
    ).repartition(5)
    expected = [(None, 5, None), ("K", 4, 3.0), ("k", 3, 2.0)]
    assert (
        collect_sorted_tuples(dedupe.dedupe_keep_first(df, ["key"], ["position"]))
        == expected
    )
    assert collect_sorted_tuples(
        dedupe.dedupe_with_counts(df, ["key"], "position")
    ) == [(*row, count) for row, count in zip(expected, (3, 1, 1))]
    assert collect_sorted_tuples(dedupe.duplicate_count(df, ["key"])) == [(1, 2)]
    assert collect_sorted_tuples(dedupe.duplicate_groups(df, ["key"], "position")) == [
        (None, 5, 9, 2, 2)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_fact_keys_are_dense_and_ordered_for_any_positions(spark, partitions):
    rng = random.Random(1)
    random_positions = (rng.randrange(-(2**63), 2**63) for _ in range(200))
    positions = sorted(
        {-(2**63), 2**63 - 1, *random_positions, *range(-40_000, 40_000, 37)}
    )
    df = make_df(
        spark, "position bigint", [(p,) for p in rng.sample(positions, len(positions))]
    )
    keyed_df = keys.assign_fact_keys(
        df.repartition(partitions), "position", "id", after=2**40
    )
    assert collect_sorted_tuples(keyed_df, "id", "position") == list(
        enumerate(positions, 2**40 + 1)
    )


def test_extend_dimension_preserves_existing_surrogate_keys(spark):
    dimension_df = make_df(spark, "id int, code string", [(1, "M"), (5, "Z")])
    members_df = make_df(spark, "code string", [("Z",), ("B",), ("A",)])
    assert collect_sorted_tuples(
        keys.extend_dimension(dimension_df, members_df, ["code"], "id")
    ) == [(1, "M"), (5, "Z"), (6, "A"), (7, "B")]


def test_null_profile_counts_nan_but_not_empty_strings(spark):
    df = make_df(
        spark,
        "text string, number double",
        [("", float("nan")), (None, None), (" ", 0), ("x", -1)],
    )
    assert collect_sorted_tuples(profiling.null_profile(df, df.columns)) == [
        ("number", 4, 2, 0.5),
        ("text", 4, 1, 0.25),
    ]


def test_column_is_reported_when_null_percentage_rounds_to_zero(spark):
    df = spark.range(100_000).select("id", nullif("id", lit(5)).alias("holed"))
    assert collect_sorted_tuples(profiling.missing_columns_report(df, df.columns)) == [
        ("holed", 1, 0.0, 100_000)
    ]


def test_cardinality_profile_compares_numbers_by_value_and_strings_exactly(spark):
    df = make_df(
        spark,
        "zero double, text string, void int",
        [(0.0, "", None), (-0.0, "a", None), (0.0, "A", None)],
    )
    assert collect_sorted_tuples(profiling.cardinality_profile(df, df.columns)) == [
        ("text", 3, 3),
        ("void", 0, 0),
        ("zero", 3, 1),
    ]


def test_counts_violations_for_every_constraint_type(spark):
    child_rows = [
        (1, "😀😀", 12, 1, 1),
        (1, "abc", 13, 2, 2),
        (None, None, None, None, None),
        *((number, "", 1, 0, 1) for number in (0, -1, -1, -1, 32768, -32768, 2**62)),
    ]
    parent_dfs = {"parent": make_df(spark, PARENT, [(1,)])}
    violation_counts = constraints.count_violations(
        CHILD, make_df(spark, CHILD, child_rows), parent_dfs
    )
    assert collect_sorted_tuples(
        violation_counts, "rule", "column_name", "violations"
    ) == [
        ("domain", "flag", 1),
        ("foreign_key", "parent_id", 1),
        ("max_length", "code", 1),
        ("not_null", "number", 1),
        ("range", "month", 1),
        ("unique", "number", 3),
    ]
    with pytest.raises(
        constraints.ConstraintError, match=r"child\(number\) breaks unique 3 times"
    ):
        constraints.require_no_violations(violation_counts)


def test_valid_table_passes_validation_and_returns_row_count(spark):
    violation_counts = constraints.count_violations(
        PARENT, make_df(spark, PARENT, [(1,), (2,)]), {}
    )
    assert constraints.require_no_violations(violation_counts) == {"parent": 2}


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    stratum = (
        when(col("id") < 1, "one")
        .when(col("id") < 51, "fifty")
        .when(col("id") < 102, "more")
    )
    df = spark.range(30_000).withColumn("stratum", stratum)
    sample = collect_sorted_tuples(
        stratified_sample(df, ["stratum"], "id", one_in=50, seed=3)
    )

    stratum_sizes = {"one": 1, "fifty": 50, "more": 51, None: 30_000 - 102}
    assert Counter(name for _, name, _ in sample) == {
        name: math.ceil(size / 50) for name, size in stratum_sizes.items()
    }
    assert sum(weight for *_, weight in sample) == pytest.approx(30_000)
    hashed_rows = (
        df.where("stratum IS NULL").select("id", xxhash64(lit(3), "id")).collect()
    )
    lowest_hash_rows = sorted(hashed_rows, key=lambda row: row[1] % 2**64)[
        : math.ceil(stratum_sizes[None] / 50)
    ]
    assert {row_id for row_id, name, _ in sample if name is None} == {
        row.id for row in lowest_hash_rows
    }

    assert (
        collect_sorted_tuples(
            stratified_sample(df.repartition(3), ["stratum"], "id", one_in=50, seed=3)
        )
        == sample
    )
    assert (
        collect_sorted_tuples(
            stratified_sample(df, ["stratum"], "id", one_in=50, seed=4)
        )
        != sample
    )


def test_wide_rows_are_deduplicated_by_key_despite_hash_collisions(spark):
    # Spark's hash functions skip nulls, so the first two keys collide.
    records = [
        ("k", None, 1, "a"),
        (None, "k", 2, "b"),
        ("k", "k", 9, "c"),
        ("k", "k", 3, None),
        ("K", "k", 4, "d"),
    ]
    df = make_df(
        spark, "one string, other string, position bigint, value string", records
    ).repartition(3)
    assert collect_sorted_tuples(
        dedupe.dedupe_with_counts(df, ["one", "other"], "position", wide=True)
    ) == [
        (None, "k", 2, "b", 1),
        ("K", "k", 4, "d", 1),
        ("k", None, 1, "a", 1),
        ("k", "k", 3, None, 2),
    ]
