from __future__ import annotations

import re

from pyspark.sql.functions import col

from flightloom.operators.profiling import dependency_profile
from flightloom.session import materialize
from tests.builders import make_df, collect_sorted_tuples
from tests.plans import get_query_plan


def test_dependency_profile_reads_one_column_pair_per_scan(spark):
    rows = [
        ("1", "x", None),
        ("1", "x", None),
        ("1", "y", None),
        ("2", "z", None),
        (None, "z", "q"),
    ]
    df = materialize(make_df(spark, "a string, b string, c string", rows))
    profile_df = dependency_profile(df, {name: col(name) for name in df.columns})
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(profile_df).replace(":string", "")
    ) == ["a,b", "a,c", "b,c"]
    assert collect_sorted_tuples(profile_df) == [
        ("a", "b", 4, 2, 1, 1),
        ("a", "c", 0, 0, 0, 0),
        ("b", "a", 4, 3, 0, 0),
        ("b", "c", 1, 1, 0, 0),
        ("c", "a", 0, 0, 0, 0),
        ("c", "b", 1, 1, 0, 0),
    ]
