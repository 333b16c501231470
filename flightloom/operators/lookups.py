"""Dimension lookups for large tables. Join keys must match exactly, and null keys never match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Lookup:
    """A dimension key lookup. A role-playing dimension has one lookup per role.

    `on` maps input columns to a unique key of `dimension`. The matching member's `key` column is added
    to the input as `name`.
    """

    name: str
    dimension: DataFrame
    on: Mapping[str, str]
    key: str

    def members(self) -> DataFrame:
        """Select the dimension's join keys, aliased to the input column names, and `key` as `name`."""
        join_keys = [
            col(dimension_col).alias(input_col)
            for input_col, dimension_col in self.on.items()
        ]
        return self.dimension.select(*join_keys, col(self.key).alias(self.name))


def lookup_keys(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Add one key column per lookup, null where the dimension has no match."""
    for lookup in lookups:
        df = df.join(lookup.members(), list(lookup.on), "left")
    return df


def any_unresolved(lookups: Sequence[Lookup]) -> Column:
    """Return a condition that is true if any lookup has no match. Apply it after `lookup_keys`."""
    return reduce(or_, (col(lookup.name).isNull() for lookup in lookups))


def keep_valid_references(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Keep the rows that have a match in every dimension."""
    for lookup in lookups:
        df = df.join(lookup.members(), list(lookup.on), "left_semi")
    return df


def invalid_references(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Return rows with at least one unmatched lookup, once each. Null key columns identify the failed lookups."""
    return lookup_keys(df, lookups).where(any_unresolved(lookups))
