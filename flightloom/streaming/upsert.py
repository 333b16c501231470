"""Upsert out-of-order flight records into a stored table, keeping one row per flight."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flightloom.operators.dedupe import null_safe_join
from flightloom.schema import Table
from flightloom.session import temporary_table
from flightloom.sources.store import Draft, collect_flight_dates, collect_partitions
from flightloom.tables import MONTH, NATURAL_KEY


class Upsert(NamedTuple):
    """The result of an upsert: the incoming rows, their dates, the rows added and the existing rows replaced."""

    arrived: DataFrame
    dates: list[datetime.date]
    added: DataFrame
    displaced: DataFrame


@contextmanager
def upserted(
    draft: Draft, table: Table, flights: DataFrame, precedence: Column
) -> Iterator[Upsert]:
    """Upsert `flights` (one row per flight), keeping existing rows with equal or higher `precedence`.

    Only the batch's dates or months are scanned, and only files containing replaced rows are rewritten.
    The yielded DataFrames are valid until the block exits.
    """
    draft.ensure_table(table)
    with temporary_table(flights) as incoming_df:
        dates = collect_flight_dates(incoming_df)
        if table.partition_by == MONTH:
            existing_df = draft.scan_dates(table, dates, with_file=True)
        else:
            existing_df = draft.scan_table(
                table, collect_partitions(incoming_df, table), with_file=True
            )
        incoming_keys_df = incoming_df.select(
            *NATURAL_KEY, precedence.alias("_challenge")
        )
        with temporary_table(
            null_safe_join(existing_df, incoming_keys_df, NATURAL_KEY, "inner")
        ) as matched_df:
            replaced_df = matched_df.where(precedence < col("_challenge"))
            retained_keys_df = matched_df.where(precedence >= col("_challenge")).select(
                *NATURAL_KEY
            )
            added_df = null_safe_join(
                incoming_df, retained_keys_df, NATURAL_KEY, "left_anti"
            )
            draft.replace_rows(table, outgoing=replaced_df, incoming=added_df)
            yield Upsert(incoming_df, dates, added_df, replaced_df)
