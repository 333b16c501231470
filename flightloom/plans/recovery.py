"""Recovery of flights that were excluded because the source used numeric airport codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.operators.dedupe import dedupe_keep_first
from flightloom.plans.incremental import reprocess_excluded_rows
from flightloom.quality.codes import find_majority_matches, replace_numeric_codes
from flightloom.schema import Field, Table
from flightloom.sources.store import TableStore, Version
from flightloom.tables import DIM_AIRPORTS, EXCLUDED_FLIGHTS, NATURAL_KEY

RECOVERED_CODES = Table(
    "recovered_codes",
    (
        Field("numeric_code", "string"),
        Field("iata_code", "string"),
        Field("votes", "bigint"),
        Field("slots", "bigint"),
    ),
    primary_key=("numeric_code",),
)


def recover_numeric_codes(staged_flights: DataFrame, warehouse: TableStore) -> Version:
    """Infer IATA codes for numeric codes from the staged flights, and load the excluded flights that become valid.

    The code mapping is stored in `recovered_codes`. Staging and existing facts are unchanged.
    """
    draft = warehouse.draft()
    draft.replace_table(
        RECOVERED_CODES,
        find_majority_matches(staged_flights, draft.scan_table(DIM_AIRPORTS)),
    )
    excluded = draft.scan_table(EXCLUDED_FLIGHTS, with_file=True)
    recoded = replace_numeric_codes(excluded, draft.scan_table(RECOVERED_CODES))
    # Recoding can create duplicate natural keys. Keep the earliest record in source order, as other loads do.
    reprocess_excluded_rows(draft, dedupe_keep_first(recoded, NATURAL_KEY, ["src_seq"]))
    return draft.publish()
