"""Small test corpora. All text is synthetic, generated from random syllables to resemble prose."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er ing on wh ly ea nd the of".split(),
    "de": "sch ung keit ver ü ß ein ach zu ge".split(),
    "fr": "eau é ment que oi ç ier aux le è".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key id row data group bucket cell before amount fraction digest node first last start count offset "
    "window host label content record index total bounds a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty to very long text, duplicate rows and IDs, and special characters."""
    duplicate_row = (900, generate_text(900, 120), "en", "web")
    return [
        duplicate_row,
        duplicate_row,
        (901, None, "en", "web"),
        (902, "", None, "books"),
        (903, " \t\n ", "en", None),
        (904, "One", "en", "web"),
        (905, "ONE", "en", "web"),
        (906, generate_text(906, 90), None, None),
        (906, generate_text(907, 90, "de"), "de", "books"),
        (None, generate_text(908, 100, "fr"), "fr", "web"),
        (None, None, None, None),
        (-(2**63), "nul\x00 😀 É İ 漢字 \ufeff\xa0 " * 3, "en", ""),
        (2**63 - 1, generate_text(909, 150_000), "en", "books"),
        (910, "z" * 70_000, "en", "web"),
    ]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus a map column, which Spark cannot compare."""
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_names)
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
