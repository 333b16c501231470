"""Formatting conversations of typed content parts for training, in built-in expressions only.

A turn becomes `<|im_start|>role`, a line break, its parts in order, `<|im_end|>` and a line break. Text parts
are escaped so that they can't hold a control string, and other parts become placeholders such as `<|image:2|>`.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    expr,
    floor,
    format_string,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from flightloom.llm.frames import let, named, text_of

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ATTACHMENT_TYPES = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_LINE_BREAK_IN_ROLE = "<|newline|>"


class PartVisitor(ABC):
    """Builds one expression over content parts from one method per type of part."""

    def visit(self, part: Column) -> Column:
        """A part of no known type is visited as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(coalesce(part["text"], lit(""))))
        )

    @abstractmethod
    def text(self, text: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFormatter(PartVisitor):
    """What stands for a part in the formatted text, given its `number` among the attachments."""

    number: Column

    def text(self, text: Column) -> Column:
        return escape(text)

    def image(self, part: Column) -> Column:
        return format_string("<|image:%d|>", self.number)

    def audio(self, part: Column) -> Column:
        return format_string("<|audio:%d|>", self.number)

    def document(self, part: Column) -> Column:
        return format_string("<|document:%d|>", self.number)


@dataclass(frozen=True)
class TokenCounter(PartVisitor):
    """The tokens that a part takes once a model has expanded it. An attachment without measures takes one.

    Text is estimated as its words and punctuation marks; override `text` for another rule.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    tokens_per_turn: int = 5

    def text(self, text: Column) -> Column:
        return regexp_count(text, lit(r"[\p{L}\p{M}\p{N}]+|\S")).cast("bigint")

    def image(self, part: Column) -> Column:
        return _to_token_count(part["width"] / self.patch_pixels) * _to_token_count(
            part["height"] / self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        return _to_token_count(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _to_token_count(part["pages"].cast("double") * self.tokens_per_page)


def content_part(part_type: str, **fields: Column) -> Column:
    """A part with some of the `PART_FIELDS`, such as `content_part("text", text=F.col("message"))`."""
    given = {"type": lit(part_type), **fields}
    return struct(
        *(
            given.get(name, lit(None)).cast(kind).alias(name)
            for name, kind in PART_FIELDS.items()
        )
    )


def format_conversations(
    turns: DataFrame,
    *,
    counter: TokenCounter = TokenCounter(),
    trained_role: str = "assistant",
    turns_per_record: int | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    parts_column: str = "parts",
) -> DataFrame:
    """Format rows that each hold one turn's array of `content_part`s, with a single shuffle.

    The result has the id, `record`, the `formatted` text, `loss_spans` (`start` and `length` in code points of
    each text part of `trained_role`), `attachments` (`number`, `type`, `uri`, `start`, `tokens`) and the
    expanded `tokens`. A conversation is one record, which must fit in a row. With `turns_per_record`, each range
    of so many turn numbers is a record of its own, and a conversation of any length spreads over many tasks.

    Turns are ordered by number with null last, then by role and content; repeated rows are repeated turns. A
    null role, text or array of parts is empty, and null is an id like any other. An empty table stays empty.
    """
    turn = named(turn_column).cast("bigint")
    record = (
        floor(turn / turns_per_record) if turns_per_record else lit(0).cast("bigint")
    )
    turns = turns.select(
        named(id_column).alias("id"),
        record.alias("record"),
        turn.alias("turn"),
        text_of(role_column).alias("role"),
        named(parts_column).alias("parts"),
    )
    in_record = Window.partitionBy("id", "record")
    order = row_number().over(
        in_record.orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    parts = turns.withColumns({"turn": order, "last": size("parts") - 1})
    parts = parts.select("*", posexplode_outer("parts").alias("index", "part")).drop(
        "parts"
    )

    part = col("part")
    so_far = in_record.orderBy("turn", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    attached = coalesce(part["type"].isin(*ATTACHMENT_TYPES), lit(False))
    opens = expr("coalesce(index, 0) = 0")
    closes = expr("index IS NULL OR index = last")
    role = replace(escape(col("role")), lit("\n"), lit(_LINE_BREAK_IN_ROLE))
    parts = parts.withColumn("number", count_if(attached).over(so_far)).withColumns(
        {
            "head": when(opens, concat(lit(TURN_START), role, lit("\n"))).otherwise(""),
            "body": PartFormatter(col("number")).visit(part),
            "tail": when(closes, TURN_END).otherwise(""),
            "tokens": counter.visit(part),
        }
    )
    from_body = length("body") + length("tail")
    parts = parts.withColumn(
        "start", F.sum(length("head") + from_body).over(so_far) - from_body
    )

    def in_order(wanted: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(wanted, struct(*fields))))

    pieces = in_order(
        lit(True), "turn", "index", concat("head", "body", "tail").alias("text")
    )
    trained = (col("role") == trained_role) & ~attached & (col("body") != "")
    records = parts.groupBy("id", "record").agg(
        concat_ws("", pieces["text"]).alias("formatted"),
        in_order(trained, "start", length("body").alias("length")).alias("loss_spans"),
        in_order(attached, "number", "part.type", "part.uri", "start", "tokens").alias(
            "attachments"
        ),
        (F.sum("tokens") + count_if(opens) * counter.tokens_per_turn).alias("tokens"),
    )
    return records.withColumnRenamed("id", id_column)


def escape(text: Column) -> Column:
    r"""Put `\` after each `<` that is followed by `|`, by `\` or by the end, where the next part could add a `|`."""
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(formatted: Column) -> Column:
    """The turns (`role`, `text`) of a formatted record, with placeholders where it has attachments."""

    def parse(turn: Column) -> Column:
        halves = split(substring(turn, 1, length(turn) - len(TURN_END)), "\n", 2)
        role = unescape(replace(halves[0], lit(_LINE_BREAK_IN_ROLE), lit("\n")))
        return struct(role.alias("role"), unescape(halves[1]).alias("text"))

    return transform(
        F.filter(split(formatted, re.escape(TURN_START)), lambda _, i: i > 0), parse
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All the text under the loss mask, unescaped and joined."""

    def masked(code_points: Column) -> Column:
        # Fixed-width characters spare a walk to each span. One more is read, as a leading U+FEFF would be dropped.
        def read(span: Column) -> Column:
            text = decode(
                substring(code_points, 4 * span["start"] - 3, 4 * span["length"] + 4),
                "UTF-32",
            )
            return unescape(substring(text, 2, span["length"]))

        return concat_ws("", transform(loss_spans, read))

    return let(encode(formatted, "UTF-32"), masked)


def _to_token_count(amount: Column) -> Column:
    """Rounded up, and 1 if that is missing or not a plausible count."""
    return when(amount.between(1, 2**31), ceil(amount)).otherwise(1)
