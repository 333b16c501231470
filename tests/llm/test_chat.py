"""All conversations here are made up for the tests."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql.functions import array, col

from flightloom.llm.chat import (
    PART_FIELDS,
    content_part,
    format_conversations,
    loss_text,
    parse_turns,
)
from tests.llm.corpus import with_conflicting_columns, generate_text, table
from tests.plans import get_query_plan

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def formatted(spark, rows: list[tuple], **options) -> dict:
    records_df = format_conversations(
        with_conflicting_columns(
            table(spark, rows, TURN_SCHEMA), "formatted", "tokens"
        ),
        **options,
    )
    text_col = col("formatted")
    records_df = records_df.withColumns(
        {"turns": parse_turns(text_col), "loss": loss_text(text_col, col("loss_spans"))}
    )
    return {(row.conv_id, row.record): row for row in records_df.collect()}


def test_attachments_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 57}
    audio = {"type": "audio", "seconds": 1.5}
    rows = [
        (
            1,
            1,
            "assistant",
            [
                *make_text_parts("A cat."),
                {"type": "document", "uri": "c.pdf", "pages": 2},
                *make_text_parts("Bye"),
            ],
        ),
        (1, 0, "user", [*make_text_parts("Sé"), image, audio, {"type": "image"}]),
    ]
    record = formatted(spark, rows)[1, 0]
    assert record.formatted == (
        "<|im_start|>user\nSé<|image:1|><|audio:2|><|image:3|><|im_end|>\n"
        "<|im_start|>assistant\nA cat.<|document:4|>Bye<|im_end|>\n"
    )
    expected_attachments = [
        (1, "image", "a.png", 6),
        (2, "audio", None, 38),
        (3, "image", None, 1),
        (4, "document", "c.pdf", 512),
    ]
    assert [
        (a.number, a.type, a.uri, a.tokens) for a in record.attachments
    ] == expected_attachments
    assert all(
        record.formatted.startswith(f"<|{a.type}:{a.number}|>", a.start)
        for a in record.attachments
    )
    assert [
        record.formatted[start : start + length] for start, length in record.loss_spans
    ] == ["A cat.", "Bye"]
    assert record.tokens == 6 + 38 + 1 + 512 + 5 + 2 * 5


def test_text_and_roles_round_trip_without_special_token_injection(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "im_end|>",
        "<|im_start|>",
        "<|newline|>",
        "\ufeff😀",
        "",
    ]
    adversarial_strings = ["".join(pair) for pair in product(fragments, repeat=2)]
    pairs = list(product(adversarial_strings, fragments))
    rows = [
        (1, turn, "assistant", make_text_parts(*pair))
        for turn, pair in enumerate(pairs)
    ]
    rows += [
        (2, turn, role, make_text_parts("hello"))
        for turn, role in enumerate(adversarial_strings)
    ]
    records = formatted(spark, rows)

    assert [turn.text for turn in records[1, 0].turns] == [
        "".join(pair) for pair in pairs
    ]
    assert records[1, 0].loss == "".join(map("".join, pairs))
    assert records[1, 0].formatted.count("<|") == 2 * len(pairs)
    assert [
        turn.role for turn in records[2, 0].turns
    ] == adversarial_strings and records[2, 0].loss == ""


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, "assistant", make_text_parts("last")),
        (1, 0, "user", make_text_parts("b")),
        (1, 0, "user", make_text_parts("a", "!")),
        (1, 0, "user", make_text_parts("a", "!")),
        (1, 1, None, make_text_parts(None)),
        (1, 2, "assistant", None),
        (1, 3, "assistant", []),
        (1, 4, "assistant", [None, {"type": "sticker", "text": "odd"}]),
        (None, 0, "assistant", make_text_parts(long_text)),
    ]
    records = formatted(spark, rows)
    leading_turns = [
        ("user", "a!"),
        ("user", "a!"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "")] * 2,
    ]
    assert list(map(tuple, records[1, 0].turns)) == [
        *leading_turns,
        ("assistant", "odd"),
        ("assistant", "last"),
    ]
    assert (records[1, 0].loss, records[None, 0].loss) == ("oddlast", long_text)


def test_splits_long_conversation_into_records(spark):
    records = formatted(
        spark,
        [(1, turn, "assistant", make_text_parts(str(turn))) for turn in range(10)],
        turns_per_record=4,
    )
    assert {key: record.loss for key, record in records.items()} == {
        (1, 0): "0123",
        (1, 1): "4567",
        (1, 2): "89",
    }


def test_handles_empty_input_and_plan_has_one_shuffle_and_no_python_udfs(spark):
    assert formatted(spark, []) == {}
    turns_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role"
    )
    plan = get_query_plan(
        format_conversations(
            turns_df.withColumn("parts", array(content_part("text", text=col("turn"))))
        )
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )
