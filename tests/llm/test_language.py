from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from flightloom.llm.language import (
    FusionConfig,
    declared_language,
    fit_language_model,
    identify_languages,
    visible_text,
)
from tests.llm.corpus import (
    SYLLABLES,
    with_conflicting_columns,
    edge_case_documents,
    generate_text,
    table,
)

# This word is equally frequent in every language's training data, so it carries almost no signal on its own.
AMBIGUOUS_TEXT = "taxi"

CASES = {
    "declared": (AMBIGUOUS_TEXT, "https://new.example.org/", " FR-ca"),
    "suffix": (AMBIGUOUS_TEXT, "https://neu.example.de/", None),
    "host": (AMBIGUOUS_TEXT, "https://fr.example.com/a", None),
    "other host": (AMBIGUOUS_TEXT, "HTTP://user@DE.example.com:8080/b", None),
    "domain": (AMBIGUOUS_TEXT, "https://new.example.co.uk/", None),
    "long text": (generate_text(1, 200, "en"), "https://fr.example.com/c", "de"),
    "unknown script": ("это совсем другой язык " * 9, "https://fr.example.com/d", "fr"),
    "no letters": ("12 + 34", "https://fr.example.com/e", "fr"),
    "null": (None, None, None),
    "very long": (generate_text(2, 150_000, "de"), "::not an address", ""),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    training_rows = [
        (i, f"{generate_text(i, 300, lang)} {AMBIGUOUS_TEXT}", lang, "web")
        for lang in SYLLABLES
        for i in range(10)
    ]
    model = fit_language_model(
        with_conflicting_columns(
            table(spark, training_rows + edge_case_documents()[2:5])
        )
    )
    host_languages = {
        "fr.example.com": "fr",
        "de.example.com": "de",
        "old.example.co.uk": "de",
        "other.co.uk": "en",
    }
    rows = [
        (None, generate_text(i, 40, lang), f"https://{host}/{i}", None)
        for host, lang in host_languages.items()
        for i in range(40)
    ]
    rows += [(name, *case) for name, case in CASES.items()] * 2
    pages_df = with_conflicting_columns(
        table(spark, rows, "name string, text string, url string, tag string"),
        "language",
    )
    signal_columns = {
        "text": col("text"),
        "address": col("url"),
        "declared": col("tag"),
    }
    fusion = FusionConfig(wanted=["de", "fr"])
    predictions = identify_languages(
        pages_df, model, ["name", "language", "a.b"], fusion=fusion, **signal_columns
    )
    assert predictions.columns == [
        "name",
        "a.b",
        "language",
        "confidence",
        "text_language",
        "accepted",
    ]
    predictions = predictions.collect()
    assert len(predictions) == len(rows) and len(
        {row for row in predictions if row.name}
    ) == len(CASES)
    return {row.name: row for row in predictions}


def test_markup_suffix_host_and_domain_each_resolve_ambiguous_text(verdicts):
    expected = {
        "declared": "fr",
        "suffix": "de",
        "host": "fr",
        "other host": "de",
        "domain": "de",
    }
    assert {name: verdicts[name].language for name in expected} == expected


def test_long_text_overrides_metadata_signals(verdicts):
    assert (verdicts["long text"].language, verdicts["long text"].confidence) == (
        "en",
        1.0,
    )
    assert verdicts["unknown script"].language == "und"


def test_accepts_only_texts_with_letters_in_target_languages(verdicts):
    assert (verdicts["no letters"].language, verdicts["no letters"].text_language) == (
        "fr",
        "und",
    )
    assert not any(
        verdicts[name].accepted
        for name in ("long text", "unknown script", "no letters", "null")
    )
    assert verdicts["very long"].accepted and verdicts["host"].accepted


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        (
            '<HTML class="x" xml:lang=\'de-AT\'><script>a="</p>"</script><!-- <b> -->eins&nbsp;<b>zwei</b>',
        ),
        ('<html><p lang="fr">1 < 2</p><style>never closed',),
        (None,),
    ]
    html = col("html")
    extracted = (
        table(spark, pages, "html string")
        .select(visible_text(html), declared_language(html))
        .collect()
    )
    assert [(text and text.split(), tag) for text, tag in extracted] == [
        (["eins", "zwei"], "de"),
        (["1", "<", "2"], ""),
        (None, None),
    ]
