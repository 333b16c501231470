from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from flightloom.llm.additive_model import AdditiveModel, BoostingConfig
from flightloom.llm.quality import (
    FEATURES,
    explain_score,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    edge_case_documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def held_out_accuracy(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> tuple[float, AdditiveModel]:
    model = AdditiveModel.fit(features[:3000], labels[:3000].astype(float), config)
    return ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean(), model


def test_main_effects_learn_non_monotonic_function():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    assert (
        held_out_accuracy(
            features, np.abs(features[:, 1]) < 0.7, BoostingConfig(pairs=0)
        )[0]
        > 0.97
    )


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    accuracy, model = held_out_accuracy(features, labels, BoostingConfig(pairs=1))
    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert held_out_accuracy(features, labels, BoostingConfig(pairs=0))[0] < 0.6


def test_text_features_for_short_null_and_empty_text():
    features, null_features, empty_features = text_features(
        pa.array(["Go go go.\n| 42\n| 42", None, ""])
    )
    expected = {
        "bytes": 19,
        "words": 7,
        "wordless_share": 4 / 7,
        "top_word_share": 2 / 7,
        "distinct_line_share": 2 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not null_features.any() and not empty_features.any()


def test_scores_depend_only_on_full_text(spark):
    # Simulate low-quality documents: odd IDs start as prose and end with one word repeated many times.
    rows = [
        (i, generate_text(i, 200) + " again" * 300 * (i % 2), "en", "web")
        for i in range(120)
    ] + edge_case_documents()
    labels = [(i, 1 - i % 2) for i in range(100)] + [
        (0, 1),
        (None, 1),
        (101, None),
        (7777, 0),
        (900, 1),
        (901, 0),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "quality")
    model = fit_quality_model(
        docs_df,
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text"),
        max_examples=80,
    )
    scored_rows = score_quality(docs_df, model).collect()

    assert len(scored_rows) == len(rows)
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scored_rows
        if row.doc_id in range(100, 120)
    )
    expected = [
        model.predict(text_features(pa.array([row.text], pa.string())))[0]
        for row in scored_rows
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected) and 0 <= min(
        expected
    ) <= max(expected) <= 1
    assert next(iter(explain_score(model, rows[1][1]).values())) < 0


def test_empty_training_set_predicts_one_half(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_quality(table(spark, []), model).collect() == []
    assert model.predict(text_features(pa.array(["any text", None]))).tolist() == [
        0.5,
        0.5,
    ]
