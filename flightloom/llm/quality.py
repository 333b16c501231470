"""Text quality scoring with an additive model over interpretable features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, broadcast, col, expr

from flightloom.llm import arrays
from flightloom.llm.additive_model import AdditiveModel, BoostingConfig
from flightloom.llm.arrays import (
    PackedTexts,
    PackedWords,
    byte_class,
    reduce_segments,
    run_starts,
)
from flightloom.llm.frames import limit_arrow_batches, named, seeded_fraction, text_of

FEATURES = (
    "bytes",
    "words",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "wordless_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "mean_line_bytes",
    "finished_line_share",
    "distinct_line_share",
)

_UPPER = byte_class(b"AZ")
_DIGIT = byte_class(b"09")
_SENTENCE_END = byte_class(b"..", b"!!", b"??")
_PUNCTUATION = _SENTENCE_END | byte_class(b",-", b":;", b"')", b'""')
_SYMBOL = arrays.NOT_SPACE & ~arrays.LETTER_OR_DIGIT & ~_PUNCTUATION
_NOT_NEWLINE = ~byte_class(b"\n\n")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Fit a quality model on the documents that `labels` marks as 0 (poor) or 1 (good).

    At most `max_examples` documents are sampled by id hash. Executors extract features from the full texts, and
    the texts are never collected. Rows with a null id or label are skipped, multiple labels for one id are
    averaged, and duplicate rows count once. With no training examples, the model scores every text 0.5.
    """
    limit_arrow_batches(docs.sparkSession)
    valid_labels = labels.select(
        named(id_column).alias("id"),
        (named(label_column).cast("double") > 0).alias("good"),
    ).dropna()
    # Downsample to about twice `max_examples` first, so the shuffle size doesn't grow with the table.
    sample_key = seeded_fraction(0, col("id"))
    id_count = valid_labels.select(approx_count_distinct("id")).scalar()
    sampled_labels = (
        valid_labels.where(sample_key * id_count < 2 * max_examples)
        .groupBy("id")
        .agg(expr("avg(double(good)) AS label"))
    )
    sampled_labels = sampled_labels.orderBy(sample_key, "id").limit(max_examples)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(text_features(texts))

    texts = docs.select(
        named(id_column).alias("id"), text_of(text_column).alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "id").select(
        "id", extract_features("text").alias("features"), "label"
    )
    sample = (
        examples.distinct()
        .orderBy(sample_key, "id", "features")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(feature_matrix, sample["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a text is high quality, computed from the full text alone.

    No shuffle is required. Null and empty texts are scored as an all-zero feature vector, identical texts get
    identical scores, and empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_features(texts)))

    return docs.withColumn("score", score(text_of(text_column)))


def explain_score(model: AdditiveModel, text: str) -> dict[str, float]:
    """Return each term's log-odds contribution for one text, most negative first."""
    contributions = model.contributions(text_features(pa.array([text], pa.string())))[
        0
    ].tolist()
    term_names = [
        " & ".join(FEATURES[feature] for feature in term.features)
        for term in model.terms
    ]
    return dict(sorted(zip(term_names, contributions), key=lambda entry: entry[1]))


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    batches = arrays.split_batches([pa.record_batch([texts], ["text"])], "text")
    batch_features = (dict(_compute_features(packed)) for _, packed in batches)
    matrices = [
        np.column_stack([features[name] for name in FEATURES])
        for features in batch_features
    ]
    return np.concatenate([np.zeros((0, len(FEATURES))), *matrices])


def _compute_features(texts: PackedTexts) -> Iterator[tuple[str, np.ndarray]]:
    sizes = np.diff(texts.bounds)
    yield "bytes", sizes
    yield "letter_share", _segment_mean(arrays.LETTER.take(texts.data), texts.bounds)
    yield "upper_case_share", _segment_mean(_UPPER.take(texts.data), texts.bounds)
    yield "digit_share", _segment_mean(_DIGIT.take(texts.data), texts.bounds)
    yield "punctuation_share", _segment_mean(
        _PUNCTUATION.take(texts.data), texts.bounds
    )
    yield "symbol_share", _segment_mean(_SYMBOL.take(texts.data), texts.bounds)

    words = texts.lowered().split(arrays.NOT_SPACE)
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    yield "words", words.counts()
    yield "mean_word_bytes", _segment_mean(lengths, words.bounds)
    yield "longest_word_bytes", reduce_segments(np.maximum, lengths, words.bounds)
    yield "short_word_share", _segment_mean(lengths <= 3, words.bounds)
    yield "wordless_share", _segment_mean(
        ~arrays.LETTER[first_bytes] & ~arrays.LETTER[last_bytes], words.bounds
    )
    yield "sentence_end_share", _segment_mean(_SENTENCE_END[last_bytes], words.bounds)
    hashes = words.hashes()
    yield from zip(
        ("distinct_word_share", "top_word_share"), _diversity_ratios(words, hashes)
    )
    yield from zip(
        ("distinct_trigram_share", "top_trigram_share"),
        _diversity_ratios(words, words.shingles(hashes, 3)[0]),
    )

    lines = texts.split(_NOT_NEWLINE)
    yield "mean_line_bytes", _segment_mean(lines.ends - lines.starts, lines.bounds)
    yield "finished_line_share", _segment_mean(
        _SENTENCE_END[lines.data[lines.ends - 1]], lines.bounds
    )
    yield "distinct_line_share", _diversity_ratios(lines, lines.hashes())[0]


def _segment_mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the mean of each text's values, or 0 if it has none."""
    return reduce_segments(np.add, values, bounds, np.int64) / np.maximum(
        np.diff(bounds), 1
    )


def _diversity_ratios(
    tokens: PackedWords, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-token ratio and the relative frequency of its most common token."""
    sorted_hashes = arrays.sort_segments(hashes, tokens.bounds)
    run_offsets = run_starts(sorted_hashes, tokens.owners())
    bounds = np.searchsorted(run_offsets, tokens.bounds)
    token_counts = np.maximum(tokens.counts(), 1)
    return (
        np.diff(bounds) / token_counts,
        reduce_segments(
            np.maximum, np.diff(run_offsets, append=len(sorted_hashes)), bounds
        )
        / token_counts,
    )
