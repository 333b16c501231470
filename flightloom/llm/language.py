"""Language identification that combines text content with URL and markup metadata.

The posterior probability of a language is proportional to the product of:

- the likelihood of the text's byte trigrams under a naive Bayes model;
- the likelihood of the language declared in the markup;
- a URL-based prior. Each text's language probabilities are soft votes, summed by suffix, domain and host.
  Each level is smoothed towards its parent, so a large host relies on its own votes and a new one on the parent prior.

The text likelihood dominates for long texts, while metadata decides short or ambiguous ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    element_at,
    exists,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from flightloom.llm.arrays import (
    LETTER,
    PackedTexts,
    to_list_array,
    reduce_segments,
    split_batches,
)
from flightloom.llm.frames import (
    Workspace,
    let,
    limit_arrow_batches,
    named,
    temp_column_name,
    row_digest,
    text_of,
    unpack_row,
    exclude_keys,
)
from flightloom.llm.urls import host_of
from flightloom.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs, grouped by the predominant language of their sites.
SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKETS = 1 << 16
# Fraction of any language's text assumed to be names, code and quotations, modelled as uniform over trigrams.
_FOREIGN_SHARE = 0.1
_DOMAIN = r"[^.]*(\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]*)?$"
_MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w{1,32};"
_DECLARED = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and hashed trigram, relative to a uniform background model."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def hypotheses(self) -> list[str]:
        return [UNDETERMINED, *self.languages]

    def evidence(self, texts: PackedTexts) -> np.ndarray:
        """Return each text's log-likelihood ratio for each of the `hypotheses`, all 0 if it has no letters."""
        buckets = _trigrams(texts)
        sums = [
            reduce_segments(np.add, ratios.take(buckets), texts.bounds, np.float64)
            for ratios in self.log_ratios
        ]
        # Each byte appears in three trigrams but should only count once.
        return np.column_stack([np.zeros(len(texts.bounds) - 1), *sums]) / 3


@dataclass(frozen=True)
class FusionConfig:
    """Signal weights and acceptance criteria for language identification.

    `declared_accuracy` is the probability that a declared language is correct. A country-code TLD multiplies the
    odds of its predominant language by `suffix_odds`. `smoothing` is the parent prior's weight in pseudo-counts.
    A text is accepted if it reaches `min_confidence` in a `wanted` language (by default, any the model knows).
    """

    declared_accuracy: float = 0.9
    suffix_odds: float = 20.0
    smoothing: float = 5.0
    min_confidence: float = 0.65
    wanted: Collection[str] | None = None


def fit_language_model(
    docs: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Fit a model from per-language trigram counts over the full texts. Unlabelled rows are skipped.

    Only aggregated counts are collected to the driver: at most 65,536 for each of up to `MAX_LANGUAGES` languages.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.select(
        named(label_column).cast("string").alias("label"),
        text_of(text_column).alias("text"),
    )
    labelled = labelled.where(~col("label").isin("", UNDETERMINED))
    languages = sorted(
        row.label
        for row in labelled.select("label")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} languages")

    language_index = (
        array_position(lit(languages).cast("array<string>"), col("label")) - 1
    )
    cell_counts = labelled.select(language_index.alias("language"), "text").mapInArrow(
        _count_trigrams, "cell long, count long"
    )
    cell_counts = (
        cell_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - _FOREIGN_SHARE) * frequencies * _BUCKETS + _FOREIGN_SHARE)
    return LanguageModel(
        tuple(languages), np.pad(log_ratios, [(0, 0), (0, 1)]).astype(np.float32)
    )


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    keep: Sequence[str],
    *,
    text: Column,
    address: Column | None = None,
    declared: Column | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's `keep` columns plus `language`, `confidence`, `text_language` and `accepted`.

    `address` is a URL or host, and `declared` is a language tag; either may be omitted or null. `text_language`
    is the text-only prediction. Texts are read once and never shuffled, and each row's prior excludes its own vote.

    A text that matches no known language is `UNDETERMINED`. A null or empty text, or one without letters, is
    classified from metadata alone but never accepted. Ties go to the earlier hypothesis, duplicate rows get the same
    prediction, rows without an address are grouped under one host, and empty input produces empty output.
    """
    hypotheses = model.hypotheses
    host = host_of(lit("") if address is None else address)

    @arrow_udf("array<double>")
    def compute_log_likelihoods(texts: pa.Array) -> pa.Array:
        batch_scores = [
            model.evidence(packed)
            for _, packed in split_batches([pa.record_batch([texts], ["text"])], "text")
        ]
        return to_list_array(
            np.concatenate([np.zeros((0, len(hypotheses))), *batch_scores])
        )

    with Workspace(rows.sparkSession) as workspace:
        scored = workspace.table(
            rows.select(
                struct(*map(named, keep)).alias("row"),
                compute_log_likelihoods(text.cast("string")).alias("evidence"),
                _primary_tag(lit("") if declared is None else declared).alias(
                    "declared"
                ),
                host.alias("host"),
            )
        )
        has_letters = exists("evidence", lambda value: value != 0)
        soft_vote = transform(
            _softmax(col("evidence")), lambda prob: prob * has_letters.cast("double")
        )
        scored = scored.withColumn("own", soft_vote)
        fused = scored.join(
            workspace.table(_host_priors(workspace, scored, hypotheses, fusion)), "host"
        )
        fused = fused.withColumn("posterior", _posterior(hypotheses, fusion))

        language = _best_hypothesis(hypotheses, col("posterior"))
        confidence = array_max("posterior")
        allowed_languages = model.languages if fusion.wanted is None else fusion.wanted
        output_columns = {
            "language": language,
            "confidence": F.round(confidence, 6),
            "text_language": _best_hypothesis(hypotheses, col("evidence")),
            "accepted": has_letters
            & language.isin(*allowed_languages)
            & (confidence >= fusion.min_confidence),
        }
        return materialize(
            unpack_row(fused.withColumns(output_columns), *output_columns)
        )


def filter_accepted_languages(
    docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", **kwargs
) -> DataFrame:
    """Return the rows accepted by `identify_languages`, unchanged. `kwargs` are forwarded to that function."""
    key_column = temp_column_name()
    key = concat_ws(":", named(id_column).cast("string"), row_digest(docs))
    predictions = identify_languages(
        docs.withColumn(key_column, key), model, [key_column], **kwargs
    )
    return exclude_keys(
        docs,
        key,
        materialize(
            predictions.where("NOT accepted").select(col(key_column).alias("key"))
        ),
    )


def visible_text(html: Column) -> Column:
    """Strip tags, comments, scripts, styles and character references from HTML."""
    return regexp_replace(html, _MARKUP, " ")


def declared_language(html: Column) -> Column:
    """Extract the language from `<html lang=...>`, or return an empty string if there is none."""
    return regexp_extract(html, _DECLARED, 1)


def _host_priors(
    workspace: Workspace, scored: DataFrame, hypotheses: list[str], fusion: FusionConfig
) -> DataFrame:
    """Return each `host` with its `host_votes` and the `inherited` prior computed from all other hosts."""

    def sum_elementwise(column: str, alias: str) -> Column:
        return array(*(F.sum(col(column)[i]) for i in range(len(hypotheses)))).alias(
            alias
        )

    hosts = scored.groupBy("host").agg(sum_elementwise("own", "host_votes"))
    domain = regexp_extract(substring_index("host", ".", -3), f"(?<![^.]){_DOMAIN}", 0)
    hosts = workspace.table(
        hosts.withColumns(
            {"domain": domain, "suffix": substring_index("host", ".", -1)}
        )
    )
    domains = hosts.groupBy("suffix", "domain").agg(
        sum_elementwise("host_votes", "domain_votes")
    )
    suffixes = hosts.groupBy("suffix").agg(
        sum_elementwise("host_votes", "suffix_votes")
    )
    suffixes = suffixes.withColumn(
        "all_votes", hosts.select(sum_elementwise("host_votes", "votes")).scalar()
    )

    uniform_prior = array_repeat(lit(1 / len(hypotheses)), len(hypotheses))
    suffix_matches = [
        col("suffix").isin(*SUFFIXES.get(language, ())) for language in hypotheses
    ]
    odds = array(
        *(
            when(is_match, fusion.suffix_odds).otherwise(1.0)
            for is_match in suffix_matches
        )
    )
    prior = _smoothed_prior("all_votes", "suffix_votes", uniform_prior, fusion)
    prior = _normalize(zip_with(prior, odds, lambda prob, factor: prob * factor))
    prior = _smoothed_prior("suffix_votes", "domain_votes", prior, fusion)
    domains = workspace.table(
        domains.join(suffixes, "suffix").select(
            "domain", "domain_votes", prior.alias("inherited")
        )
    )
    prior = _smoothed_prior("domain_votes", "host_votes", col("inherited"), fusion)
    return hosts.join(domains, "domain").select(
        "host", "host_votes", prior.alias("inherited")
    )


def _smoothed_prior(
    total_votes: str, own_votes: str, parent_prior: Column, fusion: FusionConfig
) -> Column:
    """Compute a leave-one-out prior from the other members' votes, adding the parent prior as pseudo-counts."""
    other_votes = zip_with(
        total_votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalize(
        zip_with(
            other_votes,
            parent_prior,
            lambda count, prob: count + fusion.smoothing * prob,
        )
    )


def _posterior(hypotheses: list[str], fusion: FusionConfig) -> Column:
    prior = _smoothed_prior("host_votes", "own", col("inherited"), fusion)
    # A declared language that the model doesn't know maps to the first hypothesis, "undetermined".
    tags = array(*(_primary_tag(lit(language)) for language in hypotheses))
    declared_index = when(
        col("declared") != "",
        greatest(array_position(tags, col("declared")) - 1, lit(0)),
    )
    odds = (
        fusion.declared_accuracy
        / (1 - fusion.declared_accuracy)
        * max(1, len(hypotheses) - 1)
    )
    log_priors = transform(
        prior,
        lambda prob, i: log(prob * when(i == declared_index, odds).otherwise(1.0)),
    )
    return _softmax(
        zip_with(
            "evidence",
            log_priors,
            lambda log_likelihood, log_prior: log_likelihood + log_prior,
        )
    )


def _primary_tag(tag: Column) -> Column:
    return regexp_extract(
        lower(trim(coalesce(tag.cast("string"), lit("")))), "^[a-z]*", 0
    )


def _best_hypothesis(hypotheses: list[str], scores: Column) -> Column:
    return element_at(
        lit(hypotheses), array_position(scores, array_max(scores)).cast("int")
    )


def _softmax(logits: Column) -> Column:
    return _normalize(
        let(
            logits,
            lambda values: transform(
                values, lambda value: exp(value - array_max(values))
            ),
        )
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _trigrams(texts: PackedTexts) -> np.ndarray:
    """Hash the trigram centred on each letter to a bucket. Other bytes map to a sentinel bucket that scores 0."""
    is_letter = LETTER.take(texts.data)
    current_bytes = (texts.lowered().data * is_letter).astype(np.uint32)
    prev_bytes = np.append(np.uint32(0), current_bytes)
    next_bytes = np.append(current_bytes, np.uint32(0))
    prev_bytes[texts.bounds] = next_bytes[texts.bounds] = 0
    buckets = (prev_bytes[:-1] << 16 | current_bytes << 8 | next_bytes[1:]) * np.uint32(
        0x9E3779B1
    ) >> 16
    return np.where(is_letter, buckets, _BUCKETS).astype(np.intp)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch, _ in split_batches(batches, "text"):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            buckets = _trigrams(
                PackedTexts.of(batch["text"].filter(languages == language))
            )
            counts[language] += np.bincount(buckets, minlength=_BUCKETS + 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:_BUCKETS])
        yield pa.record_batch(
            [language * _BUCKETS + buckets, bucket_counts[buckets]], ["cell", "count"]
        )
