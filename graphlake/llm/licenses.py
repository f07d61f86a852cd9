"""Licence notice detection with a trained paragraph classifier.

A sparse logistic regression on word unigrams and bigrams assigns each paragraph a licence family
or the calibrated class ``unknown``. A prediction is confirmed if the paragraph contains most of
the bigrams of one of that family's templates. The model is small enough to inline in a SQL
expression, so scanning is a single pass in the JVM without a shuffle.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from graphlake.functions import bind
from graphlake.llm.corpus import (
    deterministic_rand,
    filter_bottom_k,
    select_texts,
    sanitized_text,
)
from graphlake.llm.license_texts import HARD_NEGATIVES, STOP_WORDS, TEMPLATES
from graphlake.llm.softmax import Example, Ftrl, calibrate_temperature

UNKNOWN = "unknown"
MAX_BACKGROUND_PARAGRAPHS = 1000
MIN_SIMILARITY = 0.7
LEARNER = Ftrl(alpha=0.5, beta=1.0, l1=1.0, l2=0.1, epochs=6)

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[ \t\r]*\n\s*|(?<=[.!?]\n|[.!?]\r\n))"
_TERM_PATTERN = "[a-z0-9ß-ɏ]+"
_LEGAL_KEYWORD_PATTERN = "licen[sc]|copyright|rights|permi|prohibited|public domain|gpl"
_NUM_VARIANTS = 50
# Dropout only applies to words in at least this many classes: dropping "lesser" turns LGPL into GPL.
_COMMON_THRESHOLD = 3
_DROPOUT = 0.15
_CALIBRATION_STRIDE = 5
_UNKNOWN_LOGIT_SHIFTS = np.linspace(-2, 2, 5)


@dataclass(frozen=True)
class LicenseModel:
    """A linear model giving calibrated logits for ``classes``, the first of which is ``unknown``."""

    classes: tuple[str, ...]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: Mapping[str, Sequence[str]]


def train_license_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train on each family's templates, augmented with word dropout and background text.

    The unknown class is trained on hard negatives and up to ``max_background`` paragraphs from
    ``documents`` that have no legal keyword. Only their few in-vocabulary n-grams are collected.
    Every fifth example is held out to fit a temperature and a logit shift for the unknown class.
    """
    classes = (UNKNOWN, *templates)
    labelled_terms = [
        (label, _tokenize(text))
        for label, texts in enumerate([HARD_NEGATIVES, *templates.values()])
        for text in texts
    ]
    vocabulary = sorted(
        {
            ngram
            for _, terms in labelled_terms
            for ngram in _ngrams(terms)
            if _non_stop_words(ngram)
        }
    )
    feature_index = {ngram: index for index, ngram in enumerate(vocabulary, 1)}
    background = (
        _sample_background_ngrams(documents, vocabulary, max_background)
        or [[]] * _NUM_VARIANTS
    )

    def build_example(ngrams: Iterable[str], label: int) -> Example:
        """Build an example with binary features. Feature 0 is the intercept."""
        features = np.array(
            sorted({0, *(feature_index.get(ngram, 0) for ngram in ngrams)})
        )
        return Example(features, np.ones(len(features), np.float32), label)

    class_freq = Counter(
        term
        for term, _ in {(t, label) for label, terms in labelled_terms for t in terms}
    )
    examples = [build_example(ngrams, 0) for ngrams in background]
    rng = np.random.default_rng(0)
    for label, terms in labelled_terms:
        for _ in range(_NUM_VARIANTS):
            kept_terms = [
                t
                for t in terms
                if class_freq[t] < _COMMON_THRESHOLD or rng.random() >= _DROPOUT
            ]
            context_ngrams = background[rng.integers(len(background))]
            examples.append(
                build_example([*_ngrams(kept_terms), *context_ngrams], label)
            )

    holdout = examples[::_CALIBRATION_STRIDE]
    del examples[::_CALIBRATION_STRIDE]
    weights = _calibrate_weights(
        LEARNER.fit(examples, len(vocabulary) + 1, len(classes)), holdout
    )
    ngram_weights = {
        ngram: weights[i].tolist()
        for ngram, i in feature_index.items()
        if weights[i].any()
    }
    return LicenseModel(classes, weights[0].tolist(), ngram_weights, templates)


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses`` and ``findings`` per row, duplicates included.

    A finding describes a paragraph classified into a licence family: its zero-based index, the
    ``family``, its ``probability``, the ``similarity`` to the nearest template and whether that
    similarity ``confirmed`` it. ``licenses`` lists the confirmed families, sorted. ``license`` is
    the most probable one (the last in sort order on ties), or ``unknown`` if there is none or the
    text is null.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """

    def build_finding(paragraph: Column, index: Column) -> Column:
        terms = _tokenize_column(paragraph)
        return bind(
            terms,
            lambda bound_terms: _classify_paragraph(
                bound_terms, index, model, min_similarity
            ),
        )

    findings = array_compact(
        transform(split("text", _PARAGRAPH_BREAK_PATTERN), build_finding)
    )
    confirmed_sql = "filter(findings, found -> found.confirmed)"
    best_sql = f"array_max(transform({confirmed_sql}, found -> struct(found.probability, found.family)))"
    return (
        select_texts(documents)
        .select("doc_id", findings.alias("findings"))
        .selectExpr(
            "doc_id",
            f"coalesce({best_sql}.family, '{UNKNOWN}') AS license",
            f"sort_array(array_distinct({confirmed_sql}.family)) AS licenses",
            "findings",
        )
    )


def _classify_paragraph(
    terms: Column, index: Column, model: LicenseModel, min_similarity: float
) -> Column:
    """Return the finding for a paragraph, or null if its most probable class is unknown."""
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    intercepts = _nested_literal(model.intercepts, "array<double>")
    template_bigrams = _nested_literal(
        {
            family: [
                sorted(set(_bigrams(_tokenize(text)) or _tokenize(text)))
                for text in texts
            ]
            for family, texts in model.templates.items()
        },
        "map<string, array<array<string>>>",
    )

    def classify(ngrams: Column) -> Column:
        def add_weights(acc: Column, ngram: Column) -> Column:
            return zip_with(acc, weights[ngram], lambda left, right: left + right)

        logits = aggregate(
            _filter_known_ngrams(ngrams, model.weights), intercepts, add_weights
        )
        return bind(logits, lambda logits: build_finding(ngrams, logits))

    def build_finding(ngrams: Column, logits: Column) -> Column:
        def containment(bigrams: Column) -> Column:
            return size(array_intersect(ngrams, bigrams)) / size(bigrams)

        max_logit = array_max(logits)
        family = _nested_literal(model.classes, "array<string>")[
            array_position(logits, max_logit) - 1
        ]
        sum_exp = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        finding = bind(
            array_max(transform(template_bigrams[family], containment)),
            lambda similarity: struct(
                index.alias("paragraph"),
                family.alias("family"),
                (1 / sum_exp).alias("probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
            ),
        )
        return when(max_logit > logits[0], finding)

    # Prefilter: a paragraph without any of these words cannot contain any of the model's n-grams.
    keywords = {word for ngram in model.weights for word in _non_stop_words(ngram)}
    has_keyword = exists(terms, lambda term: term.isin(sorted(keywords)))
    return when(has_keyword, bind(_ngrams_column(terms), classify))


def _sample_background_ngrams(
    documents: DataFrame, vocabulary: list[str], count: int
) -> list[list[str]]:
    """Return the in-vocabulary n-grams of up to ``count`` paragraphs that have no legal keyword."""
    randomized = documents.select(
        deterministic_rand("doc_id").alias("draw"), sanitized_text().alias("text")
    )
    paragraphs = filter_bottom_k(randomized, "draw", count).select(
        explode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias("paragraph")
    )
    ngrams = _filter_known_ngrams(
        bind(_tokenize_column(col("paragraph")), _ngrams_column), vocabulary
    )
    background = paragraphs.where(~lower("paragraph").rlike(_LEGAL_KEYWORD_PATTERN))
    sample = background.select(
        deterministic_rand("paragraph").alias("draw"), ngrams.alias("grams")
    )
    return [row.grams for row in sample.orderBy("draw").take(count)]


def _calibrate_weights(weights: np.ndarray, holdout: Sequence[Example]) -> np.ndarray:
    """Return the weights with the best temperature and unknown-class logit shift applied."""
    logits = np.stack([weights[example.features].sum(axis=0) for example in holdout])
    labels = np.array([example.label for example in holdout])
    is_unknown = np.arange(weights.shape[1]) == 0
    _, temperature, shift = min(
        (*calibrate_temperature(logits + shift * is_unknown, labels), shift)
        for shift in _UNKNOWN_LOGIT_SHIFTS
    )
    shifted = weights.astype(float)
    shifted[0, 0] += shift
    return (shifted / temperature).round(4)


def _tokenize(text: str) -> list[str]:
    return re.findall(_TERM_PATTERN, text.lower().replace("licence", "license"))


def _tokenize_column(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(_TERM_PATTERN), 0)


def _bigrams(terms: Sequence[str]) -> list[str]:
    return [" ".join(pair) for pair in pairwise(terms)]


def _ngrams(terms: Sequence[str]) -> list[str]:
    return [*terms, *_bigrams(terms)]


def _ngrams_column(terms: Column) -> Column:
    bigrams = transform(terms, lambda term, i: concat_ws(" ", term, get(terms, i + 1)))
    return concat(terms, bigrams)


def _non_stop_words(ngram: str) -> set[str]:
    return set(ngram.split()) - STOP_WORDS


def _filter_known_ngrams(ngrams: Column, vocabulary: Iterable[str]) -> Column:
    return array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(sorted(vocabulary)))
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once at planning time."""
    return from_json(lit(json.dumps(value)), data_type)
