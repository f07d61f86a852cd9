"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted with
follow-the-regularised-leader (FTRL) on a bounded sample, part of which is held out for
temperature scaling. Texts are never truncated, and scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from graphlake.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    iter_ngram_hashes,
)
from graphlake.llm.corpus import (
    deterministic_rand,
    filter_bottom_k,
    row_key,
    select_texts,
    sanitized_text,
)
from graphlake.llm.softmax import Example, Ftrl, calibrate_temperature, softmax
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
MAX_EXAMPLES = 4000
MIN_SCORE = 0.5
LEARNER = Ftrl(alpha=1.0, beta=0.05, l1=0.01, l2=0.01, epochs=2)

_NUM_FEATURES = 1 << FEATURE_BITS
_CALIBRATION_STRIDE = 5
_CHARACTERS_AT_ONCE = 1 << 20
_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. All zero-weight features map to one shared row of zeros."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit of each language, given a text's n-gram counts."""
        weights = self.weights.take(self.weight_rows[features], axis=0)
        return _tf_idf(features, counts, self.idf) @ weights

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most probable language and its probability. Ties go to the first language."""
        if not self.languages or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(
            self.logits(*count_ngrams(text)).astype(float) / self.temperature
        )
        return self.languages[probabilities.argmax()], probabilities.max().item()


def train_language_model(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES, learner: Ftrl = LEARNER
) -> LanguageModel:
    """Train on the ``text`` of documents that have a ``lang`` and at least one letter.

    Up to ``max_examples`` documents, sampled deterministically by id and text in equal shares per
    language, are collected as sparse vectors to fit the weights. If there are none, the model has
    no languages.
    """
    labelled = documents.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    idf = _compute_idf(labelled)
    sample = _sample_training_examples(labelled, max_examples)
    if not len(sample):
        return LanguageModel(
            (), idf, np.zeros(_NUM_FEATURES, np.int32), np.zeros((1, 0))
        )

    languages, first_indexes, labels, class_sizes = np.unique_all(
        np.array(sample["lang"].to_pylist(), object)
    )
    vectors = [
        (features.values.to_numpy(), counts.values.to_numpy())
        for features, counts in zip(sample["features"], sample["counts"], strict=True)
    ]
    is_holdout = (
        np.arange(len(labels)) - first_indexes[labels] + 1
    ) % _CALIBRATION_STRIDE == 0
    train_set = [
        (*vectors[index], labels[index]) for index in np.flatnonzero(~is_holdout)
    ]
    model = LanguageModel(
        tuple(languages), idf, *_fit(train_set, idf, len(languages), learner)
    )
    if not is_holdout.any():
        return model

    logits = np.stack(
        [model.logits(*vectors[index]) for index in np.flatnonzero(is_holdout)]
    )
    # Weight each example by the inverse of its language's sampling rate.
    sample_weights = sample["count"].to_numpy() / class_sizes[labels]
    _, temperature = calibrate_temperature(
        logits, labels[is_holdout], sample_weights[is_holdout]
    )
    return replace(model, temperature=temperature)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its calibrated ``score``, predicted from ``text`` only.

    Each input row gives one output row, including duplicates and null ids. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    predictions = select_texts(documents).select(
        "doc_id", _predict_language(model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all) with at least ``min_score``."""
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }

    @arrow_udf("boolean")
    def is_allowed(texts: pa.Array) -> pa.Array:
        predictions = (model.predict(text.as_py()) for text in texts)
        mask = [
            language in allowed_languages and score >= min_score
            for language, score in predictions
        ]
        return pa.array(mask, pa.bool_())

    return documents.where(is_allowed(sanitized_text()))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of the full lower-cased text, and their counts."""
    padded = f" {text.lower()} "

    def hash_chunk(start: int) -> np.ndarray:
        chunk = padded[start : start + _CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        hashes = [
            array[:_CHARACTERS_AT_ONCE]
            for array in iter_ngram_hashes(chunk, MAX_NGRAM_LENGTH)
        ]
        return (np.concatenate(hashes) >> (32 - FEATURE_BITS)).view(np.int32)

    if len(padded) <= _CHARACTERS_AT_ONCE:
        return np.unique(hash_chunk(0), return_counts=True)
    starts = range(0, len(padded), _CHARACTERS_AT_ONCE)
    counts = sum(
        np.bincount(hash_chunk(start), minlength=_NUM_FEATURES) for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return values / np.sqrt(values @ values)


def _predict_language(model: LanguageModel) -> Column:
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return predict("text")


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-task count arrays, whose last entry is the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for text in batch["text"]:
                totals[count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = select_texts(documents).mapInArrow(
        count_partition, "feature bigint, n bigint"
    )
    doc_freqs = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    smoothed = np.ones(_NUM_FEATURES + 1)
    smoothed[doc_freqs["feature"].to_numpy()] += doc_freqs["n"].to_numpy()
    return (1 + np.log(smoothed[-1] / smoothed[:-1])).astype(np.float32)


def _sample_training_examples(labelled: DataFrame, max_examples: int) -> pa.Table:
    """Return n-gram counts for a sample stratified by language, with each language's row count."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                [bool(_LETTER_PATTERN.search(text.as_py())) for text in batch["text"]]
            )
            if len(batch):
                vectors = zip(
                    *(count_ngrams(text.as_py()) for text in batch["text"]), strict=True
                )
                for name, arrays in zip(("features", "counts"), vectors, strict=True):
                    offsets = lengths_to_offsets(map(len, arrays))
                    values = np.concatenate(arrays)
                    batch = batch.append_column(
                        name, build_list_array(offsets, values.astype(np.int32))
                    )
                yield batch.drop_columns("text")

    language_counts = materialize(labelled.groupBy("lang").count())
    # Approximates the document's rank in a random ordering within its language.
    rank = deterministic_rand(row_key()) * col("count")
    ranked = lookup_join(labelled, language_counts, ["lang"]).select(
        "lang", "count", rank.alias("rank"), sanitized_text().alias("text")
    )
    schema = (
        "lang string, count bigint, rank double, features array<int>, counts array<int>"
    )
    vectors = filter_bottom_k(ranked, "rank", max_examples).mapInArrow(
        vectorise, schema
    )
    sample = vectors.limit(max_examples).toArrow()
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _fit(
    vectors: list[tuple[np.ndarray, np.ndarray, int]],
    idf: np.ndarray,
    num_classes: int,
    learner: Ftrl,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the observed features; return each feature's row index and the pruned weight matrix."""
    is_observed = np.zeros(_NUM_FEATURES, bool)
    for features, _, _ in vectors:
        is_observed[features] = True
    dense_index = is_observed.cumsum(dtype=np.int32) - 1
    examples = [
        Example(dense_index[features], _tf_idf(features, counts, idf), label)
        for features, counts, label in vectors
    ]
    weights = learner.fit(examples, is_observed.sum(), num_classes)
    is_nonzero = weights.any(axis=1)
    weight_rows = np.zeros(_NUM_FEATURES, np.int32)
    weight_rows[np.flatnonzero(is_observed)[is_nonzero]] = np.arange(
        1, is_nonzero.sum() + 1
    )
    return weight_rows, np.vstack(
        [np.zeros(num_classes, np.float32), weights[is_nonzero]]
    )
