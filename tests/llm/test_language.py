"""Test language identification for held-out accuracy, weight sparsity and calibration."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from graphlake.llm import language, queries
from graphlake.llm.softmax import Example, Ftrl, calibrate_temperature, softmax
from tests.comparing import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_document_rows,
    generate_text,
)

LABELLED_ROWS = [
    *(
        (n, generate_text(n, 5 + n % 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ),
    *(
        (200, None, "ka"),
        (201, "123", "digits"),
        (None, generate_text("x"), "ka"),
        (202, "words", None),
    ),
]


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_path = data_root / "sf0.01"
    labels = dict(
        rows(pq.read_table(data_path / "documents.parquet", columns=["doc_id", "lang"]))
    )
    predictions = rows(queries.document_languages(spark, str(data_path)))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    held_out = [
        (lang == labels[n], score)
        for n, is_held_out, lang, score in predictions
        if is_held_out
    ]
    accuracy, confidence = np.mean(held_out, axis=0)
    assert accuracy > 0.98 and abs(accuracy - confidence) < 0.03


def test_prediction_handles_edge_cases_and_uses_full_text(documents):
    model = language.train_language_model(
        documents(LABELLED_ROWS, "lang"), max_examples=90
    )
    assert model.languages == tuple(SYLLABLES)
    mixed_language_text = (
        f"{generate_text(1, 300, 'ka')} {generate_text(2, 200_000, 'zy')}"
    )
    input_rows = make_document_rows(
        [*EDGE_CASE_TEXTS, mixed_language_text, generate_text(3, 10, "ol")]
    )
    predictions = rows(language.identify_languages(documents(input_rows), model))
    assert len(predictions) == len(input_rows) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert [(n, score) for n, lang, score in predictions if lang == "und"] == [
        (n, 0) for n in (0, 1, 2, 3, 7)
    ]
    assert [lang for _, lang, _ in predictions[-3:]] == ["zy", "ol", "ol"]

    input_df = documents(input_rows)
    filtered_df = language.filter_by_language(
        input_df, model, min_score=0.9, languages=("ol",)
    )
    assert filtered_df.columns == input_df.columns
    assert (
        rows(filtered_df.where("length(text) > 40").select("text"))
        == [(generate_text(3, 10, "ol"),)] * 3
    )


def test_model_is_independent_of_partitioning(documents):
    input_df = documents(LABELLED_ROWS, "lang")
    model_a, model_b = (
        language.train_language_model(input_df.repartition(n), 50) for n in (1, 5)
    )
    assert (
        np.array_equal(model_a.weights, model_b.weights)
        and model_a.temperature == model_b.temperature
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_learns_all_languages_with_null_or_duplicate_ids(documents, doc_id):
    counts = {"ka": 150, "ol": 100, "zy": 60}
    input_rows = [
        (doc_id, generate_text(n, 20, lang), lang)
        for lang in counts
        for n in range(counts[lang])
    ]
    model = language.train_language_model(
        documents(input_rows, "lang"), max_examples=45
    )
    assert [
        model.predict(generate_text("unseen", 20, lang))[0] for lang in counts
    ] == list(counts)


def test_model_trained_without_labels_predicts_undetermined(documents):
    model = language.train_language_model(documents([], "lang"))
    assert rows(language.identify_languages(documents([(1, "text")]), model)) == [
        (1, "und", 0)
    ]
    assert not rows(language.identify_languages(documents([]), model))


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = language.count_ngrams(generate_text(0))
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(language.count_ngrams(generate_text(0)), expected)


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([label, rng.integers(3, 200)]), np.ones(2, np.float32), label)
        for label in [0, 1, 2] * 100
    ]
    weights = Ftrl(alpha=1, beta=1, l1=1, l2=0.1, epochs=2).fit(examples, 200, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert np.count_nonzero(weights[3:]) <= 3


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (3000, 4))
    labels = np.array([rng.choice(4, p=row) for row in softmax(logits / 3)])
    assert calibrate_temperature(logits, labels)[1] == pytest.approx(3, rel=0.1)
