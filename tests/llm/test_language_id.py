"""Tests for language identification: feature extraction, held-out accuracy, sparsity and calibration."""

from __future__ import annotations

import math
import random
import string
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelwash.llm import language_id
from panelwash.llm.sampling import SampleLimits
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

CYRILLIC_TEXT = "Это предложение написано другим алфавитом"


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageIdentifier:
    languages = ["north"] * 300 + ["south"] * 60 + ["east"] * 25
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (500, CYRILLIC_TEXT, None),
        (501, "12 34", "digits"),
        (502, None, "nothing"),
    ]
    return language_id.fit(
        create_documents_df(spark, rows),
        language_id.TrainingConfig(sample=SampleLimits(max_rows=150)),
    )


def test_ngram_counts_match_brute_force():
    texts = ["Ab, ab  AB!", "", "12 !", "é", "x1y"]
    _, counts, offsets = language_id.ngram_counts(pa.array(texts))
    for row, normalized in enumerate([" ab ab ab ", "", "", " é ", " x y "]):
        expected = Counter(
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(counts[offsets[row] : offsets[row + 1]]) == sorted(
            expected.values()
        )


def test_idf_is_computed_over_all_documents(spark):
    idf = language_id.inverse_document_frequencies(
        create_documents_df(spark, enumerate(["a a"] * 7 + ["b", None]))
    )
    buckets, _, _ = language_id.ngram_counts(pa.array(["b"]))
    assert sorted(idf[buckets]) == pytest.approx(
        [1 + np.log(10 / 9), *[1 + np.log(10 / 2)] * 4]
    )


@pytest.mark.parametrize(("n_words", "least_accuracy"), [(40, 1.0), (2, 0.9)])
def test_held_out_predictions_are_accurate_and_calibrated(
    model, n_words, least_accuracy
):
    labels = list(SYLLABLES) * 100
    texts = pa.array(
        generate_text(("new", i), n_words, lang) for i, lang in enumerate(labels)
    )
    predictions = model.predict_batch(texts)
    accuracy = np.mean(np.array(predictions.field("lang_pred").to_pylist()) == labels)
    assert accuracy >= least_accuracy
    assert np.mean(predictions.field("score")) == pytest.approx(accuracy, abs=0.12)


def test_fits_many_languages_with_bounded_memory():
    # Each synthetic language has ten random syllables.
    rng = random.Random(0)
    syllables = {
        f"l{n}": ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(10)]
        for n in range(176)
    }

    def generate_texts(languages: list[str]) -> pa.Array:
        words = (
            ["".join(rng.choices(syllables[lang], k=2)) for _ in range(30)]
            for lang in languages
        )
        return pa.array(map(" ".join, words))

    labels = list(syllables) * 6
    idf = np.ones(language_id.N_BUCKETS, np.float32)
    tracemalloc.start()
    try:
        model = language_id.fit_sample(
            generate_texts(labels), pa.array(labels), idf, language_id.TrainingConfig()
        )
        predictions = model.predict_batch(generate_texts(list(syllables)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert predictions.field("lang_pred").to_pylist() == list(syllables)
    assert peak_bytes < 48 * 2**20


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    examples = [
        (np.array([n % 2, 10 + rng.integers(200)]), np.array([1.0, 0.1]), n % 2)
        for n in range(400)
    ]
    dense, sparse = (
        language_id.fit_ftrl(examples, 2, language_id.TrainingConfig(l1=l1))
        for l1 in (0.0, 0.2)
    )
    assert np.count_nonzero(dense.any(axis=1)) > 100
    assert (
        np.flatnonzero(sparse.any(axis=1)).tolist() == [0, 1]
        and sparse[0, 0] > 0 > sparse[0, 1]
    )


def test_ftrl_weights_match_scalar_reference():
    config = language_id.TrainingConfig(epochs=1, min_updates=0)
    rng = np.random.default_rng(5)
    examples = [
        (rng.choice(9, 3, replace=False), rng.random(3), rng.integers(3))
        for _ in range(40)
    ]
    linear_terms = Counter()
    squared_grad_sums = Counter()

    def compute_weight(key: tuple) -> float:
        soft_thresholded = math.copysign(
            max(abs(linear_terms[key]) - config.l1, 0), linear_terms[key]
        )
        return -soft_thresholded / (
            (config.beta + math.sqrt(squared_grad_sums[key])) / config.alpha + config.l2
        )

    for index in np.random.default_rng(config.seed).permutation(len(examples)):
        buckets, values, label = examples[index]
        exp_logits = [
            math.exp(
                sum(
                    compute_weight((bucket, lang)) * x
                    for bucket, x in zip(buckets, values)
                )
            )
            for lang in range(3)
        ]
        for (bucket, value), lang in product(zip(buckets, values), range(3)):
            key, gradient = (bucket, lang), value * (
                exp_logits[lang] / sum(exp_logits) - (lang == label)
            )
            sigma = (
                math.sqrt(squared_grad_sums[key] + gradient**2)
                - math.sqrt(squared_grad_sums[key])
            ) / config.alpha
            linear_terms[key] += gradient - sigma * compute_weight(key)
            squared_grad_sums[key] += gradient**2

    weights = language_id.fit_ftrl(examples, 3, config)
    np.testing.assert_allclose(
        weights[:9].ravel(),
        list(map(compute_weight, product(range(9), range(3)))),
        atol=1e-4,
    )


def test_temperature_scaling_corrects_overconfidence():
    examples_90pct_correct = [
        (np.array([0]), np.array([1.0]), int(n % 10 == 0)) for n in range(2000)
    ]
    temperature = language_id.fit_temperature(
        np.array([[3 * np.log(9), 0.0]]), examples_90pct_correct
    )
    assert temperature == pytest.approx(3, rel=0.03)


def test_predicts_and_filters_edge_case_documents(spark, model):
    assert model.languages == ("east", "north", "south")
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (2000, CYRILLIC_TEXT)]
    )
    predictions = model.predict(docs_df).collect()
    assert [
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    ] == [1000, 1001, 1002, 1004]
    assert all(
        row.lang_pred == "north" and 0.9 < row.score <= 1 for row in predictions[6:12]
    )

    identified_df = model.keep_identified(
        docs_df.where("doc_id IS NULL OR doc_id NOT IN (1003, 1005)")
    )
    assert identified_df.collect() == docs_df.collect()[6:12]
    assert (
        model.keep_identified(
            docs_df.where("doc_id > 1006"), languages=["south"]
        ).count()
        == 0
    )


def test_model_without_languages_rejects_only_texts_without_letters(spark):
    docs_df = create_documents_df(
        spark, [(1, "some text", None), (2, "42", None), (3, None, None)]
    )
    model = language_id.fit(docs_df)
    assert {row.lang_pred for row in model.predict(docs_df).collect()} == {"und"}
    assert [row.doc_id for row in model.keep_identified(docs_df).collect()] == [1]


def test_tie_resolves_to_first_language():
    idf = np.ones(language_id.N_BUCKETS, np.float32)
    model = language_id.LanguageIdentifier(
        ("a", "b"), idf, np.array([], int), np.zeros((0, 2)), 1.0
    )
    assert model.predict_batch(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]
