"""Tests for the deleted-interpolation language model against an in-memory reference."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwash.llm import interpolation, language_model, ngram_totals
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, split_words

START, END = "<start> ", "<end> "


def generate_markov_text(seed: int) -> str:
    """Generate 60 words from a mostly deterministic second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    while len(words) < 60:
        words.append(
            (3 * words[-1] + words[-2]) % 23
            if rng.random() < 0.7
            else rng.randrange(23)
        )
    return " ".join(f"W{word}" for word in words)


class ReferenceLanguageModel:
    """Counter-based reference implementation of the interpolated n-gram model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.ngrams = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.grams(text)
            for n in range(1, order + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.n_types = sum(len(ngram) == 1 for ngram in self.ngrams)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def estimates(self, ngram: tuple) -> tuple[list[float], int]:
        probabilities = [1 / (self.n_types + 1)]
        bucket = 0
        for n in range(1, self.order + 1):
            context_count = self.contexts[ngram[-n:-1]]
            probabilities.append(self.ngrams[ngram[-n:]] / max(context_count, 1))
            bucket = (
                n * interpolation.BUCKETS_PER_ORDER + context_count.bit_length()
                if context_count
                else bucket
            )
        return probabilities, bucket

    def probability(self, ngram: tuple, weights: list[list[float]]) -> float:
        probabilities, bucket = self.estimates(ngram)
        return sum(
            estimate * weight
            for estimate, weight in zip(probabilities, weights[bucket])
        )

    def scores(self, text: str | None, weights: list[list[float]]) -> tuple:
        counts = [self.ngrams[ngram[-1:]] for ngram in self.grams(text)]
        base_score = sum(
            math.log10((count + 1) / (self.contexts[()] + self.n_types + 1))
            for count in counts
        )
        score = sum(
            math.log10(self.probability(ngram, weights)) for ngram in self.grams(text)
        )
        return len(counts), sum(map(bool, counts)), base_score, score


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 8000)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_including_edge_cases(spark, small_blocks, order):
    rows = [
        (doc_id, generate_markov_text(doc_id)) for doc_id in range(100)
    ] + make_edge_case_rows()
    model = language_model.fit(
        create_documents_df(spark, rows), F.col("doc_id") % 4 != 0, order
    )
    reference = ReferenceLanguageModel(
        [row[1] for row in rows if row[0] is not None and row[0] % 4], order
    )
    assert (model.n_train_tokens, model.n_types) == (
        reference.contexts[()],
        reference.n_types,
    )
    assert_rows(
        model.scores(),
        [(row[0], *reference.scores(row[1], model.weights.tolist())) for row in rows],
    )


def test_weights_match_exact_em_and_probabilities_sum_to_one(spark, small_blocks):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_markov_text(doc_id)) for doc_id in range(400)]
    )
    model = language_model.fit(docs_df, F.col("doc_id") >= 40)
    train_rows = (
        docs_df.where("doc_id >= 40")
        .select("text", language_model.is_held_out())
        .collect()
    )

    retained_model = ReferenceLanguageModel(
        [text for text, is_held_out in train_rows if not is_held_out], 3
    )
    held_out = [
        retained_model.estimates(ngram)
        for text, is_held_out in train_rows
        if is_held_out
        for ngram in retained_model.grams(text)
    ]
    likelihoods = np.array([probabilities for probabilities, _ in held_out])
    buckets = np.array([bucket for _, bucket in held_out])
    for bucket, _ in Counter(buckets).most_common(3):
        bucket_likelihoods = likelihoods[buckets == bucket]
        em_weights = np.full(4, 0.25)
        for _ in range(3000):
            em_weights *= np.mean(
                bucket_likelihoods / (bucket_likelihoods @ em_weights)[:, None], axis=0
            )
        assert np.mean(
            np.log(bucket_likelihoods @ model.weights[bucket])
        ) == pytest.approx(np.mean(np.log(bucket_likelihoods @ em_weights)), abs=0.01)

    reference = ReferenceLanguageModel([text for text, _ in train_rows], 3)
    tokens = [ngram[0] for ngram in reference.ngrams if len(ngram) == 1] + ["unknown"]
    for context in [(START, START), ("w0", "w1"), ("unknown", "w5"), ("w5", "unknown")]:
        assert sum(
            reference.probability((*context, token), model.weights) for token in tokens
        ) == pytest.approx(1)
    score, base_score = (
        model.scores().where("doc_id < 40").groupBy().sum("score", "base_score").first()
    )
    assert score > 0.7 * base_score


def test_multilevel_aggregation_is_exact_and_bounds_shard_fan_in(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 300)
    monkeypatch.setattr(ngram_totals, "FAN_IN", 5)
    max_fan_ins = []
    original_answer = ngram_totals.answer

    def answer_spy(requests, level):
        max_fan_ins.append(
            requests.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return original_answer(requests, level)

    monkeypatch.setattr(ngram_totals, "answer", answer_spy)
    rows = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(250)]
    model = language_model.fit(
        create_documents_df(spark, rows), F.col("doc_id") % 4 != 0, order=2
    )
    assert (
        len(max_fan_ins) == 2 * 3
        and max(max_fan_ins) <= 12
        and model.blocks.count() > 45
    )

    reference = ReferenceLanguageModel([text for doc_id, text in rows if doc_id % 4], 2)
    assert model.n_types == reference.n_types
    assert_rows(
        model.scores(),
        [
            (doc_id, *reference.scores(text, model.weights.tolist()))
            for doc_id, text in rows
        ],
    )
    monkeypatch.undo()
    single_level_model = language_model.fit(
        create_documents_df(spark, rows), F.col("doc_id") % 4 != 0, order=2
    )
    np.testing.assert_allclose(model.weights, single_level_model.weights, atol=1e-6)


def test_scores_are_zero_without_training_documents(spark):
    model = language_model.fit(
        create_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(False), order=2
    )
    assert_rows(model.scores(), [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)])
