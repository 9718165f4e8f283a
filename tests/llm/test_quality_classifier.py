"""Tests for the attention classifier's gradients and training on document-level labels. Low-quality text is synthetic."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from panelwash.llm import quality_classifier as classifier
from panelwash.sources.tables import create_small_table
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

N_PASSAGES = 12


def make_document(doc_id: int) -> str:
    """Build a document of twelve passages. Every third document contains one low-quality passage."""
    passages = [
        generate_text((doc_id, index), classifier.PASSAGE_WORDS)
        for index in range(N_PASSAGES)
    ]
    if doc_id % 3 == 0:
        passages[doc_id // 3 % N_PASSAGES] = passages[0].upper().replace(" ", "!! ")
    return "\n".join(passages)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = classifier.init_weights(
        classifier.TrainingConfig(encoding_size=4, attention_size=3), rng
    )
    weights["output"] = rng.normal(size=4)
    weights["word_vectors"] = rng.normal(size=weights["word_vectors"].shape)
    words = rng.integers(1, 200, (9, classifier.PASSAGE_WORDS))
    bags = classifier.PassageBags(
        rng.normal(size=(9, classifier.N_FEATURES)), words, np.array([0, 1, 5, 9])
    )
    targets = np.array([1, 0, 1])

    def compute_loss(overrides: dict) -> float:
        scores = classifier.forward(weights | overrides, bags)["score"]
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for name, gradient in classifier.compute_gradients(weights, bags, targets).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        finite_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert np.sum(gradient * step) == pytest.approx(finite_diff, rel=1e-4), name


def test_scores_match_per_passage_reference_implementation():
    rng = np.random.default_rng(1)
    initial_weights = classifier.init_weights(
        classifier.TrainingConfig(encoding_size=4, attention_size=3), rng
    )
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    weights["word_vectors"][
        :, 0
    ] = 0  # Padding embedding for short passages, never updated during training

    def sigmoid(value: float) -> float:
        return 1 / (1 + math.exp(-value))

    def encode(passage: str) -> np.ndarray:
        total = (
            classifier.split_into_passages(pa.array([passage])).features[0]
            @ weights["encoder"]
        )
        for word in passage.lower().split():
            bucket = 1 + xxhash.xxh3_64_intdigest(word.encode()) % (
                classifier.WORD_BUCKETS - 1
            )
            total += (
                weights["word_vectors"][:, bucket]
                @ weights["word_encoder"]
                / classifier.PASSAGE_WORDS
            )
        return np.tanh(total + weights["encoder_bias"])

    def compute_reference_score(passages: list[str]) -> dict:
        encodings = list(map(encode, passages))
        units = list(zip(weights["attention"], weights["content"].T, weights["gate"].T))
        attn = [
            math.exp(
                sum(w * math.tanh(enc @ v) * sigmoid(enc @ u) for w, v, u in units)
            )
            for enc in encodings
        ]
        logit = sum(
            weight * (enc @ weights["output"]) for weight, enc in zip(attn, encodings)
        ) / sum(attn)
        score = pytest.approx(sigmoid(logit + weights["output_bias"][0]))
        return {
            "score": score,
            "n_passages": len(passages),
            "key_passage": attn.index(max(attn)),
        }

    bags = [
        [""],
        ["Short!"],
        *(
            [generate_text((size, n), 64, "south") for n in range(size)]
            for size in (1, 2, 7)
        ),
    ]
    texts = pa.array(" ".join(bag) for bag in bags)
    assert classifier.QualityModel(weights).score_batch(texts).to_pylist() == list(
        map(compute_reference_score, bags)
    )
    uniform_attention_model = classifier.QualityModel(
        weights | {"attention": np.zeros(3)}
    )
    assert uniform_attention_model.score_batch(texts).field(
        "key_passage"
    ).to_pylist() == [0] * len(bags)


def test_passages_cover_full_text_and_are_independent_of_batch():
    texts = [
        "",
        f"  {generate_text(1, 130)} same ",
        "same same",
        " \n",
        generate_text(2, 64),
    ]
    bags, *single_bags = (
        classifier.split_into_passages(pa.array(batch))
        for batch in [texts, *zip(texts)]
    )
    assert bags.bounds.tolist() == [0, 1, 4, 5, 6, 7]
    assert (bags.features[:, -4] * classifier.PASSAGE_WORDS).tolist() == [
        0,
        43,
        44,
        44,
        2,
        0,
        64,
    ]
    assert np.count_nonzero(bags.words, axis=1).tolist() == [0, 43, 44, 44, 2, 0, 64]
    np.testing.assert_array_equal(
        bags.features, np.vstack([bag.features for bag in single_bags])
    )
    np.testing.assert_array_equal(
        bags.words, np.vstack([bag.words for bag in single_bags])
    )


def make_mixed_vocabulary_dataset(n_documents: int) -> tuple[pa.Array, np.ndarray]:
    """Return texts and labels. In every second text, one of four passages uses a separate, similar-looking vocabulary."""
    rng = np.random.default_rng(2)
    good_vocab, bad_vocab = np.split(
        np.array(list(map("".join, rng.choice([*string.ascii_lowercase], (6000, 5))))),
        2,
    )
    words = rng.choice(good_vocab, (n_documents, 4, classifier.PASSAGE_WORDS))
    for doc_id in range(0, n_documents, 2):
        words[doc_id, rng.integers(4)] = rng.choice(bad_vocab, classifier.PASSAGE_WORDS)
    return (
        pa.array(" ".join(doc_words.ravel()) for doc_words in words),
        np.arange(n_documents) % 2,
    )


def test_detects_low_quality_text_from_vocabulary_alone():
    texts, labels = make_mixed_vocabulary_dataset(1400)
    scores = (
        classifier.fit_sample(texts[:1000], labels[:1000])
        .score_batch(texts[1000:])
        .field("score")
        .to_numpy()
    )
    assert np.mean((scores > 0.5) == labels[1000:]) >= 0.95


def test_attention_locates_low_quality_passage_in_held_out_documents(spark):
    docs = create_documents_df(
        spark,
        [(doc_id, make_document(doc_id)) for doc_id in range(180)]
        + make_edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    model = classifier.fit(
        docs, create_small_table(spark, labels, "doc_id long, quality int")
    )
    scored = model.score(docs).collect()

    assert not model.weights["word_vectors"][:, 0].any()
    assert len(scored) == 180 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    held_out = scored[120:180]
    assert [row.score > 0.5 for row in held_out] == [
        row.doc_id % 3 > 0 for row in held_out
    ]
    assert all(
        row.key_passage == row.doc_id // 3 % N_PASSAGES
        for row in held_out
        if row.doc_id % 3 == 0
    )
    edge_cases = {
        doc_id: [row for row in scored if row.doc_id == doc_id]
        for doc_id in (1000, 1001, 1006, 1007)
    }
    assert (
        edge_cases[1000][0].score == pytest.approx(edge_cases[1001][0].score)
        and edge_cases[1006][0].n_passages == 3125
    )
    assert edge_cases[1007][0].score == pytest.approx(edge_cases[1007][1].score)


def test_scores_default_to_one_half_without_labels(spark):
    docs = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = classifier.fit(
        docs, create_small_table(spark, [(1, None)], "doc_id long, quality int")
    )
    assert [row.score for row in model.score(docs).collect()] == [0.5, 0.5]
