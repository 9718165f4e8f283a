"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag is labelled. Each passage is encoded, gated attention assigns it a
weight, and the weighted mean of the encodings is scored. A single low-quality passage can therefore determine the
score of a long document, whereas averaging over the whole text would dilute it. The encoder takes both a passage's
surface features and learned embeddings of its hashed words.

The model is fitted on a bounded sample and then scores every passage of every document without a shuffle. A score
depends only on the text, so duplicate rows get the same score. A null or empty text is a bag of one empty passage.
Null labels and null ids are excluded from training, and multiple labels for one id are averaged. With no labels, every
score is 0.5. An empty input produces an empty result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.llm import batches, sampling
from panelwash.llm.sampling import SampleLimits
from panelwash.skew.joins import skew_aware_join, store

PASSAGE_WORDS = 64
WORD_BUCKETS = 2**16

# Hash bucket reserved for padding short passages. Its embedding stays zero.
_PADDING_ID = 0

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.int32,
)
N_FEATURES = 1 + len(_BYTE_CLASSES) + 4

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: sample limits, layer sizes, the AdamW schedule, and the word embedding learning rate."""

    sample: SampleLimits = SampleLimits()
    word_vector_size: int = 8
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 800
    bags_per_step: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    word_learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class PassageBags:
    """Surface ``features`` and hashed ``words``, one row per passage, with each text's row offsets in ``bounds``."""

    features: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Its weights take a few megabytes regardless of corpus size."""

    weights: Weights

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, returning ``doc_id``, ``score``, ``n_passages`` and ``key_passage``.

        ``score`` is the probability of label 1. ``key_passage`` is the zero-based index of the passage with the
        highest attention weight; ties resolve to the lowest index.
        """
        predictions = batches.map_texts(
            "text", self.score_batch, "score double, n_passages int, key_passage int"
        )
        return docs.select("doc_id", batches.expand_struct(predictions))

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``score``, ``n_passages`` and ``key_passage`` for each text. See :meth:`score`."""
        bags = split_into_passages(texts)
        activations = forward(self.weights, bags)
        offsets = bags.bounds
        attention_order = np.lexsort(
            (-activations["attention"], batches.offsets_to_row_indices(offsets))
        )
        columns = {
            "score": activations["score"].astype(np.float64),
            "n_passages": np.diff(offsets).astype(np.int32),
            "key_passage": (attention_order[offsets[:-1]] - offsets[:-1]).astype(
                np.int32
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a 0 or 1 in the ``label_col`` column of ``labels``.

    The training set is capped by ``training.sample``. Sampling is done by id, so only the sampled texts are moved.
    """
    labels_by_doc = labels.where(F.col(label_col).isNotNull()).groupBy("doc_id")
    targets = labels_by_doc.agg(F.avg(F.col(label_col).cast("double")).alias("label"))
    matched_targets = store(
        targets.join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
    ).rows
    sampled_targets = store(
        sampling.stratified_sample(
            matched_targets, ["doc_id"], F.lit(0), training.sample
        )
    )
    texts, label_values = sampling.collect_sample(
        skew_aware_join(docs.select("doc_id", "text"), sampled_targets, "doc_id"),
        training.sample,
    )
    return fit_sample(texts, label_values.to_numpy(), training)


def fit_sample(
    texts: pa.Array, targets: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on random mini-batches of a collected sample, with learning rates that decay linearly to zero.

    The dense layers use AdamW. The word embeddings use plain SGD, which keeps updates to rare words small, so they
    cannot memorise the label of the only document they appear in.
    """
    rng, documents = np.random.default_rng(training.seed), []
    for row_slice in batches.iter_text_slices(texts):
        bags = split_into_passages(texts[row_slice])
        documents += [
            (bags.features[start:stop], bags.words[start:stop])
            for start, stop in pairwise(bags.bounds)
        ]
    weights = init_weights(training, rng)
    if not documents:
        return QualityModel(weights)

    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, training.steps + 1):
        batch_indices = rng.integers(len(documents), size=training.bags_per_step)
        features, words = zip(*(documents[index] for index in batch_indices))
        bags = PassageBags(
            np.concatenate(features),
            np.concatenate(words),
            batches.sizes_to_offsets(list(map(len, words))),
        )
        lr_scale = 1 - (step - 1) / training.steps
        gradients = compute_gradients(weights, bags, targets[batch_indices])
        weights["word_vectors"] -= (
            lr_scale * training.word_learning_rate * gradients.pop("word_vectors")
        )
        for name, gradient in gradients.items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            update = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= (
                lr_scale
                * training.learning_rate
                * (update + training.weight_decay * weights[name])
            )
    return QualityModel(weights)


def split_into_passages(texts: pa.Array) -> PassageBags:
    """Split each text into evenly sized passages of at most ``PASSAGE_WORDS`` words and extract their features.

    The features are a passage's character class frequencies, word count, mean word length and word repetition rates.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = batches.TokenizedTexts.from_lists(word_lists, pc.utf8_lower)
    words_per_text = np.diff(words.bounds)
    n_passages = np.maximum(1, -(-words_per_text // PASSAGE_WORDS))
    bag_offsets = batches.sizes_to_offsets(n_passages)
    text_indices = batches.offsets_to_row_indices(bag_offsets)
    passage_indices = np.arange(len(text_indices)) - bag_offsets[text_indices]
    word_offsets = np.append(
        words.bounds[text_indices]
        + passage_indices * words_per_text[text_indices] // n_passages[text_indices],
        len(words.codes),
    )

    data, offsets = batches.unpack(word_lists.flatten())
    byte_offsets = offsets[batches.run_offsets(offsets)[:-1]][word_offsets]
    hashes = words.hashes()
    is_repeat = np.zeros(len(hashes) + 1, np.int32)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[word_offsets] = 0

    class_frequencies = _value_frequencies(
        _CLASS_OF_BYTE.take(data), byte_offsets, 1 + len(_BYTE_CLASSES)
    )
    passage_lengths = np.diff(word_offsets)
    word_ids = np.full((len(passage_lengths), PASSAGE_WORDS), _PADDING_ID, np.int32)
    word_ids[np.arange(PASSAGE_WORDS) < passage_lengths[:, None]] = 1 + hashes % (
        WORD_BUCKETS - 1
    )
    n_distinct = np.count_nonzero(
        np.diff(np.sort(word_ids), prepend=_PADDING_ID), axis=1
    )
    word_stats = [
        passage_lengths / PASSAGE_WORDS,
        np.log1p(np.diff(byte_offsets) / np.maximum(passage_lengths, 1)) / 2,
        1 - n_distinct / np.maximum(passage_lengths, 1),
        _value_frequencies(is_repeat[:-1], word_offsets, 2)[:, 1],
    ]
    return PassageBags(
        np.column_stack([2 * np.sqrt(class_frequencies), *word_stats]).astype(
            np.float32
        ),
        word_ids,
        bag_offsets,
    )


def init_weights(training: TrainingConfig, rng: np.random.Generator) -> Weights:
    """Initialise random hidden layers, zero word embeddings, and a zero output layer, so every initial score is 0.5."""
    embedding_dim = training.word_vector_size
    encoding_dim = training.encoding_size
    attention_dim = training.attention_size
    return {
        "word_vectors": np.zeros((embedding_dim, WORD_BUCKETS), np.float32),
        "word_encoder": rng.normal(
            0, embedding_dim**-0.5, (embedding_dim, encoding_dim)
        ),
        "encoder": rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, encoding_dim)),
        "encoder_bias": np.zeros(encoding_dim),
        "content": rng.normal(0, encoding_dim**-0.5, (encoding_dim, attention_dim)),
        "gate": rng.normal(0, encoding_dim**-0.5, (encoding_dim, attention_dim)),
        "attention": rng.normal(0, attention_dim**-0.5, attention_dim),
        "output": np.zeros(encoding_dim),
        "output_bias": np.zeros(1),
    }


def forward(weights: Weights, bags: PassageBags) -> dict[str, np.ndarray]:
    """Run the forward pass and return each layer's activations. Every bag must be non-empty."""
    bag_indices = batches.offsets_to_row_indices(bags.bounds)
    starts = bags.bounds[:-1]
    mean_embedding = np.column_stack(
        [
            component.take(bags.words).mean(axis=1)
            for component in weights["word_vectors"]
        ]
    )
    encoding = np.tanh(
        bags.features @ weights["encoder"]
        + mean_embedding @ weights["word_encoder"]
        + weights["encoder_bias"]
    )
    content = np.tanh(encoding @ weights["content"])
    gate = _sigmoid(encoding @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_indices]
    )
    attention /= np.add.reduceat(attention, starts)[bag_indices]
    pooled = np.add.reduceat(attention[:, None] * encoding, starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    hidden = dict(wording=mean_embedding, encoding=encoding, content=content, gate=gate)
    return hidden | dict(attention=attention, pooled=pooled, score=score)


def compute_gradients(
    weights: Weights, bags: PassageBags, targets: np.ndarray
) -> Weights:
    """Return the gradient of the bags' mean cross-entropy loss with respect to each weight."""
    activations = forward(weights, bags)
    bag_indices = batches.offsets_to_row_indices(bags.bounds)
    encoding, content, gate, attention = (
        activations[name] for name in ("encoding", "content", "gate", "attention")
    )
    d_logit = (activations["score"] - targets) / len(targets)
    d_pooled = np.outer(d_logit, weights["output"])[bag_indices]
    d_attention_logits = attention * np.sum(
        d_pooled * (encoding - activations["pooled"][bag_indices]), axis=1
    )
    d_gated = np.outer(d_attention_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoding = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoding *= 1 - encoding**2
    d_words = np.repeat(
        weights["word_encoder"] @ d_encoding.T / PASSAGE_WORDS, PASSAGE_WORDS, axis=1
    )
    d_embeddings = np.array(
        [
            np.bincount(bags.words.ravel(), d_component, WORD_BUCKETS)
            for d_component in d_words
        ],
        np.float32,
    )
    d_embeddings[:, _PADDING_ID] = 0
    return {
        "word_vectors": d_embeddings,
        "word_encoder": activations["wording"].T @ d_encoding,
        "encoder": bags.features.T @ d_encoding,
        "encoder_bias": d_encoding.sum(axis=0),
        "content": encoding.T @ d_content,
        "gate": encoding.T @ d_gate,
        "attention": (content * gate).T @ d_attention_logits,
        "output": activations["pooled"].T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _value_frequencies(
    values: np.ndarray, offsets: np.ndarray, n_values: int
) -> np.ndarray:
    """Return the relative frequency of each value from 0 to ``n_values`` - 1 within each row."""
    n_rows = len(offsets) - 1
    counts = np.bincount(
        batches.offsets_to_row_indices(offsets) * np.int64(n_values) + values,
        minlength=n_rows * n_values,
    )
    return counts.reshape(n_rows, n_values) / np.maximum(np.diff(offsets), 1)[:, None]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
