"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them at zero. Temperature scaling,
fitted on a held-out part of the sample, then converts the scores into calibrated probabilities.

Prediction uses the full text and needs no shuffle. It depends only on the text, so duplicate rows get the same result.
A text that is null or has no letters is labelled ``und`` with score 0, as is every text if there was no training data.
Ties go to the language that sorts first. Rows with a null ``lang`` are excluded from training. Empty input returns no
rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm import batches, sampling
from panelwash.llm.sampling import SampleLimits

UNDETERMINED = "und"
MAX_NGRAM = 3

# An n-gram's bucket and its text's row index within the slice are packed into one 32-bit sort key.
_BUCKET_BITS = 18
N_BUCKETS = 2**_BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = 8
_BUCKET_BATCH_SIZE = 1024
_TEMPERATURES = np.geomspace(0.05, 20, 241)

Example = tuple[np.ndarray, np.ndarray, int]  # (buckets, TF-IDF values, language index)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits, FTRL learning rate (``alpha``, ``beta``), regularisation and calibration split settings."""

    sample: SampleLimits = SampleLimits(max_rows=2000)
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2
    min_updates: int = (
        2000  # Small samples train for extra epochs to reach roughly this many updates
    )
    calibrate_every: int = 5
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``weights`` has one row per entry in ``buckets``; buckets with all-zero weights are omitted."""

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language (``lang_pred``) and its probability (``score``)."""
        return docs.select("doc_id", batches.expand_struct(self._prediction()))

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the rows predicted to be in one of ``languages`` (default: any) with probability above ``min_score``.

        A model with no languages cannot classify anything, so it only drops rows whose text has no letters.
        """
        if not self.languages:
            return docs.where(_has_letter())
        allowed = list(self.languages if languages is None else languages)
        scored_df = docs.select(
            F.struct("*").alias("document"), batches.expand_struct(self._prediction())
        )
        return scored_df.where(
            F.col("lang_pred").isin(allowed) & (F.col("score") > min_score)
        ).select("document.*")

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text. See :meth:`predict`."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        buckets, values, offsets = tf_idf(texts, self.idf)
        nonempty = np.flatnonzero(np.diff(offsets))
        if self.languages and len(nonempty):
            rows = _build_bucket_index(self.buckets).take(buckets)
            in_model = np.flatnonzero(rows >= 0)
            rows, values, offsets = (
                rows.take(in_model),
                values.take(in_model),
                np.searchsorted(in_model, offsets),
            )
            spans = zip(offsets[nonempty], offsets[nonempty + 1])
            logits = np.array(
                [values[a:b] @ self.weights.take(rows[a:b], axis=0) for a, b in spans],
                np.float64,
            )
            probabilities = _softmax(logits / self.temperature)
            labels[nonempty] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[nonempty] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def _prediction(self) -> Column:
        return batches.map_texts(
            "text", self.predict_batch, "lang_pred string, score double"
        )


def fit(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns of ``docs``.

    The weights are fitted on a stratified sample capped by ``training.sample``. Each language gets an equal quota so
    that rare languages are represented.
    """
    labelled_df = docs.where(F.col("lang").isNotNull() & _has_letter())
    labelled_df = labelled_df.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    idf = inverse_document_frequencies(labelled_df)
    sample_df = sampling.stratified_sample(
        labelled_df, ["doc_id", "text"], F.col("label"), training.sample
    )
    return fit_sample(
        *sampling.collect_sample(sample_df, training.sample), idf, training
    )


def fit_sample(
    texts: pa.Array, labels: pa.Array, idf: np.ndarray, training: TrainingConfig
) -> LanguageIdentifier:
    """Fit the weights and temperature on a collected sample, allocating weights only for buckets that occur in it."""
    languages, targets = np.unique(
        labels.to_numpy(zero_copy_only=False), return_inverse=True
    )
    held_out = np.zeros(len(targets), bool)
    for language in range(len(languages)):
        held_out[
            np.flatnonzero(targets == language)[
                training.calibrate_every - 1 :: training.calibrate_every
            ]
        ] = True
    rng = np.random.default_rng(training.seed)
    train_examples = _build_examples(
        texts.filter(~held_out), targets[~held_out], idf, rng
    )
    calibration_examples = _build_examples(
        texts.filter(held_out), targets[held_out], idf, rng
    )

    is_seen = np.zeros(N_BUCKETS, bool)
    for buckets, _, _ in train_examples:
        is_seen[buckets] = True
    seen_buckets = np.flatnonzero(is_seen)
    weights = fit_ftrl(
        _select_buckets(train_examples, seen_buckets), len(languages), training
    )
    temperature = fit_temperature(
        weights, _select_buckets(calibration_examples, seen_buckets)
    )
    nonzero_rows = np.flatnonzero(weights.any(axis=1))
    return LanguageIdentifier(
        tuple(languages),
        idf,
        seen_buckets[nonzero_rows],
        weights[nonzero_rows],
        temperature,
    )


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed IDF over all of ``docs``. Each partition emits at most one count per bucket."""

    def count_partition(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            N_BUCKETS + 1, np.int64
        )  # The last element holds the document count
        for batch in task_batches:
            counts[-1] += batch.num_rows
            for rows in batches.iter_text_slices(batch["text"]):
                counts[:-1] += np.bincount(
                    ngram_counts(batch["text"][rows])[0], minlength=N_BUCKETS
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_df = docs.select(batches.sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(N_BUCKETS + 1)
    frequencies[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed character n-grams in one slice of texts. Return per-text distinct buckets, counts and offsets.

    Letters are lowercased, each text is padded with spaces, and runs of non-letters collapse to a single space. A text
    without letters has no n-grams.
    """
    lowered = pc.utf8_lower(texts).cast(pa.string())
    code_points, offsets = batches.code_points(
        pc.binary_join_element_wise(" ", lowered, " ", "")
    )
    is_letter = batches.map_characters(code_points, pc.utf8_is_alpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    row_bits = (
        batches.offsets_to_row_indices(offsets)[keep_mask].astype(np.uint32)
        << _BUCKET_BITS
    )

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        within_text = row_bits[: len(hashes)] == row_bits[shift:]
        keys.append((row_bits[shift:] | hashes >> (32 - _BUCKET_BITS))[within_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    return (
        (unique_keys % N_BUCKETS).astype(np.int64),
        counts,
        np.searchsorted(unique_keys, row_start_keys),
    )


def tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`ngram_counts`, but return L2-normalised sublinear TF-IDF values instead of counts."""
    buckets, counts, offsets = ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    rows = batches.offsets_to_row_indices(offsets)
    return (
        buckets,
        values / np.sqrt(np.bincount(rows, values**2)).astype(np.float32).take(rows),
        offsets,
    )


def fit_ftrl(
    examples: list[Example], n_languages: int, training: TrainingConfig
) -> np.ndarray:
    """Fit per-language weights for all buckets up to the highest in ``examples``, using shuffled FTRL epochs."""
    n_buckets = 1 + max(
        (buckets.max(initial=-1) for buckets, _, _ in examples), default=-1
    )
    # As in McMahan et al., z accumulates the adjusted gradients and n the squared gradients.
    z, n = (np.zeros((n_buckets, n_languages), np.float32) for _ in range(2))

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + np.sqrt(n)) / training.alpha + training.l2
        )

    rng = np.random.default_rng(training.seed)
    for _ in range(max(training.epochs, training.min_updates // max(len(examples), 1))):
        for index in rng.permutation(len(examples)):
            buckets, values, language = examples[index]
            old_z = z.take(buckets, axis=0)
            old_n = n.take(buckets, axis=0)
            weights = compute_weights(old_z, old_n)
            error = _softmax(values @ weights)
            error[language] -= 1
            gradient = np.outer(values, error)
            n[buckets] = new_n = old_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha
            z[buckets] = old_z + gradient - sigma * weights
    # Overwrite z with the final weights, one chunk at a time.
    for start in range(0, n_buckets, _BUCKET_BATCH_SIZE):
        chunk = slice(start, start + _BUCKET_BATCH_SIZE)
        z[chunk] = compute_weights(z[chunk], n[chunk])
    return z


def fit_temperature(weights: np.ndarray, examples: list[Example]) -> float:
    """Return the temperature that minimises cross-entropy on held-out examples, or 1 if there are none.

    Labels are smoothed as in Platt scaling. Otherwise a perfectly classified set would drive the temperature to zero.
    """
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[buckets] for buckets, values, _ in examples], np.float64
    )
    smoothing = 1 / (len(examples) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(examples)), [language for _, _, language in examples]] += (
        1 - smoothing
    )
    losses = [
        -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _build_examples(
    texts: pa.Array, targets: np.ndarray, idf: np.ndarray, rng: np.random.Generator
) -> list[Example]:
    """Build examples from each full text and from a short random excerpt of it.

    Full texts alone are too easy to classify to train or calibrate the model for short inputs.
    """
    excerpts = []
    for words in map(str.split, texts.to_pylist()):
        start = rng.integers(len(words))
        excerpts.append(
            " ".join(words[start : start + 1 + rng.integers(_EXCERPT_WORDS)])
        )
    examples = []
    for source in (texts, pa.array(excerpts, pa.string())):
        for rows in batches.iter_text_slices(source):
            buckets, values, offsets = tf_idf(source[rows], idf)
            spans = zip(pairwise(offsets), targets[rows])
            examples += [
                (buckets[a:b], values[a:b], language)
                for (a, b), language in spans
                if a < b
            ]
    return examples


def _select_buckets(
    examples: list[Example], selected_buckets: np.ndarray
) -> list[Example]:
    """Restrict each example to ``selected_buckets``, reindexing them from 0."""
    bucket_index = _build_bucket_index(selected_buckets)
    reindexed = []
    for buckets, values, language in examples:
        positions = bucket_index.take(buckets)
        reindexed.append((positions[positions >= 0], values[positions >= 0], language))
    return reindexed


def _build_bucket_index(selected_buckets: np.ndarray) -> np.ndarray:
    """Map every bucket to its position in ``selected_buckets``, or -1 if it is absent."""
    bucket_index = np.full(N_BUCKETS, -1, np.int32)
    bucket_index[selected_buckets] = np.arange(len(selected_buckets))
    return bucket_index


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
