"""Importance resampling (Xie et al., 2023) to select documents that resemble a target corpus.

Each corpus is represented by its word n-gram counts over a fixed number of hash buckets. A bucket's *log ratio*
compares its smoothed frequencies in the two corpora, and a document's *weight* is the mean log ratio of its features,
looked up in a single array. Adding Gumbel noise and taking the top scores samples without replacement, in proportion
to the exponential of the weight. Ranks come from a distributed radix sort. Log ratios, weights and scores are
fixed-point integers (thousandths, rounded down), so results do not depend on summation order.

Texts are scanned twice and never shuffled. Only the bucket counts are collected to the driver.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null or empty text has no
features and weight 0, and long texts are not truncated. Ties go to the smaller id. A null id gets the same noise as an
empty id and sorts last in ties. Duplicate rows are each counted and get equal scores and consecutive ranks. An empty
target is treated as uniform over the buckets. Empty input returns no rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm import batches, radix_sort
from panelwash.llm.row_keys import filter_by_keys, row_key
from panelwash.skew.joins import store

SCALE = 1000

# Lookup table that lowercases word bytes and maps all other bytes to a space.
_WORD_BYTES = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    Features are n-grams of up to ``max_ngram`` words. ``percent`` is the percentage to sample from the documents that
    have at least ``min_words`` words.
    """

    max_ngram: int = 1
    n_buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self) -> None:
        if (
            self.max_ngram < 1
            or not 1 <= self.n_buckets <= 2**22
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                "max_ngram must be positive, n_buckets from 1 to 2**22, and percent from 0 to 100"
            )


def rank_documents(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and 1-based ``rank`` (null if unsampled)."""
    return _score_and_rank(docs, target, settings).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def filter_sampled(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the sampled rows of ``docs``. If a row is sampled, all of its duplicates are kept too."""
    sampled_keys = store(
        _score_and_rank(docs, target, settings)
        .where(F.isnotnull("rank"))
        .select("row_key")
    )
    return filter_by_keys(docs, row_key("text"), sampled_keys, "left_semi")


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Return each bucket's scaled log frequency ratio of ``target`` to ``docs`` text, with add-one smoothing."""
    doc_counts, target_counts = (
        _count_buckets(corpus, settings) + 1.0 for corpus in (docs, target)
    )
    return np.floor(
        SCALE
        * np.log(target_counts * doc_counts.sum() / (doc_counts * target_counts.sum()))
    ).astype(np.int64)


def _score_and_rank(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig
) -> DataFrame:
    log_ratios = compute_bucket_log_ratios(docs, target, settings)
    weighted_df = docs.select(
        "doc_id",
        row_key("text"),
        batches.expand_struct(_importance_weights("text", log_ratios, settings)),
    )
    scored_df = store(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(settings.seed))
    ).rows

    is_eligible = F.col("n_words") >= settings.min_words
    sample_size = scored_df.where(is_eligible).count() * settings.percent // 100
    ranked_df = radix_sort.with_rank(
        scored_df.where(is_eligible), [radix_sort.descending("score"), F.col("doc_id")]
    )
    eligible_df = ranked_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return eligible_df.unionByName(
        scored_df.where(~is_eligible), allowMissingColumns=True
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and ``doc_id``, so that task retries are deterministic."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _count_buckets(corpus: DataFrame, settings: ResamplingConfig) -> np.ndarray:
    def count_partition(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.n_buckets, np.int64)
        for batch in task_batches:
            for rows in batches.iter_text_slices(batch["text"]):
                for buckets, _ in _extract_ngram_features(
                    batch["text"][rows], settings
                ):
                    counts += np.bincount(buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_df = corpus.select(batches.sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(settings.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _importance_weights(
    text_col: str, log_ratios: np.ndarray, settings: ResamplingConfig
) -> Column:
    def compute_weights(texts: pa.Array) -> pa.Array:
        features = list(_extract_ngram_features(texts, settings))
        counts = [np.diff(offsets) for _, offsets in features]
        total = sum(
            np.diff(batches.sizes_to_offsets(log_ratios.take(buckets))[offsets])
            for buckets, offsets in features
        )
        columns = {
            "n_words": counts[0],
            "n_features": sum(counts),
            "weight": total // np.maximum(sum(counts), 1),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return batches.map_texts(
        text_col, compute_weights, "n_words long, n_features long, weight long"
    )


def _extract_ngram_features(
    texts: pa.Array, settings: ResamplingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of all n-grams in text order and the per-text offsets."""
    data, byte_offsets = batches.unpack(texts)
    tokens = pc.ascii_split_whitespace(
        batches.pack(_WORD_BYTES.take(data), byte_offsets).view(pa.string())
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    word_rows = tokens.value_parent_indices().filter(is_word).to_numpy()
    for length in range(1, settings.max_ngram + 1):
        ngrams, ngram_rows = words, word_rows
        if length > 1:
            starts = np.flatnonzero(word_rows[: 1 - length] == word_rows[length - 1 :])
            ngrams = pc.binary_join_element_wise(
                *[words.take(starts + step) for step in range(length)], " "
            )
            ngram_rows = word_rows[starts]
        encoded = ngrams.view(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        buckets = (hashes % settings.n_buckets).take(encoded.indices.to_numpy())
        yield buckets, np.searchsorted(ngram_rows, np.arange(len(texts) + 1))
