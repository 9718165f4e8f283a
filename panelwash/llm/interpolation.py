"""Numerical routines for deleted interpolation: component estimates, bucketing and mixture weight fitting.

Component 0 is uniform over the training vocabulary plus one unknown word; component k is the maximum-likelihood
k-gram estimate. A component is *defined* for a token if its context was seen in training. Undefined components get
zero weight, so every mixture is a valid probability distribution.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ORDER = 4

# Bucket id = highest defined component * BUCKETS_PER_ORDER + bit length of that component's context count.
BUCKETS_PER_ORDER = 64

_LEVELS = 16
_PRIOR_TOKENS = 2.0
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000


def estimates(
    counts: list[np.ndarray], offsets: np.ndarray, n_train_tokens: int, n_types: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability under each component (one row per component) and each token's bucket.

    ``counts[k - 1]`` holds the training count of the k-gram ending at each token. Every context is followed by exactly
    one token, so its count equals that of the (k-1)-gram ending at the previous token. The context of a document's
    first token occurs once per training document, so it has the same count as the end token.
    """
    probabilities = np.empty((len(counts) + 1, offsets[-1]))
    probabilities[0] = 1 / (n_types + 1)
    buckets = np.zeros(offsets[-1], np.int32)
    context_counts = np.full(offsets[-1], n_train_tokens)
    for length, ngram_counts in enumerate(counts, 1):
        probabilities[length] = ngram_counts / np.maximum(context_counts, 1)
        np.copyto(
            buckets,
            length * BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = counts[0][-1]
    return probabilities, buckets


def interpolate_probabilities(
    probabilities: np.ndarray, buckets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the interpolated probability of each token."""
    return sum(
        component * weight.take(buckets)
        for component, weight in zip(probabilities, weights.T)
    )


def cell_schema(order: int) -> str:
    """Return the DDL schema of the :func:`build_histogram` output."""
    return ", ".join(
        [
            "cell long",
            "n long",
            *(f"ratio_{component} double" for component in range(order + 1)),
        ]
    )


def build_histogram(probabilities: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Aggregate held-out tokens into a histogram whose size is bounded regardless of corpus size.

    Expectation-maximisation depends only on the ratios between a token's component probabilities. Each cell groups
    tokens from one bucket whose ratios to their largest component agree within a factor of two, and stores the token
    count and the sums of those ratios.
    """
    ratios = probabilities / probabilities.max(axis=0)
    cell_ids = buckets.astype(np.int64)
    for ratio in ratios:
        neg_log_ratio = -np.log2(np.maximum(ratio, 0.5 ** (_LEVELS - 1)))
        cell_ids = cell_ids * _LEVELS + np.rint(neg_log_ratio).astype(np.int64)
    unique_ids, cell_indices, counts = np.unique(
        cell_ids, return_inverse=True, return_counts=True
    )
    ratio_sums = {
        f"ratio_{component}": np.bincount(cell_indices, ratio)
        for component, ratio in enumerate(ratios)
    }
    return pa.table({"cell": unique_ids, "n": counts, **ratio_sums})


def fit_weights(histogram_df: DataFrame, order: int) -> np.ndarray:
    """Fit the component weights for each bucket from the output of :func:`build_histogram`.

    A pooled mixture is first fitted across all buckets with the same defined components. It serves as the prior for
    those buckets and as the fallback for any bucket without held-out tokens.
    """
    totals = (
        histogram_df.groupBy("cell")
        .agg(*[F.sum(name).alias(name) for name in histogram_df.columns[1:]])
        .toArrow()
    )
    cell_ids, counts, *ratio_sums = (
        column.to_numpy() for column in totals.sort_by("cell").columns
    )
    ratios = np.array(ratio_sums) / counts
    buckets = cell_ids // _LEVELS ** (order + 1)
    uniform_prior = np.tri(order + 1) / np.arange(1, order + 2)[:, None]
    pooled_weights = expectation_maximisation(
        ratios, counts, buckets // BUCKETS_PER_ORDER, uniform_prior
    )
    return expectation_maximisation(
        ratios, counts, buckets, np.repeat(pooled_weights, BUCKETS_PER_ORDER, axis=0)
    )


def expectation_maximisation(
    likelihoods: np.ndarray, counts: np.ndarray, buckets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the mixture weights that maximise the likelihood, smoothed with pseudo-counts from ``prior``."""
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        scale = counts / interpolate_probabilities(likelihoods, buckets, weights)
        expected = weights * np.transpose(
            [np.bincount(buckets, row * scale, len(prior)) for row in likelihoods]
        )
        expected += _PRIOR_TOKENS * prior
        prev_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            return weights
    raise RuntimeError(
        f"the mixture weights did not converge in {_MAX_ITERATIONS} iterations"
    )
