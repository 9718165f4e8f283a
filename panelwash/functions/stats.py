"""Outlier fences, quantiles of sorted arrays and deterministic random numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences up to this size are treated as floating-point error, for example from averaging duplicates.
TOLERANCE = 1e-9

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Scaling by this power of two is exact, and lets the largest doubles be summed and squared without overflow.
OVERFLOW_SCALE = 2.0**-600


def finite_mean(total: Column, scaled_total: Column, count: Column) -> Column:
    """Return ``total / count``. On overflow, use ``scaled_total``, the sum of the values times ``OVERFLOW_SCALE``."""
    fallback_mean = F.try_divide(scaled_total, count) / OVERFLOW_SCALE
    return F.when(F.abs(total) < math.inf, F.try_divide(total, count)).otherwise(
        fallback_mean
    )


def tukey_fences(q1: Column, q3: Column, k: Column | float) -> tuple[Column, Column]:
    """Return Tukey's lower and upper fences.

    Both are null when the IQR is effectively zero, since every change in an otherwise constant series would be
    flagged as an outlier.
    """
    iqr = q3 - q1
    margin = F.when(iqr > TOLERANCE, iqr * k)
    return q1 - margin, q3 + margin


def is_outside_fences(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether a value is beyond a fence by more than ``TOLERANCE``. Ignores null fences; never returns null."""
    return F.coalesce(
        (value < lower - TOLERANCE) | (value > upper + TOLERANCE), F.lit(False)
    )


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a non-null value to ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return start + (end - start) * fraction


def sorted_quantile(values: Column, probability: float) -> Column:
    """Return the quantile of a sorted array, interpolated at position ``(n - 1) * probability``, or null if empty."""
    return value_at(values, (F.size(values) - 1) * probability)


def value_at(values: Column, position: Column) -> Column:
    """Return the linearly interpolated value of an array at a fractional, 0-based position."""
    lower_index = F.floor(position).cast("int")
    upper_index = F.ceil(position).cast("int")
    return interpolate(
        F.get(values, lower_index), F.get(values, upper_index), position - lower_index
    )


def hashed_uniform(*seed_cols: Column) -> Column:
    """Sample uniformly from (0, 1) by hashing ``seed_cols``, so that task retries produce the same value."""
    return (F.shiftrightunsigned(F.xxhash64(*seed_cols), 12) + 0.5) / float(2**52)


def hashed_normal(*seed_cols: Column) -> Column:
    """Sample from the standard normal distribution by hashing ``seed_cols`` (Box-Muller transform)."""
    radius = F.sqrt(-2 * F.log(hashed_uniform(*seed_cols, F.lit("radius"))))
    return radius * F.cos(2 * math.pi * hashed_uniform(*seed_cols, F.lit("angle")))
