"""Mergeable quantile sketches of non-negative values, stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts a group's values in geometrically growing buckets, so every quantile is accurate to within
``RELATIVE_ERROR``. For values up to a billion, a group needs at most about 2,000 rows regardless of its size.
Merging sums the counts, so a sketch never depends on the order or partitioning of its input.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values below about 2e-9 share this bucket and are reported as zero.
ZERO_BUCKET = -1000


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of ``keys``, ``bucket`` and count ``n``. Null values are skipped."""
    bucket = F.greatest(F.ceil(F.ln(value_col) / math.log(GROWTH)), F.lit(ZERO_BUCKET))
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, to roll up finer-grained groups or combine a union of ingestion batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and one approximate quantile column per entry in ``probabilities``.

    The quantile for probability ``p`` is the value at zero-based rank ``floor(p * (n - 1))``.
    """
    window = Window.partitionBy(*keys)
    cumulative = sketches.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("bucket")),
            "all": F.sum("n").over(window),
        }
    )
    bucket_value = F.when(
        F.col("bucket") > ZERO_BUCKET, 2 * F.pow(F.lit(GROWTH), "bucket") / (GROWTH + 1)
    ).otherwise(0.0)
    quantile_cols = [
        F.min(
            F.when(F.col("through") > probability * (F.col("all") - 1), bucket_value)
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
