"""Single-pass approximate statistics from mergeable sketches. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key, is_present
from panelwash.functions.stats import QUARTILES, tukey_fences, is_outside_fences
from panelwash.operators.selection import filter_variables
from panelwash.skew import OrderedGroups
from panelwash.study import VARIABLE_CATALOGUE, IQR_MULTIPLIER

_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_describe_variables(
    merged_df: DataFrame,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact moments, min and max per variable, and percentiles within a relative error of ``rank_error``."""
    value = F.col("value_numeric")
    percentiles = F.percentile_approx(
        value, list(_PERCENTILES.values()), _accuracy_for_rank_error(rank_error)
    )
    return (
        filter_variables(merged_df, variables)
        .groupBy("variable")
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
            F.max(value).alias("max"),
        )
    )


def approx_iqr_fences(
    series: OrderedGroups, k: float = IQR_MULTIPLIER, rank_error: float = 0.005
) -> DataFrame:
    """Estimate Tukey fences for each series with a non-null value, and count the values outside them exactly."""
    value = F.col("value_numeric")
    quartiles = F.col("estimates")
    lower, upper = tukey_fences(quartiles[0], quartiles[1], k)
    return (
        series.where(value.isNotNull())
        .with_totals(
            estimates=F.percentile_approx(
                value, list(QUARTILES.values()), _accuracy_for_rank_error(rank_error)
            )
        )
        .aggregate(
            n=F.count("*"),
            q1=F.first(quartiles[0]),
            q3=F.first(quartiles[1]),
            lower=F.first(lower),
            upper=F.first(upper),
            n_outliers=F.count_if(is_outside_fences(value, lower, upper)),
        )
    )


def approx_distinct_keys(readings: DataFrame) -> DataFrame:
    """Count raw rows and estimate the distinct ids, keys and raw values per variable, without merging duplicates."""

    def estimate_distinct(hash_col: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(hash_col, _HLL_PRECISION))

    return (
        readings.where(has_full_key())
        .groupBy("variable")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct(F.xxhash64("id")).alias("n_ids"),
            estimate_distinct(F.xxhash64("id", "time")).alias("n_keys"),
            estimate_distinct(F.when(is_present("value"), F.xxhash64("value"))).alias(
                "n_values"
            ),
        )
    )


def approx_frequent_values(
    readings: DataFrame,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
    share: float = 0.002,
) -> DataFrame:
    """Find each variable's most frequent raw values, which helps to detect error codes and placeholders.

    Every value with a relative frequency of at least ``share`` within its variable is returned, and none below
    ``share / 2``. The frequent-items sketch is sized to keep the frequency error under ``share / 4``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    top_values = F.call_function(
        "approx_top_k", F.col("value"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        filter_variables(readings, variables)
        .where(has_full_key() & is_present("value"))
        .groupBy("variable")
        .agg(top_values.alias("top"), F.count("*").alias("n_total"))
        .select("variable", F.inline("top").alias("value", "n"), "n_total")
        .where(F.col("n") >= 0.75 * share * F.col("n_total"))
    )


def _accuracy_for_rank_error(rank_error: float) -> int:
    """Convert a rank error to Spark's accuracy parameter, with a 2x safety margin for merging sketches."""
    return math.ceil(2 / rank_error)
