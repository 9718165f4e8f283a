"""Approximate queries that trade a documented error for speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwash.operators import distribution, sketches
from panelwash.queries import inputs
from panelwash.study import VARIABLE_CATALOGUE


def approx_describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per catalogue variable, with a percentile rank error of at most 0.1%."""
    return sketches.approx_describe_variables(inputs.load_merged(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct participants, keys and raw values per variable."""
    return sketches.approx_distinct_keys(inputs.load_raw(spark, data_dir))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences and outlier counts per catalogue series, with a quartile rank error of at most 0.5%."""
    return sketches.approx_iqr_fences(
        inputs.load_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


def approx_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate per catalogue variable, with an error of at most 1% of its peak density."""
    return distribution.approx_kde(inputs.load_merged(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw values with a frequency of at least 0.2% within a catalogue variable."""
    return sketches.approx_frequent_values(inputs.load_raw(spark, data_dir))
