"""Deduplication of readings that share an id, time and variable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key
from panelwash.functions.evaluation import evaluated_once
from panelwash.functions.stats import OVERFLOW_SCALE, finite_mean
from panelwash.functions.times import parse_timestamp_to_second
from panelwash.operators.selection import parse_keyed_readings
from panelwash.schema import (
    READING_KEY,
    MERGED_COLUMNS,
    SERIES_KEY,
    require_raw_columns,
)

# Aggregating a string forces sort-based aggregation. Readings arrive roughly in time order, so this key sorts fastest.
_TIME_FIRST_KEY = ("time", *SERIES_KEY)


def merge_duplicates(readings: DataFrame) -> DataFrame:
    """Return one row per id, time and variable, with the mean numeric value and the first non-missing raw value.

    Keys are compared as exact strings, and rows with an incomplete key are dropped. The raw value may be invalid even
    if the mean is valid. ``src_order`` determines the first value, so the result is independent of physical row order.
    """
    require_raw_columns(readings)
    return merge_readings(readings).select(*MERGED_COLUMNS)


def merge_readings(
    readings: DataFrame, by: Sequence[str] = _TIME_FIRST_KEY, *further: Column
) -> DataFrame:
    """Merge raw readings grouped on ``by``, adding the row count and the ``value_order`` of the first raw value."""
    return (
        parse_keyed_readings(readings)
        .withColumn("value_order", _value_order())
        .groupBy(*by)
        .agg(
            overflow_safe_mean().alias("value_numeric"),
            F.min_by("value", "value_order").alias("value"),
            F.min("value_order").alias("value_order"),
            F.count("*").alias("n_rows"),
            *further,
        )
    )


def overflow_safe_mean() -> Column:
    """Return an aggregate expression for the mean of ``value_numeric`` that stays finite even if the sum overflows."""
    value = F.col("value_numeric")
    return finite_mean(F.sum(value), F.sum(value * OVERFLOW_SCALE), F.count(value))


def _value_order() -> Column:
    return F.when(F.isnotnull("value"), F.col("src_order"))


def to_partial_aggregates(
    readings: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Convert each raw reading with a complete key to a single-row partial aggregate.

    A partial aggregate holds the state needed for incremental merges: the sum (``total``) and count of numeric
    values, the row count, and the first raw value with its arrival order.
    """
    require_raw_columns(readings)
    value = F.col("value_numeric")
    return parse_keyed_readings(readings).select(
        *READING_KEY,
        value.alias("total"),
        (value * OVERFLOW_SCALE).alias("scaled_total"),
        value.isNotNull().cast("long").alias("n_numbers"),
        F.lit(1).cast("long").alias("n_rows"),
        "value",
        _value_order().alias("value_order"),
        *extra_columns,
    )


def merge_partial_aggregates(
    partial_aggregates: DataFrame, *further: Column, by: Sequence[str] = _TIME_FIRST_KEY
) -> DataFrame:
    """Merge partial aggregates to one per key, adding the mean as ``value_numeric`` and any ``further`` aggregates."""
    return (
        partial_aggregates.groupBy(*by)
        .agg(
            F.sum("total").alias("total"),
            F.sum("scaled_total").alias("scaled_total"),
            F.sum("n_numbers").alias("n_numbers"),
            F.sum("n_rows").alias("n_rows"),
            F.min_by("value", "value_order").alias("value"),
            F.min("value_order").alias("value_order"),
            *further,
        )
        .withColumn(
            "value_numeric",
            finite_mean(*map(F.col, ("total", "scaled_total", "n_numbers"))),
        )
    )


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Return a one-row summary of how many rows deduplication removes, and how many of those have an incomplete key."""
    has_key = F.col("keyed")
    key_counts = (
        readings.withColumn("keyed", has_full_key())
        .groupBy(
            has_key, *[F.when(has_key, F.col(name)).alias(name) for name in READING_KEY]
        )
        .count()
    )
    rows_in = F.coalesce(F.sum("count"), F.lit(0))
    rows_out = F.count_if(has_key)
    return key_counts.agg(
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("rows_removed"),
        F.coalesce(F.sum(F.when(~has_key, F.col("count"))), F.lit(0)).alias(
            "null_key_rows"
        ),
    )


def duplicate_conflicts(readings: DataFrame) -> DataFrame:
    """Return the keys whose duplicates have conflicting numeric values, which merging would silently average."""
    value = F.col("value_numeric")
    return (
        parse_keyed_readings(readings)
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(value).alias("n_numbers"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            overflow_safe_mean().alias("mean"),
        )
        .where(F.col("min") < F.col("max"))
    )


def merge_by_instant(readings: DataFrame) -> DataFrame:
    """Merge readings with a valid timestamp per series and whole second, regardless of timestamp format."""
    require_raw_columns(readings)
    timestamped_df = readings.withColumn(
        "ts", evaluated_once(parse_timestamp_to_second(F.col("time")))
    ).where(F.col("ts").isNotNull())
    # Each second has a limited number of string representations, so the set is bounded; a distinct count would shuffle twice.
    merged_df = merge_readings(
        timestamped_df,
        ("ts", *SERIES_KEY),
        F.size(F.collect_set("time")).cast("long").alias("n_labels"),
    )
    return merged_df.select(
        *SERIES_KEY, "ts", "n_rows", "n_labels", "value_numeric", "value"
    )
