"""Data profiling reports: shape, distinct keys, time ranges and missing values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key
from panelwash.functions.times import SECONDS_PER_HOUR, parse_duration_seconds
from panelwash.operators.selection import filter_variables
from panelwash.schema import SERIES_KEY, quote_identifier
from panelwash.skew import exact_quantiles
from panelwash.sources.scratch import checkpoint, materialize
from panelwash.study import VARIABLE_CATALOGUE

# Sentinel id for the table-level row of ``time_range``. It cannot collide with a real id: empty strings are missing.
WHOLE_TABLE_ID = ""


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, plus the table's shape, in a single pass."""
    return _build_column_report(
        df, df.dtypes, F.count("*"), lambda name: F.count(quote_identifier(name))
    )


def build_basic_reports(merged_df: DataFrame) -> dict[str, DataFrame]:
    """Build the ``columns``, ``keys`` and ``time_range`` reports from one per-series aggregation of merged readings."""
    seconds = F.col("seconds")
    series_stats = materialize(
        merged_df.withColumn("seconds", parse_duration_seconds(F.col("time")))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.struct(
                *[
                    F.count(quote_identifier(name)).alias(name)
                    for name in merged_df.columns
                ]
            ).alias("n_non_null"),
            F.min(seconds).alias("low"),
            F.max(seconds).alias("high"),
            F.count_if(seconds.isNull()).alias("n_unparsed"),
        )
    )
    id_ranges = series_stats.groupBy("id").agg(*_time_range_aggregates())

    def count_non_null(name: str) -> Column:
        return F.zeroifnull(F.sum(F.col("n_non_null")[name]))

    column_report = _build_column_report(
        series_stats, merged_df.dtypes, F.zeroifnull(F.sum("n_rows")), count_non_null
    )
    return {
        "columns": column_report,
        "keys": _build_key_report(series_stats),
        "time_range": _build_range_report(id_ranges),
    }


def _build_column_report(
    df: DataFrame,
    dtypes: list[tuple[str, str]],
    n_rows: Column,
    count_non_null: Callable[[str], Column],
) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("dtype"),
            count_non_null(name).alias("n_non_null"),
        )
        for name, dtype in dtypes
    ]
    counts = df.agg(F.array(*column_stats).alias("columns"), n_rows.alias("n_rows"))
    return counts.select(
        F.inline("columns"), "n_rows", F.lit(len(column_stats)).alias("n_columns")
    )


def distinct_keys(readings: DataFrame) -> DataFrame:
    """List the distinct ids and variables of readings with a complete key, with each column's exact distinct count."""
    return _build_key_report(readings.where(has_full_key()))


def _build_key_report(df: DataFrame) -> DataFrame:
    keys = df.unpivot([], list(SERIES_KEY), "column_name", "key_value").distinct()
    distinct_counts = keys.groupBy("column_name").agg(F.count("*").alias("n_distinct"))
    return keys.join(F.broadcast(distinct_counts), "column_name")


def time_range(readings: DataFrame) -> DataFrame:
    """Return the min and max clock time in seconds, per id and for the whole table (id ``WHOLE_TABLE_ID``).

    A range is null if any of its time labels cannot be parsed as a clock time. ``n_unparsed`` counts the
    distinct keys with such a label.
    """
    seconds = F.col("seconds")
    id_ranges = (
        readings.where(has_full_key())
        .withColumn("seconds", parse_duration_seconds(F.col("time")))
        .groupBy("id")
        .agg(
            F.min(seconds).alias("low"),
            F.max(seconds).alias("high"),
            F.count_distinct(
                F.when(seconds.isNull(), F.struct("time", "variable"))
            ).alias("n_unparsed"),
        )
    )
    return _build_range_report(id_ranges)


def _time_range_aggregates() -> list[Column]:
    n_unparsed = F.zeroifnull(F.sum("n_unparsed")).alias("n_unparsed")
    return [F.min("low").alias("low"), F.max("high").alias("high"), n_unparsed]


def _build_range_report(id_ranges: DataFrame) -> DataFrame:
    overall_range = id_ranges.agg(F.lit(WHOLE_TABLE_ID), *_time_range_aggregates())
    all_parsed = F.col("n_unparsed") == 0
    return id_ranges.union(overall_range).select(
        "id",
        F.when(all_parsed, F.col("low")).alias("min_seconds"),
        F.when(all_parsed, F.col("high")).alias("max_seconds"),
        "n_unparsed",
    )


def missing_count(merged_df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the null count of ``value_numeric``."""
    return merged_df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value_numeric").isNull()).alias("n_missing"),
    )


def completeness_check(cleaned_df: DataFrame) -> DataFrame:
    """Return a single row with the remaining null count of ``value_numeric`` and an ``is_complete`` flag."""
    return missing_count(cleaned_df).select(
        "n_missing", (F.col("n_missing") == 0).alias("is_complete")
    )


def time_of_day_profile(
    merged_df: DataFrame, variables: Sequence[str] = VARIABLE_CATALOGUE
) -> DataFrame:
    """Compute counts, mean and exact median per variable and hour of day, skipping labels that are not clock times."""
    keys = ["variable", "hour"]
    value = F.col("value_numeric")
    hour = (
        F.floor(parse_duration_seconds(F.col("time")) / SECONDS_PER_HOUR) % 24
    ).cast("int")
    with_hour_df = filter_variables(merged_df, variables).select(
        "variable", hour.alias("hour"), "id", value
    )
    with_hour_df = checkpoint(with_hour_df.where(F.col("hour").isNotNull()))
    hourly_stats = with_hour_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.count_distinct("id").alias("n_ids"),
        F.avg(value).alias("mean"),
    )
    return hourly_stats.join(
        exact_quantiles(with_hour_df, keys, value, {"median": 0.5}), keys, "left"
    )
