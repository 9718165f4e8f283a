"""Run-length analysis: missing-value gaps, stuck sensors and per-series quality metrics.

A long series can have nearly as many runs as rows, so runs are measured with an ordered scan instead of a group-by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import TOLERANCE
from panelwash.operators.outliers import flag_outliers, value_unless_outlier
from panelwash.skew import OrderedGroups, count_before, first_after, last_before
from panelwash.study import DEFAULT_POLICY, OutlierPolicy


def gap_runs(series: OrderedGroups) -> DataFrame:
    """Return one row per run of missing values, with its length, adjacent values and ``kind``."""
    value, prev_value, next_value = map(F.col, ("value_numeric", "before", "after"))
    is_missing = value.isNull()
    gap_kind = (
        F.when(prev_value.isNotNull() & next_value.isNotNull(), "interior")
        .when(next_value.isNotNull(), "leading")
        .when(prev_value.isNotNull(), "trailing")
        .otherwise("whole")
    )
    gaps = series.scan(
        position=count_before(is_missing),
        before=last_before(value),
        after=first_after(value),
        previous_missing=last_before(is_missing),
        next_missing=first_after(is_missing),
    ).where(is_missing)
    return _find_run_ends(
        gaps, F.col("previous_missing"), F.col("next_missing")
    ).select(
        *series.keys,
        F.col("opening.time").alias("first_time"),
        F.col("time").alias("last_time"),
        F.col("length").alias("n_rows"),
        gap_kind.alias("kind"),
        prev_value.alias("value_before"),
        next_value.alias("value_after"),
    )


def stuck_value_runs(series: OrderedGroups, min_length: int = 5) -> DataFrame:
    """Return one row per run of at least ``min_length`` equal values. Nulls are skipped and do not break a run."""
    value = F.col("value_numeric")
    has_value = value.isNotNull()
    rows = series.where(has_value).scan(
        position=count_before(has_value),
        before=last_before(value),
        after=first_after(value),
    )
    runs = _find_run_ends(
        rows,
        *[
            F.abs(value - F.col(neighbour)) <= TOLERANCE
            for neighbour in ("before", "after")
        ],
    )
    return runs.where(F.col("length") >= min_length).select(
        *series.keys,
        F.col("opening.time").alias("first_time"),
        F.col("time").alias("last_time"),
        F.col("length").alias("n_values"),
        F.col("opening.value_numeric").alias("value_numeric"),
    )


def series_quality(
    series: OrderedGroups, policy: OutlierPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise the duplicates, nulls, outliers and longest unusable run of each series from ``merge_into_series``."""
    is_usable = value_unless_outlier().isNotNull()
    position = F.col("position")
    running_gap_length = F.when(is_usable, 0).otherwise(
        position - F.coalesce("last_usable", F.lit(-1))
    )
    return (
        flag_outliers(series, policy)
        .with_position("position")
        .scan(last_usable=last_before(F.when(is_usable, position)))
        .aggregate(
            n_raw=F.sum("n_rows"),
            n_rows=F.count("*"),
            n_missing=F.count_if(F.col("value_numeric").isNull()),
            n_outliers=F.count_if("is_outlier"),
            longest_gap=F.max(running_gap_length),
            usable_share=F.count_if(is_usable) / F.count("*"),
        )
    )


def _find_run_ends(
    series: OrderedGroups, same_run_as_prev: Column, same_run_as_next: Column
) -> OrderedGroups:
    """Return the last row of each run, with the run's ``length`` and its first row as the struct ``opening``.

    Rows must be numbered by ``position``. A false or null ``same_run_as_*`` condition marks a run boundary.
    """
    is_start, is_end = (
        ~F.coalesce(same_run, F.lit(False))
        for same_run in (same_run_as_prev, same_run_as_next)
    )
    start_row = F.when(is_start, F.struct("position", "time", "value_numeric"))
    return (
        series.scan(opening=last_before(start_row))
        .where(is_end)
        .with_columns(opening=F.coalesce(start_row, "opening"))
        .with_columns(length=F.col("position") - F.col("opening.position") + 1)
    )
