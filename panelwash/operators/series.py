"""Grouping and sorting readings into series. A series is the rows of one id and variable, ordered by time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key
from panelwash.operators.duplicates import merge_readings
from panelwash.operators.selection import filter_variables
from panelwash.schema import (
    MERGED_COLUMNS,
    RAW_COLUMNS,
    SERIES_KEY,
    get_numeric_time_type,
    require_raw_columns,
)
from panelwash.skew import OrderedGroups
from panelwash.skew.ranges import MAX_PARTITIONS, RangeLayout, merge_in_order
from panelwash.skew.tasks import choose_task_count, fits_one_task

TimeOrder = Callable[[Column], Column]

TIME_ORDER = "time_order"


def merge_into_series(
    readings: DataFrame,
    variables: Sequence[str] | None = None,
    time_order: TimeOrder | None = None,
    further: Sequence[Column] = (),
) -> OrderedGroups:
    """Merge duplicate raw readings and group them into series in the same shuffle, optionally filtering by variable.

    The output has the merged columns and ``n_rows``, the number of readings merged. Time labels sort as strings,
    unless they were numeric in the source or ``time_order`` (e.g. ``times.clock_order``) maps them to a sort key.
    ``further`` lists additional aggregates to compute over the raw readings of each key.
    """
    df, order_cols = _select_raw_with_time_order(readings, time_order)
    df = df if variables is None else filter_variables(df, variables)
    return OrderedGroups.of(
        df,
        SERIES_KEY,
        order_cols,
        lambda raw_df, keys: merge_readings(raw_df, keys, *further),
    )


def as_series(merged_df: DataFrame) -> OrderedGroups:
    """Group a materialized table of merged readings into series."""
    df, order_cols = with_time_order(merged_df)
    return OrderedGroups.of(df, SERIES_KEY, order_cols)


def sort_series(readings: DataFrame) -> DataFrame:
    """Globally sort a materialized table of readings by id, variable and time."""
    df, order_cols = with_time_order(readings)
    return (
        _repartition_by_range(df, (*SERIES_KEY, *order_cols))
        .sortWithinPartitions(*SERIES_KEY, *order_cols)
        .drop(TIME_ORDER)
    )


def merge_and_sort(
    readings: DataFrame,
    transform: Callable[[OrderedGroups], OrderedGroups] = lambda series: series,
    time_order: TimeOrder | None = None,
    keep: Sequence[str] = (),
    further: Sequence[Column] = (),
    n_readings: int | None = None,
) -> DataFrame:
    """Merge duplicate raw readings, apply ``transform`` to each series' values, and sort by id, variable and time.

    A single sample of the keys detects oversized series and sets the range partition boundaries. The readings are
    then scanned once more, and the merge, transform and sort share one shuffle. ``keep`` names extra columns to return
    after the merged ones, and may include any of the ``further`` aggregates over the raw readings of each key. Passing
    ``n_readings``, even as an estimate, avoids a count.
    """
    df, order_cols = _select_raw_with_time_order(readings, time_order)
    df = df.where(has_full_key())
    sorted_df = merge_in_order(
        df,
        RangeLayout.of(
            df,
            SERIES_KEY,
            order_cols,
            readings.count() if n_readings is None else n_readings,
        ),
        merge=lambda raw_df, keys, *passthrough_aggs: merge_readings(
            raw_df, keys, *further, *passthrough_aggs
        ),
        revise=transform,
        results=("value_numeric", "value", *keep),
        final_order=order_cols if time_order is None else ("time",),
    )
    return sorted_df.select(*MERGED_COLUMNS, *keep)


def with_time_order(
    df: DataFrame, time_order: TimeOrder | None = None
) -> tuple[DataFrame, tuple[str, ...]]:
    """Add a time sort key if one is needed, and return the DataFrame with the names of its ordering columns."""
    time_order = time_order or numeric_order(get_numeric_time_type(df))
    if time_order is None:
        return df, ("time",)
    return df.withColumn(TIME_ORDER, time_order(F.col("time"))), (TIME_ORDER, "time")


def numeric_order(time_type: str | None) -> TimeOrder | None:
    """Return a sort key function that casts time labels to the given numeric type, or ``None`` if no type is given."""
    return None if time_type is None else lambda label: label.try_cast(time_type)


def _select_raw_with_time_order(
    readings: DataFrame, time_order: TimeOrder | None
) -> tuple[DataFrame, tuple[str, ...]]:
    require_raw_columns(readings)
    return with_time_order(readings.select("src_order", *RAW_COLUMNS), time_order)


def _repartition_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not fits_one_task(n_rows := df.count()):
        return df.repartitionByRange(
            min(choose_task_count(df.sparkSession, n_rows), MAX_PARTITIONS), *columns
        )
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_PARTITIONS:
        return df.repartitionByRange(MAX_PARTITIONS, *columns)
    return df.repartitionByRange(*columns)
