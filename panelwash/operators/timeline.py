"""Time-based operations on timestamped readings: daily and hourly resampling, gap detection and sessionization.

Rows are aggregated into time buckets before any window function runs, so a window partition holds at most one
row per bucket, regardless of how many readings a participant has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelwash.functions.evaluation import evaluated_once
from panelwash.functions.times import (
    SECONDS_PER_HOUR,
    epoch_hour,
    seconds_between,
    parse_date,
    parse_timestamp,
)
from panelwash.operators.selection import parse_keyed_readings, observed_values
from panelwash.schema import SERIES_KEY
from panelwash.skew import OrderedGroups
from panelwash.skew.tasks import repartition_by_keys
from panelwash.study import (
    VARIABLE_CATALOGUE,
    KEY_VARIABLES,
    LEVEL_VARIABLES,
    MODELLED_VARIABLES,
)

MAX_PAUSE_HOURS = 3


def column_name(variable: str) -> str:
    """Return the column name for a variable in a wide table."""
    return variable.lower().replace(".", "_")


def parse_dated_readings(readings: DataFrame) -> DataFrame:
    """Keep raw readings with a complete key and a valid timestamp, adding ``value_numeric`` and ``instant``."""
    parsed_df = parse_keyed_readings(readings).withColumn(
        "instant", evaluated_once(parse_timestamp(F.col("time")))
    )
    return parsed_df.where(F.col("instant").isNotNull())


def daily_totals(series: OrderedGroups) -> DataFrame:
    """Compute the count ``n`` and sum ``total`` of non-null values per series and ``day``, skipping undated rows."""
    value = F.col("value_numeric")
    return (
        series.with_columns(day=evaluated_once(parse_date(F.col("time"))))
        .where(value.isNotNull() & F.col("day").isNotNull())
        .aggregate("day", n=F.count("*"), total=F.sum(value))
    )


def daily_panel(
    series: OrderedGroups,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
    averaged: Sequence[str] = LEVEL_VARIABLES,
) -> DataFrame:
    """Pivot to one row per participant and day, with each variable's mean if it is in ``averaged``, else its sum."""
    variable = F.col("variable")
    total = F.col("total")
    daily_df = daily_totals(series.where(variable.isin(list(variables))))
    daily_df = daily_df.withColumn(
        "cell",
        F.when(variable.isin(list(averaged)), total / F.col("n")).otherwise(total),
    )
    pivot_cols = [
        F.max(F.when(variable == name, F.col("cell"))).alias(column_name(name))
        for name in variables
    ]
    return _group_by_participant_day(daily_df, series.n_rows).agg(*pivot_cols)


def daily_means(series: OrderedGroups, variables: Sequence[str]) -> DataFrame:
    """Build the daily panel with every variable averaged."""
    return daily_panel(series, variables, averaged=variables)


def measured_panel(
    series: OrderedGroups,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
    averaged: Sequence[str] = MODELLED_VARIABLES,
) -> DataFrame:
    """Build a panel like :func:`daily_panel`, but with nulls only where a measurement is missing.

    A summed variable with no readings on a day, such as an app that was not opened, is a true zero. It is
    null if it has readings but none of them has a numeric value.
    """
    variable = F.col("variable")
    value = F.col("value_numeric")
    daily_df = (
        series.where(variable.isin(list(variables)))
        .with_columns(day=evaluated_once(parse_date(F.col("time"))))
        .where(F.col("day").isNotNull())
        .aggregate(
            "day",
            cell=F.when(variable.isin(list(averaged)), F.avg(value)).otherwise(
                F.sum(value)
            ),
        )
    )

    def pivot_variable(name: str) -> Column:
        daily_value = F.max(F.when(variable == name, F.col("cell")))
        return (
            daily_value
            if name in averaged
            else F.when(F.some(variable == name), daily_value).otherwise(0.0)
        )

    pivot_cols = [pivot_variable(name).alias(column_name(name)) for name in variables]
    panel = _group_by_participant_day(daily_df, series.n_rows).agg(
        F.count("cell").alias("n"), *pivot_cols
    )
    return panel.where(F.col("n") > 0).drop("n")


def hourly_grid(
    series: OrderedGroups, variable: str = "activity", carry_hours: int = 3
) -> DataFrame:
    """Resample each participant-day that has a value to 24 hourly rows, with the count ``n`` and mean per hour.

    Empty hours are forward-filled from the latest hour with values, if it is at most ``carry_hours`` earlier.
    """
    value = F.col("value_numeric")
    timestamp = F.col("instant")
    hourly_df = (
        series.with_columns(instant=evaluated_once(parse_timestamp(F.col("time"))))
        .where(
            (F.col("variable") == variable) & value.isNotNull() & timestamp.isNotNull()
        )
        .aggregate(
            timestamp.cast("date").alias("day"),
            F.hour(timestamp).alias("hour"),
            n=F.count("*"),
            mean=F.avg(value),
        )
    )
    hour_stats = F.try_element_at("hours", F.col("hour"))
    fill_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("day") * 24 + F.col("hour"))
        .rangeBetween(-carry_hours, 0)
    )
    return (
        hourly_df.groupBy(*SERIES_KEY, "day")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour", F.struct("n", "mean")))
            ).alias("hours")
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumns(
            {"n": F.coalesce(hour_stats["n"], F.lit(0)), "mean": hour_stats["mean"]}
        )
        .select(
            "id",
            "day",
            "hour",
            "n",
            F.last("mean", ignorenulls=True)
            .over(fill_window)
            .alias(column_name(variable)),
        )
    )


def silent_periods(
    readings: DataFrame, variables: Sequence[str] = KEY_VARIABLES, hours: int = 24
) -> DataFrame:
    """Find gaps longer than ``hours`` between consecutive timestamped numeric values of a series.

    A key has a non-null mean if and only if one of its readings is numeric, so raw readings need not be merged.
    No such gap fits inside a time bucket of ``hours``, so only each bucket's first and last timestamp are needed.
    """
    buckets = (
        observed_values(parse_dated_readings(readings), *variables)
        .groupBy(*SERIES_KEY, _time_bucket(hours))
        .agg(F.min("instant").alias("next_seen"), F.max("instant").alias("slot_end"))
    )
    last_seen = F.lag("slot_end").over(Window.partitionBy(*SERIES_KEY).orderBy("slot"))
    gap_seconds = seconds_between(F.col("last_seen"), F.col("next_seen"))
    return (
        buckets.withColumn("last_seen", last_seen)
        .where(gap_seconds > hours * SECONDS_PER_HOUR)
        .select(
            *SERIES_KEY,
            "last_seen",
            "next_seen",
            (gap_seconds / SECONDS_PER_HOUR).alias("hours"),
        )
    )


def build_partial_sessions(
    readings: DataFrame, max_pause_hours: int = MAX_PAUSE_HOURS
) -> DataFrame:
    """Aggregate raw readings into one partial session per participant and time bucket, for :func:`merge_sessions`."""
    return (
        parse_dated_readings(readings)
        .groupBy("id", _time_bucket(max_pause_hours))
        .agg(
            F.min("instant").alias("started"),
            F.max("instant").alias("ended"),
            F.count("*").alias("n_rows"),
            F.count("value_numeric").alias("n_numbers"),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, max_pause_hours: int = MAX_PAUSE_HOURS
) -> DataFrame:
    """Merge each participant's partial or complete sessions that overlap or are at most ``max_pause_hours`` apart."""
    id_window = Window.partitionBy("id").orderBy("started", "ended")
    max_prev_end = F.max("ended").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(max_prev_end, F.col("started"))
        > max_pause_hours * SECONDS_PER_HOUR
    )
    return (
        sessions.withColumn("breaks", is_new_session)
        .withColumn("spell", F.count_if("breaks").over(id_window))
        .groupBy("id", "spell")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_numbers").alias("n_numbers"),
        )
        .drop("spell")
    )


def _group_by_participant_day(daily_df: DataFrame, n_rows: int) -> GroupedData:
    """Group up to ``n_rows`` daily aggregates in bounded-size partitions. A group has at most one row per variable."""
    return repartition_by_keys(
        daily_df.select(*SERIES_KEY, "day", "cell"), ("id", "day"), n_rows
    ).groupBy("id", "day")


def _time_bucket(hours: int) -> Column:
    return F.floor(epoch_hour(F.col("instant")) / hours).alias("slot")
