"""Streaming monitors for a running study: daily data quality, per-series status and phone recording sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwash.operators.selection import filter_variables
from panelwash.operators.timeline import (
    MAX_PAUSE_HOURS,
    parse_dated_readings,
    merge_sessions,
    build_partial_sessions,
)
from panelwash.schema import SERIES_KEY
from panelwash.skew import OrderedGroups, max_before
from panelwash.sources.batch_table import BatchTable
from panelwash.sources.scratch import materialize
from panelwash.streaming.runner import (
    validate_batch_order,
    start_foreach_batch,
    union_with_state,
)
from panelwash.study import VARIABLE_CATALOGUE

_DAILY_QUALITY_KEYS = ("day", "variable")


def start_daily_quality(
    readings: DataFrame,
    path: str,
    every: str | None = None,
    variables: Sequence[str] = VARIABLE_CATALOGUE,
) -> StreamingQuery:
    """Maintain row, missing and non-numeric counts and value statistics per variable and measurement day.

    There is only one row per calendar day and listed variable, so Spark's built-in aggregation state is sufficient.
    """
    raw_value = F.col("value")
    numeric_value = F.col("value_numeric")
    summary_df = (
        parse_dated_readings(filter_variables(readings, variables))
        .groupBy(F.col("instant").cast("date").alias("day"), "variable")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(raw_value.isNull()).alias("n_missing"),
            F.count_if(raw_value.isNotNull() & numeric_value.isNull()).alias("n_junk"),
            F.avg(numeric_value).alias("mean"),
            F.min(numeric_value).alias("min"),
            F.max(numeric_value).alias("max"),
        )
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be computed, or the aggregation state would not advance.
        BatchTable(updates_df.sparkSession, path, key=_DAILY_QUALITY_KEYS).apply(
            materialize(updates_df), batch_id
        )

    return start_foreach_batch(summary_df, path, process_batch, every)


def read_daily_quality(spark: SparkSession, path: str) -> DataFrame:
    """Return the daily data quality metrics for all readings processed so far."""
    return BatchTable(spark, path, key=_DAILY_QUALITY_KEYS).read()


def start_series_status(
    readings: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest numeric value and the count of out-of-order readings for each series.

    Micro-batches must arrive in ascending ``src_order``; an out-of-order batch fails the query. The stored status of
    a series is unioned with the batch as an extra row, which sorts first because its ``src_order`` is null.
    """
    event_time = F.col("instant")
    numeric_value = F.col("value_numeric")
    latest = F.when(
        numeric_value.isNotNull(),
        F.struct(event_time, "src_order", "time", numeric_value),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = BatchTable(batch_df.sparkSession, path, key=SERIES_KEY)
        if table.has_applied(batch_id):
            return
        commit_metadata = validate_batch_order(batch_df, table)
        parsed_df = parse_dated_readings(batch_df).select(
            *SERIES_KEY,
            "src_order",
            event_time,
            F.lit(1).cast("long").alias("n_rows"),
            F.lit(0).cast("long").alias("n_out_of_order"),
            latest.alias("latest"),
        )
        status_df = (
            OrderedGroups.of(
                union_with_state(parsed_df, table), SERIES_KEY, ["src_order"]
            )
            .scan(reached=max_before(event_time))
            .aggregate(
                instant=F.max(event_time),
                n_rows=F.sum("n_rows"),
                n_out_of_order=F.sum("n_out_of_order")
                + F.count_if(event_time < F.col("reached")),
                latest=F.max("latest"),
            )
        )
        table.apply(status_df, batch_id, **commit_metadata)

    return start_foreach_batch(readings, path, process_batch, every)


def read_series_status(spark: SparkSession, path: str) -> DataFrame:
    """Return one status row for each series seen so far."""
    latest_cols = F.col("latest.time").alias("latest_time"), F.col(
        "latest.value_numeric"
    ).alias("latest_value")
    return (
        BatchTable(spark, path, key=SERIES_KEY)
        .read()
        .select(*SERIES_KEY, "n_rows", "n_out_of_order", *latest_cols)
    )


def start_recording_spells(
    readings: DataFrame,
    path: str,
    every: str | None = None,
    max_pause_hours: int = MAX_PAUSE_HOURS,
) -> StreamingQuery:
    """Sessionize each phone's readings incrementally, merging sessions when a late reading closes the gap."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = BatchTable(batch_df.sparkSession, path, key=["id"])
        sessions_df = build_partial_sessions(batch_df, max_pause_hours)
        if table.version:
            sessions_df = sessions_df.unionByName(table.lookup(batch_df))
        table.apply(merge_sessions(sessions_df, max_pause_hours), batch_id)

    return start_foreach_batch(readings, path, process_batch, every)


def read_recording_spells(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per recording session, with its start and end timestamps and its counts."""
    return BatchTable(spark, path, key=["id"]).read()
