"""Incremental updates of the merged and cleaned tables from a stream of raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelwash.operators.fill import validate_fill_method
from panelwash.plans.incremental import CleanedTable, MergedTable
from panelwash.schema import MERGED_COLUMNS
from panelwash.streaming.runner import start_foreach_batch
from panelwash.study import DEFAULT_POLICY, OutlierPolicy


def start_merging(
    readings: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the merged table, merging duplicate keys however late they arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        MergedTable(batch_df.sparkSession, path).add(batch_df, batch_id)

    return start_foreach_batch(readings, path, process_batch, every)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Return the current merged readings, each with its source row count."""
    return MergedTable(spark, path).read().select(*MERGED_COLUMNS, "n_rows")


def start_cleaning(
    readings: DataFrame,
    path: str,
    every: str | None = None,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Recompute the series affected by each micro-batch, since new rows change their IQR bounds and fill values."""
    validate_fill_method(method)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        CleanedTable(batch_df.sparkSession, path, method, policy).add(
            batch_df, batch_id
        )

    return start_foreach_batch(readings, path, process_batch, every)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Return the cleaned readings, equivalent to a single batch run over all readings processed so far."""
    return CleanedTable(spark, path).read().select(*MERGED_COLUMNS)
