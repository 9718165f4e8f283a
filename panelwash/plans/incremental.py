"""Persistent merged and cleaned tables that support incremental updates.

Both store each key's partial aggregates alongside its result, so an incremental update matches a full recompute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.operators.duplicates import (
    to_partial_aggregates,
    merge_partial_aggregates,
)
from panelwash.operators.fill import validate_fill_method, impute
from panelwash.operators.outliers import mask_outliers
from panelwash.operators.series import TIME_ORDER, numeric_order, with_time_order
from panelwash.schema import READING_KEY, SERIES_KEY, get_numeric_time_type
from panelwash.skew.joins import skew_aware_join, store
from panelwash.skew.ranges import RangeLayout, merge_in_order
from panelwash.sources.batch_table import IS_NEW, BatchTable
from panelwash.sources.scratch import discarding_intermediates, materialize
from panelwash.study import DEFAULT_POLICY, OutlierPolicy

_STORED_KEY = (*SERIES_KEY, "time")
_AGGREGATE_COLUMNS = (
    "total",
    "scaled_total",
    "n_numbers",
    "n_rows",
    "value",
    "value_order",
    "value_numeric",
    IS_NEW,
    "touched",
)


class MergedTable(BatchTable):
    """Merged readings, stored by series, with partial aggregates and each key's latest ``src_order`` as ``last_order``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, key=_STORED_KEY)

    @discarding_intermediates()
    def add(self, readings: DataFrame, *batches: object) -> None:
        """Upsert batches of raw readings. Replaying already applied batches is a no-op."""
        if self.has_applied(*batches):
            return
        partial_aggs = to_partial_aggregates(
            readings, F.col("src_order").alias("last_order"), F.lit(True).alias(IS_NEW)
        )
        if self.version:
            # Nearly all existing rows from the lookup share the batch's keys, so its range layout fits them too.
            batch = store(partial_aggs)
            layout = RangeLayout.of(batch.rows, SERIES_KEY, ["time"], batch.n_rows)
            existing_df = self.lookup(batch, exact=False)
            # Series split across partitions need an extra pass; materialize to avoid repeating the table lookup.
            partial_aggs = _union_with_stored(
                batch.rows,
                existing_df if layout.cuts is None else materialize(existing_df),
            )
        else:
            layout = RangeLayout.of(
                partial_aggs, SERIES_KEY, ["time"], readings.count()
            )
        merge_fn = _make_merge_fn(F.max("last_order").alias("last_order"))
        merged_df = merge_in_order(
            partial_aggs,
            layout,
            merge=merge_fn,
            results=(*_AGGREGATE_COLUMNS, "last_order"),
        )
        self.commit(
            self.write(merged_df.where("touched").drop("touched"), is_sorted=True),
            *batches,
        )


class CleanedTable(BatchTable):
    """Cleaned readings, stored by series, with their partial aggregates.

    ``revision`` is the table version that last changed a row. ``old_value_numeric`` is the row's previous cleaned
    value, and ``is_new`` marks rows inserted in that revision. The method and policy are fixed by the first batch
    and other settings are rejected, since unaffected series would still reflect the original ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        method: str = "ffill",
        policy: OutlierPolicy = DEFAULT_POLICY,
    ):
        validate_fill_method(method)
        super().__init__(spark, path, key=_STORED_KEY)
        self._method, self._policy = method, policy

    @discarding_intermediates()
    def add(self, readings: DataFrame, *batches: object) -> None:
        """Recompute the series affected by the raw readings and upsert the changed rows.

        Series are recomputed from their merged values, so a value previously masked as an outlier may be restored.
        """
        settings = f"{self._method}, {self._policy.describe()}"
        if self.notes.get("settings", settings) != settings:
            raise ValueError(
                f"the table was cleaned with other settings: {self.notes['settings']}"
            )
        if self.has_applied(*batches):
            return
        time_type = self.notes.get("time_type", get_numeric_time_type(readings))
        partial_aggs = to_partial_aggregates(
            readings,
            F.lit(None).cast("double").alias("cleaned"),
            F.lit(True).alias(IS_NEW),
        )
        if self.version:
            affected_keys = store(partial_aggs.select(*SERIES_KEY).distinct())
            existing_df = self.lookup(affected_keys, SERIES_KEY).withColumn(
                "cleaned", F.col("value_numeric")
            )
            affected_series = store(_union_with_stored(partial_aggs, existing_df))
            partial_aggs = affected_series.rows
            n_rows = affected_series.n_rows
        else:
            n_rows = readings.count()

        sortable_df, order_by = with_time_order(partial_aggs, numeric_order(time_type))
        cleaned_df = merge_in_order(
            sortable_df,
            RangeLayout.of(sortable_df, SERIES_KEY, order_by, n_rows),
            merge=_make_merge_fn(F.max("cleaned").alias("old_value_numeric")),
            revise=lambda series: impute(
                mask_outliers(series, self._policy), self._method
            ),
            results=(*_AGGREGATE_COLUMNS, "old_value_numeric"),
        )
        changed_df = cleaned_df.where(
            F.col("touched")
            | ~F.col("value_numeric").eqNullSafe(F.col("old_value_numeric"))
        )
        updates_df = changed_df.withColumn("revision", F.lit(self.version + 1)).drop(
            "touched", TIME_ORDER
        )
        self.commit(
            self.write(updates_df, is_sorted=True),
            *batches,
            settings=settings,
            time_type=time_type,
        )

    def series_revised_after(self, version: int) -> DataFrame:
        """Return all rows of series recomputed after ``version``, with values before and after their latest revision."""
        df = self.read()
        latest_revisions = (
            df.where(F.col("revision") > version)
            .groupBy(*SERIES_KEY)
            .agg(F.max("revision").alias("latest"))
        )
        is_changed = F.col("revision") == F.col("latest")
        previous_value = F.when(is_changed, F.col("old_value_numeric")).otherwise(
            F.col("value_numeric")
        )
        change_columns = previous_value.alias("old_value_numeric"), (
            is_changed & F.col(IS_NEW)
        ).alias(IS_NEW)
        return skew_aware_join(df, store(latest_revisions), SERIES_KEY).select(
            *READING_KEY, "value_numeric", *change_columns
        )


def _union_with_stored(partial_aggs: DataFrame, existing_df: DataFrame) -> DataFrame:
    return partial_aggs.unionByName(
        existing_df.withColumn(IS_NEW, F.lit(False)).select(*partial_aggs.columns)
    )


def _make_merge_fn(history: Column) -> Callable[..., DataFrame]:
    """Return a function that merges new and stored partial aggregates, flagging keys as ``is_new`` and ``touched``."""
    change_flags = F.every(IS_NEW).alias(IS_NEW), F.some(IS_NEW).alias("touched")
    return lambda df, by, *extra_aggs: merge_partial_aggregates(
        df, history, *change_flags, *extra_aggs, by=by
    )
