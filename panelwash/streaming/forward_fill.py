"""Streaming forward fill that imputes missing or invalid values as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwash.functions.cells import is_out_of_range
from panelwash.operators.selection import parse_keyed_readings
from panelwash.schema import READING_KEY, SERIES_KEY
from panelwash.skew import OrderedGroups, last_before
from panelwash.sources.batch_table import BatchTable
from panelwash.sources.files import join_path
from panelwash.streaming.runner import (
    validate_batch_order,
    start_foreach_batch,
    union_with_state,
)
from panelwash.study import VALID_RANGES, Ranges


def start_forward_fill(
    readings: DataFrame,
    path: str,
    every: str | None = None,
    ranges: Ranges = VALID_RANGES,
) -> StreamingQuery:
    """Append readings to ``<path>/filled``, forward-filling missing or invalid values within each series.

    Micro-batches must arrive in ascending ``src_order``; an out-of-order batch fails the query. Values are filled in
    arrival order rather than by event time, so output rows are never updated. ``<path>/last_good`` stores the last
    valid value of each series between batches.
    """
    numeric_value = F.col("value_numeric")
    valid_value = F.when(
        ~is_out_of_range(F.col("variable"), numeric_value, ranges), numeric_value
    ).alias("good")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table = BatchTable(batch_df.sparkSession, join_path(path, "filled"))
        state_table = BatchTable(
            batch_df.sparkSession, join_path(path, "last_good"), key=SERIES_KEY
        )
        if state_table.has_applied(batch_id):
            return
        commit_metadata = validate_batch_order(batch_df, state_table)
        combined_df = union_with_state(
            parse_keyed_readings(batch_df).select(
                "src_order", *READING_KEY, valid_value
            ),
            state_table,
        )
        # Commit the output before the state, so a replay after a failure between the two still reads the old state.
        output_table.apply(_forward_fill_batch(combined_df), batch_id)
        state_table.apply(
            _get_last_valid_values(combined_df), batch_id, **commit_metadata
        )

    return start_foreach_batch(readings, path, process_batch, every)


def _forward_fill_batch(combined_df: DataFrame) -> DataFrame:
    """Forward-fill the batch rows and drop the state rows, which are identified by a null ``time``."""
    valid_value = F.col("good")
    filled_value = F.coalesce(valid_value, "earlier")
    return (
        OrderedGroups.of(combined_df, SERIES_KEY, ["src_order"])
        .scan(earlier=last_before(valid_value))
        .where(F.col("time").isNotNull())
        .with_columns(
            value_numeric=filled_value,
            is_filled=valid_value.isNull() & filled_value.isNotNull(),
        )
        .select("src_order", *READING_KEY, "value_numeric", "is_filled")
    )


def _get_last_valid_values(combined_df: DataFrame) -> DataFrame:
    return (
        combined_df.where(F.col("good").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("src_order").alias("src_order"),
            F.max_by("good", "src_order").alias("good"),
        )
    )


def read_filled(spark: SparkSession, path: str) -> DataFrame:
    """Return the forward-filled readings, with ``is_filled`` flagging imputed values."""
    return BatchTable(spark, join_path(path, "filled")).read()
