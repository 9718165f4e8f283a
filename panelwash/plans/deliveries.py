"""Apply late-arriving batches to the tables built from the initial export.

Late readings have a ``batch_no`` and their own ``src_order``. Delivery is at-least-once, so rows that match on
every column, including ``src_order``, are deduplicated. The tables track which batches have been applied, so these
jobs are idempotent and can be rerun at any time with the same or additional batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.operators.drift import delivery_drift
from panelwash.plans.incremental import CleanedTable, MergedTable
from panelwash.schema import (
    MERGED_COLUMNS,
    RAW_COLUMNS,
    require_columns,
    require_raw_columns,
)
from panelwash.sources.batch_table import BatchTable
from panelwash.sources.files import join_path
from panelwash.sources.scratch import discarding_intermediates
from panelwash.sources.tables import save_table
from panelwash.study import DEFAULT_POLICY, OutlierPolicy

_EXPORT_BATCH = "export"


@discarding_intermediates()
def report_drift(readings: DataFrame, late: DataFrame, output: str) -> DataFrame:
    """Write each batch's drift from the initial export to ``<output>/drift`` and return it. No batch is applied."""
    return save_table(delivery_drift(readings, late), join_path(output, "drift"))


def upsert_deliveries(readings: DataFrame, late: DataFrame, path: str) -> DataFrame:
    """Upsert pending batches one at a time into the merged table at ``path`` and return the table.

    ``n_numbers`` counts the numeric values in each mean, and ``last_batch`` is the latest batch containing the key.
    """
    table = MergedTable(readings.sparkSession, path)
    readings, late = _unify_source_order(readings, late)
    table.add(readings, _EXPORT_BATCH)
    for batch_no in _get_pending_batches(table, late):
        table.add(_select_batch_readings(late, [batch_no]), batch_no)
    return table.read().select(
        *MERGED_COLUMNS, "n_numbers", F.col("last_order.batch_no").alias("last_batch")
    )


def reclean_after_deliveries(
    readings: DataFrame,
    late: DataFrame,
    path: str,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the cleaned table at ``path`` and return all rows of the series affected by late batches.

    All pending batches are applied together, so each affected series is recomputed only once.
    """
    table = CleanedTable(readings.sparkSession, path, method, policy)
    readings, late = _unify_source_order(readings, late)
    table.add(readings, _EXPORT_BATCH)
    pending_batches = _get_pending_batches(table, late)
    table.add(_select_batch_readings(late, pending_batches), *pending_batches)
    return table.series_revised_after(version=1)


def _get_pending_batches(table: BatchTable, late: DataFrame) -> list[int]:
    batches = sorted(
        row.batch_no for row in late.select("batch_no").distinct().collect()
    )
    return [batch_no for batch_no in batches if not table.has_applied(batch_no)]


def _select_batch_readings(late: DataFrame, batches: list[int]) -> DataFrame:
    return (
        late.where(F.col("batch_no").isin(batches))
        .select("src_order", *RAW_COLUMNS)
        .distinct()
    )


def _unify_source_order(
    readings: DataFrame, late: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Convert ``src_order`` to a common struct that orders rows across batches. Export rows (null batch) sort first."""
    require_raw_columns(readings)
    require_columns(late, ("batch_no", "src_order", *RAW_COLUMNS))

    def build_sort_key(
        batch_no: Column, export_order: Column, delivery_order: Column
    ) -> Column:
        return F.struct(
            batch_no.cast(late.schema["batch_no"].dataType).alias("batch_no"),
            export_order.cast(readings.schema.toNullable()["src_order"].dataType).alias(
                "in_export"
            ),
            delivery_order.cast(late.schema.toNullable()["src_order"].dataType).alias(
                "in_deliveries"
            ),
        )

    src_order, null = F.col("src_order"), F.lit(None)
    return (
        readings.withColumn("src_order", build_sort_key(null, src_order, null)),
        late.withColumn(
            "src_order", build_sort_key(F.col("batch_no"), null, src_order)
        ),
    )
