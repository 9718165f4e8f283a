"""Alert on incoming readings that fall outside historical IQR fences or a valid range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwash.functions.stats import is_outside_fences
from panelwash.operators.outliers import flag_range_violations, compute_iqr_fences
from panelwash.operators.selection import parse_keyed_readings
from panelwash.operators.series import merge_into_series
from panelwash.schema import READING_KEY, SERIES_KEY
from panelwash.skew.joins import skew_aware_join, store
from panelwash.sources.batch_table import BatchTable
from panelwash.sources.files import join_path
from panelwash.streaming.runner import start_foreach_batch
from panelwash.study import DEFAULT_POLICY, OutlierPolicy


def start_outlier_alerts(
    readings: DataFrame,
    path: str,
    history: DataFrame,
    every: str | None = None,
    policy: OutlierPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append an alert to ``<path>/alerts`` for each outlier reading, deduplicated by ``src_order``.

    The first run computes the IQR fences from the raw readings in ``history`` and stores them in ``<path>/fences``.
    Restarts reuse them. Each micro-batch reads only the fences for its series and the alerts in its ``src_order`` range.
    """
    fences_table = BatchTable(
        history.sparkSession, join_path(path, "fences"), key=SERIES_KEY
    )
    if not fences_table.version:
        fences_df = compute_iqr_fences(
            merge_into_series(history, policy.fenced), policy.k
        )
        fences_table.apply(
            fences_df.select(*SERIES_KEY, "lower", "upper").dropna(), "history"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table = BatchTable(batch_df.sparkSession, join_path(path, "alerts"))
        flagged_df = flag_range_violations(
            parse_keyed_readings(batch_df), policy.ranges
        )
        alerts_df = (
            skew_aware_join(
                flagged_df, store(fences_table.lookup(flagged_df)), SERIES_KEY, "left"
            )
            .withColumn(
                "is_iqr_outlier",
                is_outside_fences(
                    F.col("value_numeric"), F.col("lower"), F.col("upper")
                ),
            )
            .where(F.col("is_iqr_outlier") | F.col("is_range_violation"))
            .select(
                "src_order",
                *READING_KEY,
                "value_numeric",
                "is_iqr_outlier",
                "is_range_violation",
            )
            .dropDuplicates(["src_order"])
        )
        if alerts_table.version:
            min_src_order, max_src_order = map(
                F.lit, batch_df.agg(F.min("src_order"), F.max("src_order")).first()
            )
            existing_alerts_df = alerts_table.read().where(
                F.col("src_order").between(min_src_order, max_src_order)
            )
            alerts_df = alerts_df.join(existing_alerts_df, "src_order", "left_anti")
        alerts_table.apply(alerts_df, batch_id)

    return start_foreach_batch(readings, path, process_batch, every)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return all alerts raised so far."""
    return BatchTable(spark, join_path(path, "alerts")).read()
