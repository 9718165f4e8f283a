"""End-to-end pipeline: profile and clean raw input, then write CSV output and audit counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.operators.fill import (
    FILL_METHODS,
    validate_fill_method,
    with_fill_candidates,
    imputed_column,
)
from panelwash.operators.fill_quality import missing_counts_by_method
from panelwash.operators.outliers import flag_outliers, value_unless_outlier
from panelwash.operators.series import TimeOrder, merge_into_series, sort_series
from panelwash.plans.cleaning import save_cleaned
from panelwash.plans.ingest import load_csv
from panelwash.plans.profiling import write_profile
from panelwash.schema import READING_KEY, MERGED_COLUMNS
from panelwash.sources.files import join_path
from panelwash.sources.scratch import discarding_intermediates, materialize
from panelwash.sources.tables import save_table, create_small_table
from panelwash.study import DEFAULT_POLICY, OutlierPolicy

log = logging.getLogger(__name__)


@discarding_intermediates()
def profile_and_clean_csv(
    spark: SparkSession,
    source: str,
    output: str,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
    require_usable_file: bool = True,
    time_type: str | None = None,
) -> DataFrame:
    """Run :func:`profile_and_clean` on a CSV file or directory, optionally parsing times as numeric ``time_type``.

    If no file is usable, the job fails and leaves previous results in place, unless ``require_usable_file`` is false.
    """
    validate_fill_method(method)
    exports = load_csv(spark, source, output, time_type=time_type)
    if require_usable_file:
        exports.require_usable_file()
    return profile_and_clean(exports.readings(), output, method, policy)


@discarding_intermediates()
def profile_and_clean(
    readings: DataFrame,
    output: str,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
    time_order: TimeOrder | None = None,
) -> DataFrame:
    """Write ``profile``, ``cleaned`` and ``audit`` under ``output`` and return the single-row audit table.

    One pass over the series materializes each value after merging, outlier masking and imputation by both methods.
    The profile, the method comparison and the cleaned output all read from that intermediate table.
    """
    validate_fill_method(method)
    flagged = flag_outliers(merge_into_series(readings, time_order=time_order), policy)
    masked = flagged.with_columns(
        merged=F.col("value_numeric"), value_numeric=value_unless_outlier()
    )
    imputed_columns = map(imputed_column, FILL_METHODS)
    stages_df = _materialize_stages(
        with_fill_candidates(masked).select(
            *MERGED_COLUMNS, "n_rows", "merged", "is_outlier", *imputed_columns
        )
    )

    def select_stage(value_column: str, *extra_columns: str) -> DataFrame:
        return stages_df.select(
            *READING_KEY,
            F.col(value_column).alias("value_numeric"),
            "value",
            *extra_columns,
        )

    write_profile(select_stage("merged"), output)
    result = save_cleaned(
        sort_series(select_stage(imputed_column(method), "n_rows", "is_outlier")),
        output,
    )

    rows_in = readings.count()
    counts = stages_df.agg(
        F.sum("n_rows").alias("keyed_rows"),
        F.count_if(F.col("merged").isNull()).alias("missing_merged"),
        F.count_if("is_outlier").alias("n_outliers"),
        *missing_counts_by_method(),
    )
    counts = counts.first().asDict()
    audit = {
        "rows_in": rows_in,
        "null_key_rows": rows_in - (counts.pop("keyed_rows") or 0),
        "rows_out": result.n_rows,
        "rows_removed": rows_in - result.n_rows,
        **counts,
        "n_missing": result.n_missing,
    }
    log.info("audit: %s", audit)
    schema = ", ".join(f"{name} bigint" for name in audit) + ", is_complete boolean"
    row = (*audit.values(), result.n_missing == 0)
    return save_table(
        create_small_table(readings.sparkSession, [row], schema),
        join_path(output, "audit"),
    )


def _materialize_stages(stages_df: DataFrame) -> DataFrame:
    """Materialize the stages sparsely: store unchanged values once, and imputed values only for null rows."""
    numeric_value = F.col("value_numeric")
    imputed_columns = [imputed_column(method) for method in FILL_METHODS]
    sparse_df = stages_df.withColumns(
        {name: F.when(numeric_value.isNull(), F.col(name)) for name in imputed_columns}
    ).drop("value_numeric")
    return (
        materialize(sparse_df, compression="zstd")
        .withColumn("value_numeric", F.when(~F.col("is_outlier"), F.col("merged")))
        .withColumns(
            {name: F.coalesce(numeric_value, name) for name in imputed_columns}
        )
    )
