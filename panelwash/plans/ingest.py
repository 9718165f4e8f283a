"""Ingestion jobs that load, validate, merge and export raw readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelwash.operators.sequence import merge_and_index_readings
from panelwash.operators.series import merge_and_sort
from panelwash.operators.validation import (
    explode_validation_errors,
    with_validation_errors,
)
from panelwash.schema import DEFAULT_NAMES, ColumnNames, require_raw_columns
from panelwash.sources.csv_exports import CsvExports
from panelwash.sources.csv_output import write_readings
from panelwash.sources.files import FileSystems, join_path
from panelwash.sources.scratch import discarding_intermediates
from panelwash.sources.tables import save_table, create_small_table

log = logging.getLogger(__name__)


def load_csv(
    spark: SparkSession,
    source: str,
    output: str,
    column_names: ColumnNames = DEFAULT_NAMES,
    time_type: str | None = None,
) -> CsvExports:
    """Parse a CSV file or directory tree. Write rejected files and records to ``<output>/quarantine`` and log counts."""
    if FileSystems(spark).contains(source, output):
        raise ValueError(
            "the output lies inside the input folder, where the next run would read it as exports"
        )
    exports = CsvExports.read(spark, source, column_names, time_type)
    path = join_path(output, "quarantine")
    counts = exports.counts
    save_table(exports.rejects(), path)
    n_files = {
        "bad_header": counts.n_headers - counts.n_usable_headers,
        "empty_file": exports.n_empty_files,
    }
    for reason, n_records in (counts.n_rejected | {"empty_file": 0}).items():
        if n_files.get(reason):
            log.warning(
                "rejected %d record(s) of %d file(s) as %s; see %s",
                n_records,
                n_files[reason],
                reason,
                path,
            )
        elif n_records:
            log.warning("rejected %d record(s) as %s; see %s", n_records, reason, path)
    return exports


def validate_readings(readings: DataFrame, output: str) -> DataFrame:
    """Split raw readings into accepted and rejected rows in a single pass, and return all validation errors.

    Rows are written unchanged, with their ``problems``, to ``<output>/validated``, partitioned by ``rejected``.
    Rows with an incomplete key are rejected; cleaning would drop them silently.
    """
    require_raw_columns(readings)
    return explode_validation_errors(
        save_table(
            with_validation_errors(readings),
            join_path(output, "validated"),
            partition_by=["rejected"],
        )
    )


@discarding_intermediates()
def ingest_readings(readings: DataFrame, output: str) -> DataFrame:
    """Write the merged and indexed readings to ``<output>/merged`` and return that table.

    ``<output>/ingest_report`` records how many rows were read, kept and removed.
    """
    merged_df = save_table(
        merge_and_index_readings(readings), join_path(output, "merged")
    )
    n_read = readings.count()
    n_kept = merged_df.count()
    counts = (n_read, n_kept, n_read - n_kept)
    report_df = create_small_table(
        readings.sparkSession,
        [counts],
        "rows_read bigint, rows_kept bigint, rows_removed bigint",
    )
    save_table(report_df, join_path(output, "ingest_report"))
    log.info(
        "read %d rows, kept %d, removed %d as repeats or without a full key", *counts
    )
    return merged_df


@discarding_intermediates()
def export_sorted_series(readings: DataFrame, output: str) -> str:
    """Write the merged readings as CSV files sorted by id, variable and time, and return their directory path."""
    path = join_path(output, "series")
    write_readings(merge_and_sort(readings), path)
    return path
