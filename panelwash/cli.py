"""Command-line interface: ``python -m panelwash JOB --input PATH --output FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from panelwash.functions.cells import NUMBER_TYPES
from panelwash.functions.times import clock_order
from panelwash.operators.fill import FILL_METHODS
from panelwash.plans import (
    change_log,
    cleaning,
    deliveries,
    full_run,
    ingest,
    modelling,
    profiling,
    typed,
)
from panelwash.plans.resumable import ResumableCleaning
from panelwash.schema import DEFAULT_NAMES, ColumnNames
from panelwash.session import build_session
from panelwash.sources.files import FileSystems, join_path
from panelwash.sources.tables import read_parquet_readings
from panelwash.streaming import alerts, csv_ingest, forward_fill, monitoring, tables
from panelwash.streaming.runner import stream_readings
from panelwash.study import (
    DEFAULT_POLICY,
    IQR_MULTIPLIER,
    IQR_ONLY_POLICY,
    OutlierPolicy,
)

Job = Callable[[DataFrame, argparse.Namespace], DataFrame | None]

_MAX_ROWS_SHOWN = 200

# Streaming jobs whose only input is a stream of readings.
_SIMPLE_STREAM_JOBS = {
    "merged": tables.start_merging,
    "forward-fill": forward_fill.start_forward_fill,
    "daily-quality": monitoring.start_daily_quality,
    "series-status": monitoring.start_series_status,
    "recording-spells": monitoring.start_recording_spells,
}


def _run(readings: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Profile and clean in a single run, and show the audit counts."""
    return full_run.profile_and_clean(
        readings, options.output, options.method, _policy(options), options.time_order
    )


def _clean(readings: DataFrame, options: argparse.Namespace) -> None:
    """Merge duplicates, set outliers to null, fill missing values and write CSV."""
    job = (
        change_log.run_logged_cleaning if options.log_changes else cleaning.run_cleaning
    )
    job(readings, options.output, options.method, _policy(options), options.time_order)


def _clean_typed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a Parquet table and write Parquet, preserving the names and types of the id, time and variable columns."""
    df = spark.read.parquet(options.input)
    names = ColumnNames(*options.columns)
    typed.run_typed_cleaning(
        df, names, options.output, options.method, _policy(options, IQR_ONLY_POLICY)
    )


def _clean_with_checkpoints(readings: DataFrame, options: argparse.Namespace) -> None:
    """Clean in checkpointed work units; rerun after an interruption to process only the remaining units."""
    job = ResumableCleaning(
        readings.sparkSession,
        options.output,
        options.units,
        options.method,
        _policy(options),
    )
    job.run(readings)


def _clean_by_rules(readings: DataFrame, options: argparse.Namespace) -> None:
    """Clean using the valid ranges, outlier fences and fill methods from a rules table."""
    cleaning.run_rule_cleaning(
        readings, readings.sparkSession.read.parquet(options.rules), options.output
    )


def _profile(readings: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Write the exploratory profile and show its summary metrics."""
    return profiling.run_profile(readings, options.output).orderBy(
        "section", "item", "metric"
    )


def _validate(readings: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Split readings into accepted and rejected, and show counts by problem type."""
    return (
        ingest.validate_readings(readings, options.output)
        .groupBy("problem")
        .count()
        .orderBy("problem")
    )


def _ingest(readings: DataFrame, options: argparse.Namespace) -> None:
    """Write the deduplicated and numbered readings table."""
    ingest.ingest_readings(readings, options.output)


def _export(readings: DataFrame, options: argparse.Namespace) -> None:
    """Export the deduplicated readings as CSV, sorted by series."""
    ingest.export_sorted_series(readings, options.output)


def _drift(readings: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Measure drift between late-arriving batches and the export, and show the largest distances first."""
    drift = deliveries.report_drift(
        readings, readings.sparkSession.read.parquet(options.late), options.output
    )
    return drift.orderBy(drift["distance"].desc(), "batch_no", "variable")


def _update(readings: DataFrame, options: argparse.Namespace) -> None:
    """Upsert late-arriving readings into the merged table and update the cleaned table."""
    late_df = readings.sparkSession.read.parquet(options.late)
    merged_path = join_path(options.output, "merged_table")
    cleaned_path = join_path(options.output, "cleaned_table")
    deliveries.upsert_deliveries(readings, late_df, merged_path)
    deliveries.reclean_after_deliveries(
        readings, late_df, cleaned_path, options.method, _policy(options)
    )


def _forecast(readings: DataFrame, options: argparse.Namespace) -> None:
    """Forecast held-out daily mood values and compare against a last-observation-carried-forward baseline."""
    modelling.run_forecast(readings, options.output)


def _run_multiple_imputation(
    readings: DataFrame, options: argparse.Namespace
) -> DataFrame:
    """Run multiple imputation on the daily panel and show the pooled means."""
    return modelling.run_multiple_imputation(readings, options.output).orderBy(
        "variable"
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table from a landing directory of Parquet readings (CSV files for csv-ingest)."""
    path = join_path(options.output, options.table)
    if options.table == "csv-ingest":
        csv_ingest.start_csv_ingest(
            spark, options.input, path, options.every
        ).awaitTermination()
        return

    readings = stream_readings(spark, options.input)
    if options.table == "cleaned":
        query = tables.start_cleaning(
            readings, path, options.every, options.method, _policy(options)
        )
    elif options.table == "alerts":
        if options.history is None:
            raise ValueError(
                "alerts need --history, the readings from which to learn the fences"
            )
        history = read_parquet_readings(spark, options.history)
        query = alerts.start_outlier_alerts(
            readings, path, history, options.every, _policy(options)
        )
    else:
        query = _SIMPLE_STREAM_JOBS[options.table](readings, path, options.every)
    query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input",
        required=True,
        help="a CSV file, a folder tree of them, or a Parquet table",
    )
    common.add_argument(
        "--output", required=True, help="the folder that receives the job's subfolders"
    )
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )

    columns = argparse.ArgumentParser(add_help=False)
    columns.add_argument(
        "--columns",
        nargs=4,
        default=DEFAULT_NAMES,
        metavar=("ID", "TIME", "VARIABLE", "VALUE"),
    )

    source = argparse.ArgumentParser(add_help=False, parents=[columns])
    source.add_argument(
        "--format",
        choices=("csv", "parquet"),
        help="default: csv, unless named *.parquet",
    )
    source.add_argument(
        "--time-type",
        choices=NUMBER_TYPES,
        help="read the times of CSV files as numbers, not as text",
    )

    late_data = argparse.ArgumentParser(add_help=False)
    late_data.add_argument(
        "--late", required=True, help="a Parquet table of late readings"
    )

    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "--method", choices=FILL_METHODS, default="ffill", help="how to fill gaps"
    )
    settings.add_argument(
        "--fence-width",
        type=float,
        default=IQR_MULTIPLIER,
        help="in interquartile ranges",
    )
    settings.add_argument(
        "--fenced",
        nargs="*",
        metavar="VARIABLE",
        help="default: the catalogue; clean-typed: all",
    )
    settings.add_argument(
        "--range",
        nargs=3,
        action="append",
        default=[],
        metavar=("VARIABLE", "LOW", "HIGH"),
    )

    ordering = argparse.ArgumentParser(add_help=False)
    ordering.add_argument(
        "--clock-order",
        dest="time_order",
        action="store_const",
        const=clock_order,
        help="order series by time of day",
    )

    parser = argparse.ArgumentParser(
        prog="panelwash", description="Profile and clean long-format panel data."
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            name,
            parents=[common, source, *parents],
            help=job.__doc__,
            description=job.__doc__,
        )
        command.set_defaults(
            job=lambda spark, options: job(_load_readings(spark, options), options)
        )
        return command

    add_job("run", _run, settings, ordering)
    clean = add_job("clean", _clean, settings, ordering)
    clean.add_argument(
        "--log-changes", action="store_true", help="also save one row per change"
    )
    add_job("clean-resumably", _clean_with_checkpoints, settings).add_argument(
        "--units", type=int, default=16
    )
    add_job("clean-by-rules", _clean_by_rules).add_argument(
        "--rules", required=True, help="a Parquet rules table"
    )
    add_job("profile", _profile)
    add_job("validate", _validate)
    add_job("ingest", _ingest)
    add_job("export", _export)
    add_job("drift", _drift, late_data)
    add_job("update", _update, settings, late_data)
    add_job("forecast", _forecast)
    add_job("multiple-imputation", _run_multiple_imputation)

    doc = _clean_typed.__doc__
    clean_typed = jobs.add_parser(
        "clean-typed", parents=[common, columns, settings], help=doc, description=doc
    )
    clean_typed.set_defaults(job=_clean_typed)

    stream = jobs.add_parser(
        "stream",
        parents=[common, settings],
        help=_stream.__doc__,
        description=_stream.__doc__,
    )
    stream.add_argument(
        "table", choices=["csv-ingest", "cleaned", "alerts", *_SIMPLE_STREAM_JOBS]
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up and stop",
    )
    stream.add_argument(
        "--history", help="for alerts, a Parquet table of earlier readings"
    )
    stream.set_defaults(job=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid input, print an error message and exit with status 2."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelwash").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        if FileSystems(spark).contains(options.output, options.input):
            raise ValueError(
                "the input lies inside the output folder, where a job could replace it"
            )
        summary = options.job(spark, options)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    if summary is not None:
        summary.show(_MAX_ROWS_SHOWN, truncate=False)


def _load_readings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    names = ColumnNames(*options.columns)
    if options.format == "parquet" or (
        options.format is None and options.input.rstrip("/").endswith(".parquet")
    ):
        if options.time_type:
            raise ValueError(
                "--time-type is for CSV input; a Parquet table brings its own types"
            )
        return read_parquet_readings(spark, options.input, names)
    exports = ingest.load_csv(
        spark, options.input, options.output, names, options.time_type
    )
    exports.require_usable_file()
    return exports.readings()


def _policy(
    options: argparse.Namespace, defaults: OutlierPolicy = DEFAULT_POLICY
) -> OutlierPolicy:
    ranges = {
        variable: (float(low), float(high)) for variable, low, high in options.range
    }
    iqr_variables = defaults.fenced if options.fenced is None else tuple(options.fenced)
    return OutlierPolicy(
        iqr_variables, options.fence_width, {**defaults.ranges, **ranges}
    )
