"""Cleaning job: parse, merge duplicates, mask outliers, impute missing values and write the result."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelwash.operators.fill import validate_fill_method, impute
from panelwash.operators.outliers import (
    flag_outliers,
    mask_outliers,
    value_unless_outlier,
)
from panelwash.operators.rules import clean_by_rules, unknown_fill_methods
from panelwash.operators.series import TimeOrder, merge_and_sort, merge_into_series
from panelwash.plans.ingest import load_csv
from panelwash.schema import MERGED_COLUMNS, get_numeric_time_type
from panelwash.skew import OrderedGroups
from panelwash.sources.csv_output import read_saved_csv, write_readings
from panelwash.sources.files import join_path
from panelwash.sources.scratch import discarding_intermediates
from panelwash.sources.tables import save_table
from panelwash.study import DEFAULT_POLICY, OutlierPolicy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedOutput:
    """A saved cleaning result: its ``path``, the ``rows`` read back from it, and the cleaning metrics.

    ``n_duplicates`` counts readings merged into another with the same key, ``n_outliers`` counts values set to
    null as outliers, and ``n_missing`` counts rows whose numeric value is still null.
    """

    path: str
    rows: DataFrame
    n_rows: int
    n_duplicates: int
    n_outliers: int
    n_missing: int


def clean(
    readings: DataFrame,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
    time_order: TimeOrder | None = None,
) -> DataFrame:
    """Return one row per key, with outliers masked and missing values imputed in ``value_numeric``.

    ``value`` keeps the first raw string. For series that fit in a single task, all steps share one shuffle.
    """
    validate_fill_method(method)
    series = merge_into_series(readings, time_order=time_order)
    return impute(mask_outliers(series, policy), method).select(*MERGED_COLUMNS)


def blank_and_fill(
    series: OrderedGroups, method: str, policy: OutlierPolicy
) -> OrderedGroups:
    """Mask outliers and impute missing values in ``value_numeric``. ``is_outlier`` flags the masked values."""
    return impute(
        flag_outliers(series, policy).with_columns(
            value_numeric=value_unless_outlier()
        ),
        method,
    )


def observe_cleaning_metrics(cleaned_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows, duplicates, outliers and missing values during the write."""
    observation = Observation()
    metrics = [
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.sum(F.col("n_rows") - 1)).alias("n_duplicates"),
        F.count_if("is_outlier").alias("n_outliers"),
        F.count_if(F.col("value_numeric").isNull()).alias("n_missing"),
    ]
    return cleaned_df.observe(observation, *metrics), observation


def log_cleaning_metrics(
    path: str, saved_df: DataFrame, observation: Observation
) -> CleanedOutput:
    """Log and return the metrics from :func:`observe_cleaning_metrics`. Remaining nulls only cause a warning."""
    result = CleanedOutput(path, saved_df, **observation.get)
    log.info(
        "merged %d repeated reading(s) and blanked %d outlier(s)",
        result.n_duplicates,
        result.n_outliers,
    )
    log.info("saved %d cleaned rows to %s", result.n_rows, path)
    if result.n_missing:
        log.warning(
            "%d value(s) are still missing, in series without any usable number",
            result.n_missing,
        )
    return result


def save_cleaned(cleaned_df: DataFrame, output: str) -> CleanedOutput:
    """Write sorted, cleaned readings as CSV files to ``<output>/cleaned``. Remaining nulls only cause a warning.

    ``n_rows`` and ``is_outlier`` are not written; they are aggregated during the write, without an extra pass.
    Numeric times are read back with their numeric type.
    """
    observed_df, observation = observe_cleaning_metrics(cleaned_df)
    path = join_path(output, "cleaned")
    df = observed_df.select(*MERGED_COLUMNS)
    write_readings(df, path)
    schema = df.withColumn(
        "time",
        F.col("time").cast(get_numeric_time_type(df) or df.schema["time"].dataType),
    ).schema
    return log_cleaning_metrics(
        path, read_saved_csv(df.sparkSession, path, schema), observation
    )


@discarding_intermediates()
def run_cleaning(
    readings: DataFrame,
    output: str,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
    time_order: TimeOrder | None = None,
    n_readings: int | None = None,
) -> CleanedOutput:
    """Clean raw readings as in :func:`clean` and write them sorted by id, variable and time.

    Before cleaning, the input is counted (unless ``n_readings`` is given) and its keys are sampled once.
    """
    validate_fill_method(method)
    clean_series = partial(blank_and_fill, method=method, policy=policy)
    cleaned_df = merge_and_sort(
        readings,
        clean_series,
        time_order,
        keep=("n_rows", "is_outlier"),
        n_readings=n_readings,
    )
    return save_cleaned(cleaned_df, output)


@discarding_intermediates()
def run_csv_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
    require_usable_file: bool = True,
    time_type: str | None = None,
    time_order: TimeOrder | None = None,
) -> CleanedOutput:
    """Clean all CSV exports in a directory tree as one dataset, quarantining invalid files and records.

    Times are compared as strings by default. With a ``time_type`` of ``bigint`` or ``double`` they are treated as
    numbers when merging, imputing and writing. If no file is usable, the job fails and leaves any previous result
    in place, unless ``require_usable_file`` is false.
    """
    validate_fill_method(method)
    exports = load_csv(spark, source, output, time_type=time_type)
    if require_usable_file:
        exports.require_usable_file()
    return run_cleaning(
        exports.readings(),
        output,
        method,
        policy,
        time_order,
        exports.counts.n_accepted,
    )


@discarding_intermediates()
def run_rule_cleaning(readings: DataFrame, rules: DataFrame, output: str) -> DataFrame:
    """Clean readings using a rules table, write the result to ``<output>/cleaned_by_rules`` and return it.

    Rules with an unknown fill method are written to ``<output>/unknown_fill_methods`` and cause a warning.
    """
    cleaned_df = save_table(
        clean_by_rules(merge_into_series(readings), rules),
        join_path(output, "cleaned_by_rules"),
    )
    path = join_path(output, "unknown_fill_methods")
    if n_unknown := save_table(unknown_fill_methods(rules), path).count():
        log.warning(
            "%d rule(s) name an unknown fill method and filled nothing; see %s",
            n_unknown,
            path,
        )
    return cleaned_df
