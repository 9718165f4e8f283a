"""Exploratory data profiling, run after duplicates are merged and before outliers are removed."""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.operators.distribution import Distributions
from panelwash.operators.duplicates import merge_duplicates
from panelwash.operators.profile import WHOLE_TABLE_ID, build_basic_reports
from panelwash.operators.selection import entity_slice
from panelwash.operators.sequence import presence_matrix, record_index, value_sequence
from panelwash.sources.files import join_path
from panelwash.sources.scratch import discarding_intermediates, materialize
from panelwash.sources.tables import save_table
from panelwash.study import VARIABLE_CATALOGUE, KEY_VARIABLES, SEQUENCE_VARIABLES

log = logging.getLogger(__name__)


@discarding_intermediates()
def run_profile(readings: DataFrame, output: str) -> DataFrame:
    """Merge duplicate raw readings and profile the result with :func:`write_profile`."""
    return write_profile(materialize(merge_duplicates(readings)), output)


def write_profile(merged_df: DataFrame, output: str) -> DataFrame:
    """Profile a materialized merged table, write each report to ``<output>/profile/<report>`` and return the summary.

    The reports are ``columns``, ``keys``, ``time_range``, ``statistics``, ``histograms``, ``densities``, the
    first participant's ``presence`` and ``sequences``, and the ``headline`` summary.
    """
    spark = merged_df.sparkSession
    profile_dir = join_path(output, "profile")
    futures: dict[str, Future[DataFrame]] = {}

    # Write reports concurrently, since most of their stages are too small to saturate a cluster.
    with ThreadPoolExecutor() as pool:

        def submit_writes(**reports: DataFrame) -> None:
            for name, report in reports.items():
                futures[name] = pool.submit(
                    inheritable_thread_target(spark)(save_table),
                    report,
                    join_path(profile_dir, name),
                )

        submit_writes(**build_basic_reports(merged_df))
        distributions = Distributions(
            merged_df, VARIABLE_CATALOGUE, already_stored=True
        )
        submit_writes(statistics=distributions.describe())
        submit_writes(histograms=distributions.histogram(KEY_VARIABLES))
        submit_writes(densities=distributions.density(KEY_VARIABLES))
        first_id = (
            futures["keys"]
            .result()
            .where("column_name = 'id'")
            .agg(F.min("key_value"))
            .first()[0]
        )
        example_df = materialize(
            record_index(materialize(entity_slice(merged_df, first_id)))
        )
        submit_writes(
            presence=presence_matrix(example_df), sequences=value_sequence(example_df)
        )
    reports = {name: future.result() for name, future in futures.items()}

    time_range = reports["time_range"].where(F.col("id") == WHOLE_TABLE_ID).first()
    if time_range.n_unparsed:
        log.info(
            "no time-of-day range: %d time label(s) are not durations",
            time_range.n_unparsed,
        )
    else:
        log.info(
            "times of day run from %s to %s seconds",
            time_range.min_seconds,
            time_range.max_seconds,
        )
    return save_table(
        _build_summary(reports, example_df), join_path(profile_dir, "headline")
    )


def _build_summary(reports: dict[str, DataFrame], example_df: DataFrame) -> DataFrame:
    """Return the saved reports' main metrics in long format: ``section``, ``item``, ``metric`` and ``amount``."""
    column_name = F.col("column_name")
    variable = F.col("variable")
    all_label = F.lit("all")
    is_key_variable = variable.isin(*KEY_VARIABLES)
    has_value = F.col("value_numeric").isNotNull()
    row_counts = reports["columns"].where(column_name == "value_numeric")
    row_counts = row_counts.select(
        "n_rows", (F.col("n_rows") - F.col("n_non_null")).alias("n_missing")
    )
    key_counts = reports["keys"].agg(
        F.count_if(column_name == "id").alias("n_ids"),
        F.count_if(column_name == "variable").alias("n_variables"),
    )
    bin_stats = (
        reports["histograms"]
        .groupBy(variable)
        .agg(F.count("*").alias("n_bins"), F.max("n").alias("largest_bin"))
    )
    example_counts = example_df.groupBy("id").agg(
        F.count_if(is_key_variable).alias("n_rows"),
        F.count_if(is_key_variable & has_value).alias("n_present"),
        F.count_if(variable.isin(*SEQUENCE_VARIABLES) & has_value).alias("n_points"),
    )
    sections = [
        _unpivot_metrics("table", all_label, row_counts),
        _unpivot_metrics("table", all_label, key_counts),
        _unpivot_metrics("variable", variable, reports["statistics"]),
        _unpivot_metrics("histogram", variable, bin_stats),
        _unpivot_metrics("example", F.col("id"), example_counts),
    ]
    return reduce(DataFrame.unionByName, sections)


def _unpivot_metrics(section: str, item: Column, df: DataFrame) -> DataFrame:
    metrics = [
        F.col(name).cast("double").alias(name)
        for name in df.columns
        if name not in ("id", "variable")
    ]
    labelled_df = df.select(
        F.lit(section).alias("section"), item.alias("item"), *metrics
    )
    return labelled_df.unpivot(["section", "item"], None, "metric", "amount")
