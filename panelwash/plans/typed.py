"""Clean a table with custom column names and types, without casting its columns to strings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from panelwash.functions.cells import is_present, to_number
from panelwash.operators.duplicates import overflow_safe_mean
from panelwash.operators.fill import validate_fill_method
from panelwash.plans.cleaning import (
    CleanedOutput,
    blank_and_fill,
    observe_cleaning_metrics,
    log_cleaning_metrics,
)
from panelwash.schema import (
    READING_KEY,
    RAW_COLUMNS,
    SERIES_KEY,
    ColumnNames,
    quote_identifier,
    require_columns,
)
from panelwash.skew import OrderedGroups
from panelwash.sources.files import join_path
from panelwash.sources.scratch import discarding_intermediates
from panelwash.sources.tables import save_table
from panelwash.study import IQR_ONLY_POLICY, OutlierPolicy


@discarding_intermediates()
def run_typed_cleaning(
    table: DataFrame,
    names: ColumnNames,
    output: str,
    method: str = "ffill",
    policy: OutlierPolicy = IQR_ONLY_POLICY,
) -> CleanedOutput:
    """Merge duplicates, mask outliers and fill gaps, then overwrite ``<output>/cleaned_typed`` with the Parquet result.

    The result contains ``value_numeric`` and the id, time and variable columns with their original names and types.
    Id and time may be of any orderable type, and each series follows that type's sort order. Rows whose id, time or
    variable is null or a missing-value token are dropped. Values that are not finite numbers are treated as missing.
    """
    validate_fill_method(method)
    require_columns(table, names)
    key_names = names[: len(READING_KEY)]
    if len({name.lower() for name in (*key_names, "value_numeric")}) <= len(
        READING_KEY
    ):
        raise ValueError(
            "id, time and variable must be three different columns, and none may be named value_numeric"
        )

    series = OrderedGroups.of(
        _to_typed_readings(table, names), SERIES_KEY, ["time"], _merge_duplicates
    )
    cleaned = blank_and_fill(series, method, policy).select(
        *READING_KEY, "value_numeric", "n_rows", "is_outlier"
    )
    instrumented, metrics = observe_cleaning_metrics(cleaned)
    renamed = instrumented.select(
        *[
            F.col(canonical_name).alias(name)
            for canonical_name, name in zip(READING_KEY, key_names)
        ],
        "value_numeric",
    )
    path = join_path(output, "cleaned_typed")
    return log_cleaning_metrics(path, save_table(renamed, path), metrics)


def _to_typed_readings(table: DataFrame, names: ColumnNames) -> DataFrame:
    """Rename columns to their canonical names, drop rows with an incomplete key and derive ``value_numeric``."""
    readings = table.select(
        *[
            F.col(quote_identifier(name)).alias(canonical_name)
            for canonical_name, name in zip(RAW_COLUMNS, names)
        ]
    )
    has_id, has_time, has_variable = (
        _is_field_present(readings.schema[canonical_name])
        for canonical_name in READING_KEY
    )
    numeric_value = _to_finite_number(readings.schema["value"])
    return readings.where(has_id & has_time & has_variable).select(
        *READING_KEY, numeric_value.alias("value_numeric")
    )


def _is_field_present(field: StructField) -> Column:
    return (
        is_present(field.name)
        if isinstance(field.dataType, StringType)
        else F.isnotnull(field.name)
    )


def _to_finite_number(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return to_number(F.col(field.name))
    numeric_value = F.col(field.name).cast("double")
    return F.when(F.abs(numeric_value) < math.inf, numeric_value)


def _merge_duplicates(rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*by).agg(
        overflow_safe_mean().alias("value_numeric"), F.count("*").alias("n_rows")
    )
