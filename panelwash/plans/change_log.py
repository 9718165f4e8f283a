"""Cleaning job with an audit log that records every drop, merge, outlier removal and imputation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import has_full_key, null_if_missing, to_number
from panelwash.operators.fill import validate_fill_method
from panelwash.operators.series import TimeOrder, merge_and_sort
from panelwash.plans.cleaning import CleanedOutput, blank_and_fill, save_cleaned
from panelwash.schema import READING_KEY
from panelwash.skew import OrderedGroups
from panelwash.sources.files import join_path
from panelwash.sources.scratch import checkpoint, discarding_intermediates
from panelwash.sources.tables import save_table
from panelwash.study import DEFAULT_POLICY, OutlierPolicy

CHANGE_COLUMNS = (
    "src_order",
    "action",
    *READING_KEY,
    "old_value",
    "new_value",
    "n_removed",
)


@dataclass(frozen=True)
class LoggedCleaningResult:
    """The saved cleaning output and its change log, ``changes``."""

    cleaned: CleanedOutput
    changes: DataFrame


@discarding_intermediates()
def run_logged_cleaning(
    readings: DataFrame,
    output: str,
    method: str = "ffill",
    policy: OutlierPolicy = DEFAULT_POLICY,
    time_order: TimeOrder | None = None,
) -> LoggedCleaningResult:
    """Write the same output as ``run_cleaning``, plus one row per change as Parquet in ``<output>/changes``.

    ``action`` is one of:

    - ``dropped``: a raw row with an incomplete key; ``old_value`` is its numeric value.
    - ``merged``: a key with duplicate raw rows; ``new_value`` is the mean of their numeric values.
    - ``blanked``: a key whose merged ``old_value`` was an outlier and was set to null.
    - ``filled``: a key whose value was null after merging and outlier removal, and was imputed with ``new_value``.

    The last three can all apply to one key, each logged under its lowest ``src_order``. ``n_removed`` sums to the
    input row count minus the output row count. Cleaning runs once, and both outputs are written from its result.
    """
    validate_fill_method(method)

    def clean_series(series: OrderedGroups) -> OrderedGroups:
        return blank_and_fill(
            series.with_columns(merged_value=F.col("value_numeric")), method, policy
        )

    audit_columns = ("n_rows", "is_outlier", "merged_value", "first_order")
    first_order = F.min("src_order").alias("first_order")
    cleaned_df = checkpoint(
        merge_and_sort(
            readings,
            clean_series,
            time_order,
            keep=audit_columns,
            further=[first_order],
        )
    )
    changes_df = (
        _dropped_row_entries(readings)
        .unionByName(_changed_key_entries(cleaned_df))
        .select(*CHANGE_COLUMNS)
    )
    return LoggedCleaningResult(
        save_cleaned(cleaned_df, output),
        save_table(changes_df, join_path(output, "changes")),
    )


def _dropped_row_entries(readings: DataFrame) -> DataFrame:
    change_columns = _build_change_columns(
        "dropped", old_value=to_number(F.col("value")), n_removed=1
    )
    key_columns = [null_if_missing(name).alias(name) for name in READING_KEY]
    return readings.where(~has_full_key()).select(
        "src_order", *key_columns, *change_columns
    )


def _changed_key_entries(cleaned_df: DataFrame) -> DataFrame:
    merged_value, final_value, is_outlier = map(
        F.col, ("merged_value", "value_numeric", "is_outlier")
    )
    n_duplicates = F.col("n_rows") - 1
    candidates = F.array(
        F.when(
            n_duplicates > 0,
            F.struct(
                *_build_change_columns(
                    "merged", new_value=merged_value, n_removed=n_duplicates
                )
            ),
        ),
        F.when(
            is_outlier,
            F.struct(*_build_change_columns("blanked", old_value=merged_value)),
        ),
        F.when(
            (merged_value.isNull() | is_outlier) & final_value.isNotNull(),
            F.struct(*_build_change_columns("filled", new_value=final_value)),
        ),
    )
    changes_df = cleaned_df.select(
        F.col("first_order").alias("src_order"),
        *READING_KEY,
        F.explode(candidates).alias("change"),
    )
    return changes_df.where(F.isnotnull("change")).select(
        "src_order", *READING_KEY, "change.*"
    )


def _build_change_columns(
    action: str,
    old_value: Column | None = None,
    new_value: Column | None = None,
    n_removed: Column | int = 0,
) -> list[Column]:
    return [
        F.lit(action).alias("action"),
        F.lit(old_value).cast("double").alias("old_value"),
        F.lit(new_value).cast("double").alias("new_value"),
        F.lit(n_removed).cast("long").alias("n_removed"),
    ]
