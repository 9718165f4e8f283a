"""Rule-based cleaning driven by a per-variable configuration table.

The rules table has one row per ``variable``, with the valid range ``lo`` to ``hi``, the IQR multiplier ``iqr_k``
and a ``fill_method``. A null or NaN setting is disabled, as are all settings for a variable without a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import QUARTILES, tukey_fences, is_outside_fences
from panelwash.operators.fill import FILL_METHODS, with_fill_candidates, imputed_column
from panelwash.schema import READING_KEY, require_columns
from panelwash.skew import OrderedGroups
from panelwash.skew.joins import store

_NUMERIC_SETTINGS = ("lo", "hi", "iqr_k")


def unknown_fill_methods(rules: DataFrame) -> DataFrame:
    """Return the rules with an unrecognised ``fill_method``. These rules impute nothing."""
    return rules.where(~F.col("fill_method").isin(*FILL_METHODS)).select(
        "variable", "fill_method"
    )


def clean_by_rules(series: OrderedGroups, rules: DataFrame) -> DataFrame:
    """Mask outliers and impute each series by its rule. ``status`` marks a row ``kept``, ``gap`` or ``outlier``."""
    require_columns(rules, ("variable", *_NUMERIC_SETTINGS, "fill_method"))
    numeric_cols = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
        for name in _NUMERIC_SETTINGS
    ]
    settings = store(rules.select("variable", *numeric_cols, "fill_method"))

    value = F.col("value_numeric")
    is_iqr_outlier = is_outside_fences(
        value, *tukey_fences(F.col("q1"), F.col("q3"), F.col("iqr_k"))
    )
    is_outlier = (value < F.col("lo")) | (value > F.col("hi")) | is_iqr_outlier
    masked = (
        series.in_order()
        .with_quantiles(value, **QUARTILES)
        .with_table(settings, "variable")
        .with_columns(
            status=F.when(value.isNull(), "gap")
            .when(is_outlier, "outlier")
            .otherwise("kept")
        )
        .with_columns(value_numeric=F.when(F.col("status") == "kept", value))
    )
    fill_values = [
        F.when(F.col("fill_method") == method, F.col(imputed_column(method)))
        for method in FILL_METHODS
    ]
    return with_fill_candidates(masked).select(
        *READING_KEY, F.coalesce(value, *fill_values).alias("value_numeric"), "status"
    )
