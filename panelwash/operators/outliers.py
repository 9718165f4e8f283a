"""Outlier detection and masking using per-series IQR fences and valid ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import is_one_of, is_out_of_range
from panelwash.functions.evaluation import evaluated_once
from panelwash.functions.stats import (
    QUARTILES,
    TOLERANCE,
    tukey_fences,
    is_outside_fences,
    sorted_quantile,
)
from panelwash.schema import READING_KEY
from panelwash.skew import OrderedGroups
from panelwash.study import (
    VARIABLE_CATALOGUE,
    DEFAULT_POLICY,
    IQR_MULTIPLIER,
    VALID_RANGES,
    OutlierPolicy,
    Ranges,
)


def compute_iqr_fences(series: OrderedGroups, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Return one row per series with its exact quartiles and Tukey fences. A series with zero IQR has no fences."""
    q1, q3 = F.col("q1"), F.col("q3")
    lower, upper = tukey_fences(q1, q3, k)
    iqr = F.when(q3 - q1 <= TOLERANCE, 0.0).otherwise(q3 - q1)
    quartiles_df = series.with_quantiles(F.col("value_numeric"), **QUARTILES).aggregate(
        q1=F.first(q1), q3=F.first(q3)
    )
    return quartiles_df.withColumns({"iqr": iqr, "lower": lower, "upper": upper})


def flag_iqr_outliers(
    series: OrderedGroups,
    variables: Sequence[str] | None = VARIABLE_CATALOGUE,
    k: float = IQR_MULTIPLIER,
) -> OrderedGroups:
    """Add ``is_iqr_outlier``, true for values of the selected variables strictly outside their series' fences."""
    value = F.col("value_numeric")
    return (
        series.with_quantiles(
            F.when(is_one_of("variable", variables), value), **QUARTILES
        )
        .with_columns(
            is_iqr_outlier=is_outside_fences(
                value, *tukey_fences(F.col("q1"), F.col("q3"), k)
            )
        )
        .drop(*QUARTILES)
    )


def flag_range_violations(df: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Add ``is_range_violation``, true for values outside their variable's valid range."""
    return df.withColumn(
        "is_range_violation",
        is_out_of_range(F.col("variable"), F.col("value_numeric"), ranges),
    )


def flag_outliers(
    series: OrderedGroups, policy: OutlierPolicy = DEFAULT_POLICY
) -> OrderedGroups:
    """Add the IQR and range flags, plus ``is_outlier`` if either is set. Quartiles still include out-of-range values."""
    return (
        flag_iqr_outliers(series, policy.fenced, policy.k)
        .transform(lambda df: flag_range_violations(df, policy.ranges))
        .with_columns(is_outlier=F.col("is_iqr_outlier") | F.col("is_range_violation"))
    )


def value_unless_outlier() -> Column:
    """Return ``value_numeric``, or null if the row is flagged as an outlier."""
    return F.when(~F.col("is_outlier"), F.col("value_numeric"))


def mask_outliers(
    series: OrderedGroups, policy: OutlierPolicy = DEFAULT_POLICY
) -> OrderedGroups:
    """Set outliers to null in a single pass, preserving their rows and raw values."""
    masked = flag_outliers(series.in_order(), policy).with_columns(
        value_numeric=value_unless_outlier()
    )
    return masked.drop("is_iqr_outlier", "is_range_violation", "is_outlier")


def outlier_count(
    series: OrderedGroups, policy: OutlierPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with the outlier count. A value that violates both rules is counted once."""
    return (
        flag_outliers(series, policy)
        .select("is_outlier")
        .agg(F.count_if("is_outlier").alias("n_outliers"))
    )


def fence_sensitivity(
    series: OrderedGroups, multipliers: Sequence[float] = (1.0, 1.5, 2.0, 3.0)
) -> DataFrame:
    """Count the values and series that would be flagged, per variable and IQR multiplier ``k``."""
    value = F.col("value_numeric")

    def count_outliers(k: float) -> Column:
        lower, upper = tukey_fences(F.col("q1"), F.col("q3"), k)
        is_low = is_outside_fences(value, lower, F.lit(None))
        is_high = is_outside_fences(value, F.lit(None), upper)
        return F.struct(
            F.lit(float(k)).alias("k"),
            F.count_if(is_low).alias("low"),
            F.count_if(is_high).alias("high"),
        )

    return (
        series.with_quantiles(value, **QUARTILES)
        .aggregate(n=F.count(value), hits=F.array(*map(count_outliers, multipliers)))
        .select("variable", "n", F.inline("hits"))
        .groupBy("variable", "k")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum("low").alias("n_low"),
            F.sum("high").alias("n_high"),
            F.count_if(F.col("low") + F.col("high") > 0).alias("n_series"),
        )
    )


def rolling_iqr_outliers(
    series: OrderedGroups,
    half_window: int = 12,
    min_values: int = 9,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return values outside the fences of a centred rolling window with up to ``half_window`` values on each side.

    Use this for series whose level drifts. Windows with fewer than ``min_values`` values are skipped.
    """
    value = F.col("value_numeric")
    window_values = F.col("nearby")
    return (
        series.where(value.isNotNull())
        .slide(
            half_window,
            lambda window: {
                "nearby": F.collect_list(value).over(
                    window.rowsBetween(-half_window, half_window)
                )
            },
        )
        .where(F.size(window_values) >= min_values)
        .with_columns(nearby=evaluated_once(F.sort_array(window_values)))
        .with_columns(
            q1=evaluated_once(sorted_quantile(window_values, QUARTILES["q1"]))
        )
        .with_columns(
            q3=evaluated_once(sorted_quantile(window_values, QUARTILES["q3"]))
        )
        .where(is_outside_fences(value, *tukey_fences(F.col("q1"), F.col("q3"), k)))
        .select(*READING_KEY, value, *QUARTILES)
    )
