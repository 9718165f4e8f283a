"""Imputation quality metrics for choosing a fill method. Input series must already have their outliers masked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelwash.functions.stats import TOLERANCE
from panelwash.operators.fill import (
    FILL_METHODS,
    with_fill_candidates,
    imputed_column,
    neighbour_estimates,
    with_neighbours,
)
from panelwash.schema import SERIES_KEY
from panelwash.skew import OrderedGroups, last_before, sum_before
from panelwash.sources.scratch import checkpoint


def missing_counts_by_method() -> list[Column]:
    """Return aggregate expressions over the fill candidates that count nulls before imputation and after each method."""
    columns = {
        "before": "value_numeric",
        "linear": imputed_column("linear"),
        "ffill": imputed_column("ffill"),
    }
    return [
        F.count_if(F.col(column).isNull()).alias(f"missing_{stage}")
        for stage, column in columns.items()
    ]


def compare_imputations(series: OrderedGroups) -> DataFrame:
    """Return one row with the null counts before imputation and after each method."""
    return (
        with_fill_candidates(series)
        .select("value_numeric", *map(imputed_column, FILL_METHODS))
        .agg(*missing_counts_by_method())
    )


def imputation_holdout_error(series: OrderedGroups) -> DataFrame:
    """Compute the leave-one-out imputation error (MAE and RMSE) per variable and method.

    A row's neighbours never include the row itself, so one pass gives every leave-one-out estimate.
    """
    value = F.col("value_numeric")
    error = F.col("error")
    estimates = neighbour_estimates() | {
        "series_mean": (F.col("total") - value) / (F.col("n_known") - 1)
    }
    errors = [
        F.struct(F.lit(method).alias("method"), (estimate - value).alias("error"))
        for method, estimate in estimates.items()
    ]
    return (
        with_neighbours(series.with_totals(total=F.sum(value), n_known=F.count(value)))
        .where(value.isNotNull() & (F.col("n_known") > 1))
        .select("variable", F.inline(F.array(*errors)))
        .groupBy("variable", "method")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def choose_fill_methods(series: OrderedGroups) -> DataFrame:
    """Select the ``fill_method`` with the lower holdout MAE per variable, in a format usable as a rules table.

    Ties resolve to ``ffill``. ``beats_series_mean`` is false if neither method outperforms the series-mean baseline.
    """
    mae = {method: F.col(f"mae_{method}") for method in (*FILL_METHODS, "series_mean")}
    mae_aggregates = [
        F.max(F.when(F.col("method") == method, F.col("mae"))).alias(f"mae_{method}")
        for method in mae
    ]
    return (
        imputation_holdout_error(series)
        .groupBy("variable", "n")
        .agg(*mae_aggregates)
        .withColumn(
            "fill_method",
            F.when(mae["linear"] < mae["ffill"] - TOLERANCE, "linear").otherwise(
                "ffill"
            ),
        )
        .withColumn(
            "beats_series_mean",
            F.least(mae["linear"], mae["ffill"]) < mae["series_mean"] - TOLERANCE,
        )
    )


def fill_error_by_gap_length(
    series: OrderedGroups, offsets: Sequence[int] = (1, 2, 3, 5, 8)
) -> DataFrame:
    """Compute each method's MAE at the gap midpoint per variable and gap length, to help choose a maximum gap to fill.

    For each offset, every non-null value with non-null values that many rows before and after it simulates the
    midpoint of a gap of ``2 * offset - 1`` rows.
    """
    value = F.col("value_numeric")
    before = F.col("before")
    after = F.col("after")

    def build_gap_boundaries(window: WindowSpec) -> dict[str, Column]:
        gaps = [
            F.struct(
                F.lit(2 * offset - 1).alias("gap_length"),
                F.lag(value, offset).over(window).alias("before"),
                F.lead(value, offset).over(window).alias("after"),
            )
            for offset in offsets
        ]
        return {"gaps": F.array(*gaps)}

    return (
        series.slide(max(offsets), build_gap_boundaries)
        .select("variable", value, F.inline("gaps"))
        .dropna()
        .groupBy("variable", "gap_length")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(before - value)).alias("mae_ffill"),
            F.avg(F.abs((before + after) / 2 - value)).alias("mae_linear"),
        )
    )


def imputation_distribution_shift(series: OrderedGroups) -> DataFrame:
    """Measure how imputation shifts the mean, standard deviation and distribution, per variable and method.

    ``distance`` is the exact Wasserstein-1 distance: the area between the empirical CDFs before and after imputation.
    """
    x = F.col("x")
    samples = ("observed", *FILL_METHODS)
    cumulative_counts = (
        OrderedGroups.of(checkpoint(_value_frequencies(series)), ["variable"], ["x"])
        .with_totals(
            **{f"n_{sample}": F.sum(sample) for sample in samples},
            **{f"sum_{sample}": F.sum(x * F.col(sample)) for sample in samples},
        )
        .scan(
            previous=last_before(x),
            **{f"below_{sample}": sum_before(F.col(sample)) for sample in samples},
        )
    )

    def sample_size(sample: str) -> Column:
        return F.sum(sample)

    def mean(sample: str) -> Column:
        return F.col(f"sum_{sample}") / F.col(f"n_{sample}")

    def std(sample: str) -> Column:
        return F.sqrt(
            F.try_divide(
                F.sum(F.col(sample) * (x - mean(sample)) ** 2), sample_size(sample) - 1
            )
        )

    def fraction_below(sample: str) -> Column:
        return F.col(f"below_{sample}") / F.col(f"n_{sample}")

    def build_shift_metrics(method: str) -> Column:
        interval_area = F.abs(fraction_below(method) - fraction_below("observed")) * (
            x - F.coalesce("previous", x)
        )
        return F.struct(
            F.lit(method).alias("method"),
            sample_size("observed").alias("n_observed"),
            (sample_size(method) - sample_size("observed")).alias("n_filled"),
            F.first(mean("observed")).alias("mean_observed"),
            F.first(mean(method)).alias("mean_completed"),
            std("observed").alias("std_observed"),
            std(method).alias("std_completed"),
            F.sum(interval_area).alias("distance"),
        )

    return cumulative_counts.aggregate(
        shifts=F.array(*map(build_shift_metrics, FILL_METHODS))
    ).select("variable", F.inline("shifts"))


def _value_frequencies(series: OrderedGroups) -> DataFrame:
    """Count each value ``x`` per variable, in the ``observed`` data and after imputation by each method."""
    value = F.col("value_numeric")
    origin = F.col("origin")
    map_args = [
        arg
        for method in FILL_METHODS
        for arg in (F.lit(method), F.col(imputed_column(method)))
    ]
    values_by_origin = F.when(
        value.isNotNull(), F.create_map(F.lit("observed"), value)
    ).otherwise(F.create_map(*map_args))
    return (
        with_fill_candidates(series)
        .select("variable", F.explode(values_by_origin).alias("origin", "x"))
        .where(F.col("x").isNotNull())
        .groupBy("variable", "x")
        .agg(
            *[
                F.count_if(origin.isin("observed", sample)).alias(sample)
                for sample in ("observed", *FILL_METHODS)
            ]
        )
    )


def series_autocorrelation(series: OrderedGroups, max_lag: int = 10) -> DataFrame:
    """Compute autocorrelation per variable and lag, pooled across series, to show how far values can be forward-filled."""
    value = F.col("value_numeric")
    deviation = F.col("deviation")
    lags = range(1, max_lag + 1)
    sum_of_squares = F.sum(deviation * deviation)

    def build_lag_products(window: WindowSpec) -> dict[str, Column]:
        return {
            f"product_{lag}": deviation * F.lag(deviation, lag).over(window)
            for lag in lags
        }

    def build_lag_metrics(lag: int) -> Column:
        correlation = F.when(
            sum_of_squares > TOLERANCE, F.sum(f"product_{lag}") / sum_of_squares
        )
        return F.struct(
            F.lit(lag).alias("lag"),
            F.count(f"product_{lag}").alias("n_pairs"),
            correlation.alias("autocorrelation"),
        )

    return (
        series.with_totals(mean=F.avg(value))
        .with_columns(deviation=value - F.col("mean"))
        .slide(max_lag, build_lag_products)
        .where(value.isNotNull())
        .select("variable", deviation, *[f"product_{lag}" for lag in lags])
        .groupBy("variable")
        .agg(F.array(*map(build_lag_metrics, lags)).alias("lags"))
        .select("variable", F.inline("lags"))
    )


def sample_gappy_series(
    series: OrderedGroups, per_variable: int = 20, seed: int = 42
) -> DataFrame:
    """Return the keys of a uniform sample, per variable, of the series that have both null and non-null values.

    The series with the smallest key hashes are selected, so the sample is independent of input order and
    partitioning. Spark applies the limit within each partition before the shuffle.
    """
    non_null_count = F.count("value_numeric")
    eligible_df = series.aggregate(
        eligible=(non_null_count > 0) & (non_null_count < F.count("*"))
    ).where("eligible")
    hash_window = Window.partitionBy("variable").orderBy(
        F.xxhash64(F.lit(seed), *SERIES_KEY), "id"
    )
    ranked_df = eligible_df.withColumn("draw", F.row_number().over(hash_window))
    return ranked_df.where(F.col("draw") <= per_variable).select(*SERIES_KEY)
