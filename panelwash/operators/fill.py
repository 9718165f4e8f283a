"""Missing-value imputation. No method adds rows or changes observed values; only the median fallback uses other series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import interpolate
from panelwash.functions.times import seconds_between, parse_timestamp
from panelwash.skew import OrderedGroups, exact_quantiles, first_after, last_before
from panelwash.skew.joins import skew_aware_join, store
from panelwash.sources.scratch import materialize

FILL_METHODS = ("ffill", "linear")

_NEAREST_COLUMNS = ("before", "after", "before_at", "after_at")
_NEIGHBOUR_COLUMNS = ("position", *_NEAREST_COLUMNS)


def validate_fill_method(method: str) -> None:
    """Raise a ``ValueError`` if ``method`` is not one of ``FILL_METHODS``."""
    if method not in FILL_METHODS:
        raise ValueError(
            f"unknown fill method {method!r}; choose one of {', '.join(FILL_METHODS)}"
        )


def imputed_column(method: str) -> str:
    """Return the name of the column that holds the values imputed by ``method``."""
    return f"value_imputed_{method}"


def with_neighbours(series: OrderedGroups) -> OrderedGroups:
    """Add each row's ``position`` and the nearest non-null values ``before`` and ``after`` it.

    Their positions are stored in ``before_at`` and ``after_at``.
    """
    return _with_nearest_values(series.with_position("position"), F.col("position"))


def neighbour_estimates() -> dict[str, Column]:
    """Return each fill method's estimate as an expression over the columns added by :func:`with_neighbours`."""
    before, after, before_at, after_at = map(F.col, _NEAREST_COLUMNS)
    ffill_estimate = F.coalesce(before, after)
    fraction = (F.col("position") - before_at) / (after_at - before_at)
    return {
        "linear": F.coalesce(interpolate(before, after, fraction), ffill_estimate),
        "ffill": ffill_estimate,
    }


def with_fill_candidates(series: OrderedGroups) -> OrderedGroups:
    """Add both ``value_imputed_linear`` and ``value_imputed_ffill``."""
    value = F.col("value_numeric")
    imputed_columns = {
        imputed_column(method): F.coalesce(value, estimate)
        for method, estimate in neighbour_estimates().items()
    }
    return (
        with_neighbours(series)
        .with_columns(**imputed_columns)
        .drop(*_NEIGHBOUR_COLUMNS)
    )


def interpolate_linear(series: OrderedGroups) -> OrderedGroups:
    """Add ``value_imputed_linear``, interpolated by row position. Leading and trailing nulls take the nearest value."""
    imputed_value = F.coalesce("value_numeric", neighbour_estimates()["linear"])
    return (
        with_neighbours(series)
        .with_columns(value_imputed_linear=imputed_value)
        .drop(*_NEIGHBOUR_COLUMNS)
    )


def fill_forward_backward(series: OrderedGroups) -> OrderedGroups:
    """Add ``value_imputed_ffill`` by forward-filling nulls and backfilling any leading nulls."""
    value = F.col("value_numeric")
    return (
        series.scan(before=last_before(value), after=first_after(value))
        .with_columns(value_imputed_ffill=F.coalesce(value, "before", "after"))
        .drop("before", "after")
    )


def impute(series: OrderedGroups, method: str = "ffill") -> OrderedGroups:
    """Impute ``value_numeric`` using ``method``. Only all-null series remain unfilled."""
    validate_fill_method(method)
    imputed = (
        fill_forward_backward(series)
        if method == "ffill"
        else interpolate_linear(series)
    )
    return imputed.with_columns(value_numeric=F.col(imputed_column(method))).drop(
        imputed_column(method)
    )


def fill_short_gaps(series: OrderedGroups, max_gap: int = 3) -> OrderedGroups:
    """Fill only gaps of at most ``max_gap`` rows using the ``ffill`` method, and add each row's ``gap_length``."""
    value = F.col("value_numeric")
    gap_length = F.col("gap_length")
    null_run_length = (
        F.coalesce("after_at", "series_length") - F.coalesce("before_at", F.lit(-1)) - 1
    )
    return (
        with_neighbours(series.with_totals(series_length=F.count("*")))
        .with_columns(gap_length=F.when(value.isNull(), null_run_length).otherwise(0))
        .with_columns(
            value_numeric=F.coalesce(
                value, F.when(gap_length <= max_gap, neighbour_estimates()["ffill"])
            )
        )
        .drop("series_length", *_NEIGHBOUR_COLUMNS)
    )


def interpolate_by_time(series: OrderedGroups) -> OrderedGroups:
    """Interpolate nulls linearly by elapsed time. Rows without a valid timestamp are neither filled nor used as neighbours."""
    value, timestamp, before, after = map(
        F.col, ("value_numeric", "instant", "before", "after")
    )
    elapsed, span = (
        seconds_between(F.col("before_at"), end)
        for end in (timestamp, F.col("after_at"))
    )
    interpolated = interpolate(before, after, F.try_divide(elapsed, span))
    estimate = F.when(timestamp.isNotNull(), F.coalesce(interpolated, before, after))
    return (
        _with_nearest_values(
            series.with_columns(instant=parse_timestamp(F.col("time"))), timestamp
        )
        .with_columns(value_numeric=F.coalesce(value, estimate))
        .drop("instant", *_NEAREST_COLUMNS)
    )


def fill_with_variable_median(cleaned: DataFrame) -> DataFrame:
    """Fill remaining nulls with the variable's exact median across all participants, and flag them ``from_median``.

    Medians are computed only for variables that have nulls, and joined only to the null rows.
    """
    value = F.col("value_numeric")
    df = materialize(cleaned)
    missing_df = df.where(value.isNull())
    variables_with_nulls = store(missing_df.select("variable").distinct())
    medians_df = exact_quantiles(
        skew_aware_join(df, variables_with_nulls, "variable", "left_semi"),
        ["variable"],
        value,
        {"median": 0.5},
    )
    imputed_df = skew_aware_join(
        missing_df, store(medians_df), "variable", "left"
    ).withColumns(
        {"value_numeric": F.col("median"), "from_median": F.col("median").isNotNull()}
    )
    return (
        df.where(value.isNotNull())
        .withColumn("from_median", F.lit(False))
        .unionByName(imputed_df.drop("median"))
    )


def _with_nearest_values(series: OrderedGroups, position: Column) -> OrderedGroups:
    """Add the nearest non-null values that have a ``position``: ``before`` at ``before_at`` and ``after`` at ``after_at``.

    Unlike structs, scalar columns can be propagated across the chunks of a long series without a sort.
    """
    value = F.col("value_numeric")
    valid_value = F.when(position.isNotNull(), value)
    valid_position = F.when(value.isNotNull(), position)
    return series.scan(
        before=last_before(valid_value),
        after=first_after(valid_value),
        before_at=last_before(valid_position),
        after_at=first_after(valid_position),
    )
