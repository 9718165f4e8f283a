"""Logistic model of missingness, used to assess whether values are missing randomly enough to impute."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.times import parse_timestamp
from panelwash.skew import OrderedGroups, last_before
from panelwash.sources.tables import create_small_table
from panelwash.study import KEY_VARIABLES

NIGHT_END_HOUR = 6

_CONVERGENCE_TOLERANCE = 1e-11
_MAX_ITERATIONS = 500


def fit_missingness_model(series: OrderedGroups, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge logistic model of missingness in timestamped key-variable rows and return its odds ratios.

    The features indicate whether the series' previous row was missing, whether it is night, and which variable it
    is, with mood as the reference level. All are binary, so the rows aggregate to counts per feature combination.
    """
    is_missing = F.col("value_numeric").isNull()
    variable = F.col("variable")
    features = {
        "previous_missing": F.col("previous_missing"),
        "night": F.hour(parse_timestamp(F.col("time"))) < NIGHT_END_HOUR,
        "is_activity": variable == "activity",
        "is_screen": variable == "screen",
    }
    examples_df = (
        series.where(variable.isin(*KEY_VARIABLES))
        .scan(previous_missing=last_before(is_missing))
        .select(
            *[feature.alias(name) for name, feature in features.items()],
            is_missing.alias("missing"),
        )
        .dropna()
    )
    counts = (
        examples_df.groupBy(*features)
        .agg(F.count("*"), F.count_if("missing"))
        .collect()
    )
    n_examples, n_missing = (sum(row[index] for row in counts) for index in (-2, -1))

    rows = []
    if 0 < n_missing < n_examples:
        count_table = np.array(sorted(counts), dtype=float)
        coefficients = _fit_logistic(
            count_table[:, :-2], count_table[:, -2], count_table[:, -1], penalty
        )
        rows = [
            (term, ratio, n_examples)
            for term, ratio in zip(["intercept", *features], np.exp(coefficients))
        ]
    return create_small_table(
        examples_df.sparkSession, rows, "term string, odds_ratio double, n_cases bigint"
    )


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, events: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an intercept and ridge-penalised coefficients to binomial counts using damped Newton steps."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        odds = np.exp(design @ coefficients)
        prob = odds / (1 + odds)
        complement = 1 / (1 + odds)
        gradient = (
            design.T @ ((trials - events) * prob - events * complement)
            + ridge @ coefficients
        )
        step = np.linalg.solve(
            (design.T * (trials * prob * complement)) @ design + ridge, gradient
        )
        # Damp the step so that no log odds change by more than 1, which prevents overshooting.
        coefficients -= step / max(np.abs(design @ step).max(), 1.0)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients
    raise ArithmeticError(
        f"the missingness model did not converge in {_MAX_ITERATIONS} iterations"
    )
