"""Decomposition of mood into participant effects and study-wide day effects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwash.operators.timeline import daily_totals
from panelwash.skew import OrderedGroups
from panelwash.sources.scratch import checkpoint
from panelwash.sources.tables import create_small_table

# Iteration stops once every effect is guaranteed to be within this distance of the optimum.
_EFFECT_TOLERANCE = 1e-9


def fit_participant_day_effects(
    series: OrderedGroups, variable: str = "mood", penalty: float = 5.0
) -> DataFrame:
    """Estimate the ``level`` of each participant and each day: the overall mean plus its ridge-penalised effect.

    Given the day effects, each participant's effect has a closed form. Substituting it leaves a linear system
    with one unknown per calendar day, solved by conjugate gradients. Each iteration is one pass over the
    participant-days, and only vectors with one entry per calendar day are collected or broadcast.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, not {penalty}")
    n, effect = F.col("n"), F.col("effect")
    daily_df = daily_totals(series.where(F.col("variable") == variable)).drop(
        "variable"
    )
    spark = daily_df.sparkSession
    daily_df = (
        checkpoint(daily_df).repartition("id").sortWithinPartitions("id").persist()
    )
    try:
        day_totals = sorted(
            daily_df.groupBy("day").agg(F.sum(n), F.sum("total")).collect()
        )
        dates = [row[0] for row in day_totals]
        counts = np.array([row[1] for row in day_totals])
        mean = sum(row[2] for row in day_totals) / max(int(counts.sum()), 1)
        centred_total = F.col("total") - n * mean

        def with_day_effects(effects: np.ndarray) -> DataFrame:
            return daily_df.join(
                F.broadcast(
                    create_small_table(
                        spark, zip(dates, effects), "day date, effect double"
                    )
                ),
                "day",
            )

        def sum_residuals_by_day(df: DataFrame) -> np.ndarray:
            """Sum ``amount`` per day after subtracting the part explained by participant effects."""
            participant_window = Window.partitionBy("id")
            explained = (
                n
                * F.sum("amount").over(participant_window)
                / (F.sum(n).over(participant_window) + penalty)
            )
            residuals_df = df.select("day", (F.col("amount") - explained).alias("left"))
            residual_by_day = dict(
                residuals_df.groupBy("day").agg(F.sum("left")).collect()
            )
            return np.array([residual_by_day[date] for date in dates])

        def matvec(effects: np.ndarray) -> np.ndarray:
            return (
                sum_residuals_by_day(
                    with_day_effects(effects).withColumn("amount", n * effect)
                )
                + penalty * effects
            )

        rhs = sum_residuals_by_day(daily_df.withColumn("amount", centred_total))
        effects = _solve_conjugate_gradient(
            matvec, rhs, counts + penalty, _EFFECT_TOLERANCE * penalty
        )
        level = mean + F.sum(centred_total - n * effect) / (F.sum(n) + penalty)
        participants_df = (
            with_day_effects(effects).groupBy(F.lit("id"), "id").agg(F.sum(n), level)
        )
    finally:
        daily_df.unpersist()

    rows = [
        ("day", date.isoformat(), count, mean + day_effect)
        for date, count, day_effect in zip(dates, counts, effects)
    ]
    return create_small_table(
        spark, rows, "kind string, item string, n bigint, level double"
    ).union(participants_df)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the positive definite system defined by ``matvec``, preconditioned with an approximate diagonal."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    rho = residual @ direction
    while np.abs(residual).max(initial=0.0) > tolerance:
        product = matvec(direction)
        step = rho / (direction @ product)
        solution += step * direction
        residual -= step * product
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    return solution
