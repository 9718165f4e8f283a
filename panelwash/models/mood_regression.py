"""Regression imputation of missing mood ratings from the other ratings recorded at the same time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.stats import clip
from panelwash.models.linear import Covariance, is_singular, weighted_sum
from panelwash.skew import OrderedGroups
from panelwash.sources.scratch import checkpoint
from panelwash.sources.tables import create_small_table
from panelwash.study import MOOD_SCALE

RATING_VARIABLES = ("mood", "circumplex.valence", "circumplex.arousal")

_PREDICTORS = ("valence", "arousal", "usual_mood")


def impute_mood_by_regression(series: OrderedGroups) -> DataFrame:
    """Return an ``estimate`` for each missing mood that has valence and arousal ratings with the same ``time``.

    A single least-squares model over all participants predicts mood from valence, arousal and the participant's
    mean mood. The result is empty if there are too few rows or the predictors' covariance matrix is singular.
    """
    value = F.col("value_numeric")
    variable = F.col("variable")
    is_mood, is_valence, is_arousal = (variable == name for name in RATING_VARIABLES)
    ratings_df = checkpoint(
        series.where(variable.isin(*RATING_VARIABLES))
        .with_totals(series_mean=F.avg(value))
        .select("id", "time", variable, value, "series_mean")
        .groupBy("id", "time")
        .agg(
            F.max(F.when(is_mood, value)).alias("mood"),
            F.max(F.when(is_valence, value)).alias("valence"),
            F.max(F.when(is_arousal, value)).alias("arousal"),
            F.max(F.when(is_mood, F.col("series_mean"))).alias("usual_mood"),
        )
        .dropna(subset=list(_PREDICTORS))
    )

    covariance = Covariance.of(
        ratings_df.where(F.col("mood").isNotNull()), [*_PREDICTORS, "mood"]
    )
    if covariance is None or is_singular(covariance.matrix[:-1, :-1]):
        return create_small_table(
            ratings_df.sparkSession, [], "id string, time string, estimate double"
        )
    slopes = np.linalg.solve(covariance.matrix[:-1, :-1], covariance.matrix[:-1, -1])
    centred = [
        F.col(name) - float(mean) for name, mean in zip(_PREDICTORS, covariance.mean)
    ]
    estimate = clip(
        float(covariance.mean[-1]) + weighted_sum(slopes, centred), *MOOD_SCALE
    )
    return ratings_df.where(F.col("mood").isNull()).select(
        "id", "time", estimate.alias("estimate")
    )
