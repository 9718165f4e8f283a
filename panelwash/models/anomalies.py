"""Multivariate anomaly detection: days with an unusual combination of values, even if no reading is an outlier."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.models.linear import Covariance, is_singular, weighted_sum
from panelwash.operators.timeline import column_name, daily_means
from panelwash.skew import OrderedGroups
from panelwash.sources.scratch import checkpoint
from panelwash.study import KEY_VARIABLES

# The 99th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 11.345


def score_daily_anomalies(
    series: OrderedGroups,
    variables: Sequence[str] = KEY_VARIABLES,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each participant day that has all ``variables`` by the squared Mahalanobis distance of its means.

    Scores are null if there are too few days or the variables are collinear.
    """
    feature_cols = list(map(column_name, variables))
    daily_df = checkpoint(daily_means(series, variables).dropna(subset=feature_cols))
    covariance = Covariance.of(daily_df, feature_cols)
    if covariance is None or is_singular(covariance.matrix):
        score = F.lit(None).cast("double")
    else:
        centred = [
            F.col(name) - float(mean)
            for name, mean in zip(feature_cols, covariance.mean)
        ]
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance.matrix))
        score = sum(weighted_sum(weights, centred) ** 2 for weights in whitening_matrix)
    is_anomaly = F.coalesce(F.col("score") > threshold, F.lit(False))
    return daily_df.withColumn("score", score).withColumn("is_unusual", is_anomaly)
