"""Queries that fit a model to the study data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwash.models import (
    anomalies,
    clusters,
    low_rank,
    missingness,
    mood_effects,
    mood_regression,
)
from panelwash.plans import modelling
from panelwash.queries import inputs
from panelwash.sources.scratch import new_scratch_path
from panelwash.study import KEY_VARIABLES, MODELLED_VARIABLES


def mood_participant_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate participant and day effects on mood, each controlling for the other."""
    return mood_effects.fit_participant_day_effects(
        inputs.load_masked_series(spark, data_dir, ["mood"])
    )


def low_rank_panel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily means from the same day's other variables using a low-rank model."""
    return low_rank.impute_panel_low_rank(
        inputs.load_masked_series(spark, data_dir, MODELLED_VARIABLES)
    )


def impute_mood_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing mood ratings by regression on the other ratings recorded with them."""
    return mood_regression.impute_mood_by_regression(
        inputs.load_masked_series(spark, data_dir, mood_regression.RATING_VARIABLES)
    )


def missingness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios for the predictors of missingness in the key variables."""
    return missingness.fit_missingness_model(
        inputs.load_series(spark, data_dir, KEY_VARIABLES)
    )


def forecast_next_day_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts of next-day mood alongside a carry-forward baseline."""
    return modelling.run_forecast(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "forecast")
    )


def cluster_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group participants into four clusters by app category usage."""
    return clusters.cluster_participants(inputs.load_raw(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score per participant-day from mood, activity and screen use."""
    return anomalies.score_daily_anomalies(
        inputs.load_masked_series(spark, data_dir, KEY_VARIABLES)
    )


def multiple_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalogue variable's daily mean and its uncertainty, pooled over ten imputations."""
    return modelling.run_multiple_imputation(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "imputation")
    )
