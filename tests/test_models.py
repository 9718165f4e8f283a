"""Test the models against NumPy reference fits on the full dataset, or against held-out values."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelwash import merge_duplicates, merge_into_series
from panelwash.models.anomalies import score_daily_anomalies
from panelwash.models.clusters import cluster_participants
from panelwash.models.completions import draw_imputations, pool_means
from panelwash.models.forecast import forecast_errors, forecast_next_day_mood
from panelwash.models.missingness import fit_missingness_model
from panelwash.models.mood_regression import impute_mood_by_regression
from panelwash.models.normal_fit import MAX_FETCHED_PRODUCTS
from panelwash.queries import inputs, models
from panelwash.queries.inputs import IN_CATALOGUE, IS_KEY_VARIABLE
from panelwash.sources.tables import create_small_table
from panelwash.study import (
    APP_VARIABLES,
    VARIABLE_CATALOGUE,
    KEY_VARIABLES,
    MODELLED_VARIABLES,
)
from tests.compare import assert_rows, assert_same_table, query_cleaning_stages
from tests.studies import readings, make_series_rows


def build_daily_matrix(study_dir: str, variables) -> pd.DataFrame:
    daily_pdf = query_cleaning_stages("SELECT * FROM daily", study_dir)
    return daily_pdf.pivot(index=["id", "day"], columns="variable", values="mean")[
        list(variables)
    ].dropna(how="all")


def test_participant_and_day_effects_match_ridge_regression(spark, odd_study):
    mood_pdf = query_cleaning_stages(
        """SELECT id, time[:10] AS day, value_numeric AS mood FROM masked
           WHERE variable = 'mood' AND instant IS NOT NULL AND mood IS NOT NULL""",
        odd_study,
    )
    design_matrix = pd.concat(
        {
            factor: pd.get_dummies(mood_pdf[factor], dtype=int)
            for factor in ("id", "day")
        },
        axis=1,
    )
    x = design_matrix.to_numpy()
    mean = mood_pdf.mood.mean()
    effects = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (mood_pdf.mood - mean)
    )
    expected = [
        (*label, n, mean + effect)
        for label, n, effect in zip(design_matrix.columns, x.sum(axis=0), effects)
    ]
    assert_rows(models.mood_participant_day_effects(spark, odd_study), expected)


@pytest.mark.parametrize(
    "fetched",
    [MAX_FETCHED_PRODUCTS, 200],
    ids=["all patterns fetched", "rare ones distributed"],
)
def test_low_rank_fill_matches_soft_thresholded_svd(
    spark, odd_study, monkeypatch, fetched
):
    monkeypatch.setattr("panelwash.models.normal_fit.MAX_FETCHED_PRODUCTS", fetched)
    matrix = build_daily_matrix(odd_study, MODELLED_VARIABLES)
    scaled = ((matrix - matrix.mean()) / matrix.std()).to_numpy()
    is_missing = np.isnan(scaled)
    fit = np.zeros(scaled.shape)
    penalty = 0.2 * np.linalg.norm(np.nan_to_num(scaled), 2)
    for _ in range(2_000):
        u, singular_values, vt = np.linalg.svd(
            np.where(is_missing, fit, scaled), full_matrices=False
        )
        fit = u * np.maximum(singular_values - penalty, 0) @ vt
    estimates = fit * matrix.std().to_numpy() + matrix.mean().to_numpy()
    expected = [
        (*matrix.index[i], matrix.columns[j], estimates[i, j])
        for i, j in zip(*np.nonzero(is_missing))
    ]
    assert_rows(models.low_rank_panel_fill(spark, odd_study), expected, tolerance=1e-6)


def test_mood_imputation_matches_least_squares(spark, odd_study):
    pdf = query_cleaning_stages(
        """SELECT id, time, mood.value_numeric AS mood, 1 AS one, valence.value_numeric AS valence,
                  arousal.value_numeric AS arousal, usual
           FROM (SELECT *, avg(value_numeric) OVER (PARTITION BY id) AS usual
                 FROM masked WHERE variable = 'mood') AS mood
           JOIN (SELECT * FROM masked WHERE variable = 'circumplex.valence') AS valence USING (id, time)
           JOIN (SELECT * FROM masked WHERE variable = 'circumplex.arousal') AS arousal USING (id, time)""",
        odd_study,
    ).dropna(subset=["valence", "arousal", "usual"])
    x = pdf[["one", "valence", "arousal", "usual"]].to_numpy()
    is_observed = pdf.mood.notna()
    pdf["estimate"] = np.clip(
        x @ np.linalg.lstsq(x[is_observed], pdf.mood[is_observed])[0], 1, 10
    )
    assert not is_observed.all()
    assert_rows(
        models.impute_mood_by_regression(spark, odd_study),
        pdf[~is_observed][["id", "time", "estimate"]].values,
    )


def test_missingness_model_converges_to_zero_gradient(spark, odd_study):
    training_pdf = query_cleaning_stages(
        f"""SELECT value_numeric IS NULL AS missing, 1 AS intercept,
                   lag(value_numeric IS NULL) OVER (PARTITION BY id, variable ORDER BY time) AS previous_missing,
                   hour(instant) < 6 AS night, variable = 'activity' AS is_activity, variable = 'screen' AS is_screen
            FROM merged WHERE {IS_KEY_VARIABLE}""",
        odd_study,
    )
    training_pdf = training_pdf.dropna().astype(float)
    fit = models.missingness_model(spark, odd_study).toArrow().to_pandas()
    x = training_pdf[fit.term].to_numpy()
    coefficients = np.log(fit.odds_ratio)
    gradient = x.T @ (
        1 / (1 + np.exp(-x @ coefficients)) - training_pdf.missing
    ) + coefficients * (fit.term != "intercept")
    assert list(fit.n_cases) == [len(training_pdf)] * 5
    assert np.abs(gradient).max() < 1e-8


def test_daily_anomaly_scores_match_squared_mahalanobis_distances(spark, odd_study):
    daily_pdf = build_daily_matrix(odd_study, KEY_VARIABLES).dropna()
    centred = (daily_pdf - daily_pdf.mean()).to_numpy()
    scores = (centred @ np.linalg.inv(daily_pdf.cov()) * centred).sum(axis=1)
    expected = (
        daily_pdf.assign(score=scores, is_unusual=scores > 11.345).reset_index().values
    )
    assert_rows(models.unusual_days(spark, odd_study), expected)


def test_unidentifiable_models_return_null_scores_or_no_rows(spark):
    moods = [3, 4, 5, 6, 8]
    rows = [
        (f"P{entity}", f"2024-03-0{day + 1} 10:00:00", variable, str(mood + entity))
        for entity in range(2)
        for day, mood in enumerate(moods)
        for variable in MODELLED_VARIABLES
    ]
    collinear_series = merge_into_series(readings(spark, rows))
    assert_rows(
        score_daily_anomalies(collinear_series).select("score", "is_unusual"),
        [(None, False)] * 10,
    )
    assert fit_missingness_model(collinear_series).collect() == []
    series_with_gap = merge_into_series(
        readings(spark, [(*rows[0][:3], None), *rows[1:]])
    )
    assert impute_mood_by_regression(series_with_gap).collect() == []


def test_forecasts_cover_holdout_set_and_beat_baseline(spark, data_root):
    study_dir = str(data_root / "sf0.01")
    samples_pdf = query_cleaning_stages(
        """, moods AS (
               SELECT id, instant::DATE AS day, avg(value_numeric) AS mood FROM merged
               WHERE variable = 'mood' AND value_numeric BETWEEN 1 AND 10 GROUP BY ALL)
           SELECT today.id, today.day, today.mood AS actual, yesterday.mood AS baseline
           FROM moods AS today JOIN moods AS yesterday ON yesterday.id = today.id AND yesterday.day = today.day - 1
           ORDER BY today.day""",
        study_dir,
    )
    holdout_pdf = pd.concat(
        group.tail(math.ceil(len(group) / 5)) for _, group in samples_pdf.groupby("id")
    )
    forecasts_df = models.forecast_next_day_mood(spark, study_dir)
    assert_rows(
        forecasts_df.where(F.col("forecast").between(1, 10)).drop("forecast"),
        holdout_pdf.values,
    )
    errors = forecast_errors(forecasts_df).first()
    assert errors.forecast_rmse < 0.95 * errors.baseline_rmse


def test_forecasts_do_not_leak_target_day_data(spark):
    def collect_forecasts(moods):
        rows = [
            ("A", f"2024-03-{day + 10} 10:00:00", variable, str(mood * scale))
            for day, mood in enumerate(moods)
            for variable, scale in (("mood", 1), ("activity", 0.1))
        ]
        return [
            row.forecast
            for row in forecast_next_day_mood(
                merge_duplicates(readings(spark, rows))
            ).collect()
        ]

    assert collect_forecasts([5, 7, 4, 8, 6, 1]) == pytest.approx(
        collect_forecasts([5, 7, 4, 8, 6, 10])
    )
    assert collect_forecasts([5, 9]) == [5]
    assert collect_forecasts([2, 9, 9]) == [10]


def test_clusters_are_a_deterministic_fixed_point_of_k_means(spark, data_root):
    study_dir = str(data_root / "sf0.01")
    usage_pdf = query_cleaning_stages(
        "SELECT id, variable FROM merged WHERE value_numeric IS NOT NULL", study_dir
    )
    counts = pd.crosstab(usage_pdf.id, usage_pdf.variable)[list(APP_VARIABLES)]
    counts = counts[counts.sum(axis=1) >= 20]
    result = models.cluster_participants(spark, study_dir).toArrow()
    assert_same_table(
        result,
        cluster_participants(
            inputs.load_raw(spark, study_dir).repartition(3)
        ).toArrow(),
    )

    assignments = result.to_pandas().set_index("id").sort_index()
    assert assignments.n_uses.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(assignments.n_uses, axis=0)
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(assignments.cluster)
    np.testing.assert_allclose(distances.min(axis=1), assignments.distance, atol=1e-12)


@pytest.mark.parametrize("n_profiles", [2, 5])
def test_no_empty_clusters_with_few_distinct_profiles(spark, n_profiles):
    app_usage = {
        (f"P{entity}", APP_VARIABLES[min(entity, n_profiles - 1)]): [1] * 20
        for entity in range(30)
    }
    assignments = cluster_participants(
        readings(spark, make_series_rows(app_usage))
    ).collect()
    assert len(assignments) == 30
    assert {row.cluster for row in assignments} == set(range(min(n_profiles, 4)))


def test_multiple_imputation_corrects_missing_at_random_bias(spark):
    rng = np.random.default_rng(11)
    activity = rng.normal(0, 1, 3_000)
    mood = 6 + activity + rng.normal(0, 0.5, 3_000)
    is_missing = rng.random(3_000) < np.where(activity < 0, 0.7, 0.1)
    rows = [
        (
            f"P{i // 10}",
            date(2024, 3, 1 + i % 10),
            None if is_missing[i] else mood[i],
            activity[i],
            None,
        )
        for i in range(3_000)
    ]
    panel_df = create_small_table(
        spark, rows, "id string, day date, mood double, activity double, screen double"
    )
    imputations_df = draw_imputations(panel_df, KEY_VARIABLES, n_imputations=8)
    pooled = {row.variable: row for row in pool_means(imputations_df).collect()}
    assert pooled.keys() == {"mood", "activity"}
    assert (
        pooled["mood"].ci_low
        < mood.mean()
        < pooled["mood"].ci_high
        < pooled["mood"].observed_mean
    )
    assert pooled["activity"].missing_information == pytest.approx(0)

    draws = imputations_df.where("variable = 'mood'").toArrow().to_pandas()
    draws["row"] = draws.id.str[1:].astype(int) * 10 + [
        day.day - 1 for day in draws.day
    ]
    assert list(draws.is_imputed) == list(is_missing[draws.row])
    assert (draws.value == mood[draws.row])[~draws.is_imputed].all()
    assert (draws.value - 6 - activity[draws.row])[
        draws.is_imputed
    ].std() == pytest.approx(0.5, rel=0.1)

    participant_means = (
        draws.groupby(["imputation", "id"]).value.mean().groupby("imputation")
    )
    within_variance = (participant_means.var() / 300).mean()
    between_variance = participant_means.mean().var()
    assert pooled["mood"].std_error == pytest.approx(
        math.sqrt(within_variance + (1 + 1 / 8) * between_variance)
    )


def test_multiple_imputation_covers_all_variables_on_edge_case_data(spark, odd_study):
    daily_pdf = query_cleaning_stages(
        f"""SELECT id, instant::DATE AS day, variable, avg(value_numeric) AS mean, sum(value_numeric) AS total
            FROM masked WHERE instant IS NOT NULL AND {IN_CATALOGUE} GROUP BY ALL""",
        odd_study,
    ).set_index(["id", "day", "variable"])
    means = daily_pdf["mean"].unstack().dropna(how="all")
    matrix = (
        daily_pdf["total"]
        .unstack(fill_value=0)
        .reindex(index=means.index, columns=VARIABLE_CATALOGUE, fill_value=0)
    )
    matrix[list(MODELLED_VARIABLES)] = means[list(MODELLED_VARIABLES)]

    pooled_df = models.multiple_imputation(spark, odd_study)
    assert_rows(
        pooled_df.select("variable", "n_observed", "n_imputed", "observed_mean"),
        [
            (variable, values.count(), values.isna().sum(), values.mean())
            for variable, values in matrix.items()
        ],
    )
    assert all(
        row.ci_low < row.estimate < row.ci_high
        for row in pooled_df.where("n_imputed > 0").collect()
    )


def test_imputations_are_independent_of_driver_fetch_limit(spark, monkeypatch):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 1)) + rng.normal(size=(400, 3))
    rows = [
        (f"P{n}", None, *(None if rng.random() < 0.1 else value for value in row))
        for n, row in enumerate(values)
    ]
    panel_df = create_small_table(
        spark, rows, "id string, day date, mood double, activity double, screen double"
    )
    expected = draw_imputations(panel_df, KEY_VARIABLES, n_imputations=2).toArrow()
    monkeypatch.setattr("panelwash.models.normal_fit.MAX_FETCHED_PRODUCTS", 100)
    assert_same_table(
        draw_imputations(panel_df, KEY_VARIABLES, n_imputations=2).toArrow(),
        expected,
        tolerance=1e-5,
    )


@pytest.mark.parametrize(
    ("module", "query"),
    [
        ("missingness", models.missingness_model),
        ("clusters", models.cluster_participants),
        ("normal_fit", models.multiple_imputation),
    ],
)
def test_fit_raises_on_non_convergence(spark, small_study, monkeypatch, module, query):
    monkeypatch.setattr(f"panelwash.models.{module}._MAX_ITERATIONS", 1)
    monkeypatch.setattr("panelwash.models.clusters._MAX_STARTS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        query(spark, small_study)


@pytest.mark.parametrize(
    "query",
    [
        models.mood_participant_day_effects,
        models.low_rank_panel_fill,
        models.impute_mood_by_regression,
        models.missingness_model,
        models.forecast_next_day_mood,
        models.cluster_participants,
        models.unusual_days,
        models.multiple_imputation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_study, query):
    assert query(spark, empty_study).collect() == []
