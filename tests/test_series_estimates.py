"""Test smoothing, iterative outlier removal and robust levels against brute-force results for each series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from panelwash import merge_into_series
from panelwash.operators.peeling import outliers_until_stable
from panelwash.operators.smoothing import smooth_segments
from panelwash.plans.sampling import sample_filled_series
from panelwash.queries import gaps, inputs, outliers
from panelwash.queries.inputs import IN_CATALOGUE, IS_KEY_VARIABLE
from tests.compare import assert_rows, assert_same_table, run_sql, query_cleaning_stages
from tests.studies import readings, make_series_rows


def group_by_series(stage: str, condition: str, study_dir: str):
    pdf = query_cleaning_stages(
        f"SELECT id, variable, time, value_numeric FROM {stage} WHERE {condition} ORDER BY time",
        study_dir,
    )
    return pdf.groupby(["id", "variable"])


def dense_smooth(values: np.ndarray) -> np.ndarray:
    diff_matrix = np.diff(np.eye(len(values)), axis=0)
    return np.linalg.solve(
        np.diag(~np.isnan(values)) + 4 * diff_matrix.T @ diff_matrix,
        np.nan_to_num(values),
    )


def compute_removal_passes(values: np.ndarray, is_mood: bool) -> np.ndarray:
    """Return the pass in which each value is removed as an outlier, or 0 if it is never removed."""
    passes = np.zeros(len(values), dtype=int)
    while (passes == 0).any():
        q1, q3 = np.quantile(values[passes == 0], [0.25, 0.75])
        margin = 1.5 * (q3 - q1) + 1e-9 if q3 - q1 > 1e-9 else np.inf
        is_outlier = (passes == 0) & (
            (values < q1 - margin)
            | (values > q3 + margin)
            | is_mood & ((values < 1) | (values > 10))
        )
        if not is_outlier.any():
            break
        passes[is_outlier] = passes.max() + 1
    return passes


def test_smoothing_matches_penalised_least_squares(either_spark, odd_study):
    expected = []
    for (entity, variable), group in group_by_series(
        "masked", "variable IN ('mood', 'activity')", odd_study
    ):
        values = group.value_numeric.to_numpy()
        levels = (
            [None] * len(values) if np.isnan(values).all() else dense_smooth(values)
        )
        expected += [
            (entity, time, variable, level) for time, level in zip(group.time, levels)
        ]
    assert_rows(
        gaps.smooth_and_fill_series(either_spark, odd_study).drop("value_numeric"),
        expected,
    )


def test_smoothing_interpolates_million_row_gap_linearly():
    size = 1_000_001
    null_array = pa.array([None], pa.float64())
    levels = (
        smooth_segments(
            pa.array([[0.0, *[None] * (size - 2), 10.0]]), null_array, null_array, 4.0
        )
        .flatten()
        .to_numpy()
    )
    slope = 10 / (size - 1 + 8)
    np.testing.assert_allclose(levels, slope * (4 + np.arange(size)), rtol=1e-12)


def test_iterative_outlier_removal_matches_reference_loop(either_spark, odd_study):
    expected = []
    for (entity, variable), group in group_by_series(
        "merged", f"{IN_CATALOGUE} AND value_numeric IS NOT NULL", odd_study
    ):
        passes = compute_removal_passes(
            group.value_numeric.to_numpy(), variable == "mood"
        )
        rows_with_pass = zip(group.time, group.value_numeric, passes)
        expected += [
            (entity, time, variable, value, n) for time, value, n in rows_with_pass if n
        ]
    assert max(row[-1] for row in expected) > 2
    assert_rows(outliers.mask_outliers_until_stable(either_spark, odd_study), expected)


def test_iterative_outlier_removal_has_no_pass_limit(spark):
    values = 1.2 ** np.arange(2_000)
    rows = make_series_rows({("A", "screen"): values})
    passes = compute_removal_passes(values, is_mood=False)
    assert passes.max() > 15
    outliers_df = outliers_until_stable(merge_into_series(readings(spark, rows)))
    assert_rows(
        outliers_df.drop("value_numeric"),
        [(*row[:3], n) for row, n in zip(rows, passes) if n],
    )


def test_huber_levels_match_bisection(either_spark, odd_study):
    expected = []
    for key, group in group_by_series(
        "merged", f"{IS_KEY_VARIABLE} AND value_numeric IS NOT NULL", odd_study
    ):
        values = group.value_numeric.to_numpy()
        median = np.median(values)
        scale = 1.4826 * np.median(np.abs(values - median))
        low, high = (values.min(), values.max()) if scale > 1e-9 else (median, median)
        while high - low > 1e-11:
            midpoint = (low + high) / 2
            huber_score = np.clip((values - midpoint) / scale, -1.345, 1.345).sum()
            low, high = (midpoint, high) if huber_score > 0 else (low, midpoint)
        expected.append((*key, len(values), median, scale, low))
    assert_rows(outliers.robust_series_levels(either_spark, odd_study), expected)


def test_sample_contains_entire_series_with_gaps_and_is_partition_independent(
    spark, small_study
):
    raw_df = inputs.load_raw(spark, small_study)
    sample = sample_filled_series(raw_df, per_variable=3).toArrow()
    assert_same_table(
        sample, sample_filled_series(raw_df.repartition(5), per_variable=3).toArrow()
    )

    sampled_keys = sample.group_by(["id", "variable"]).aggregate([])
    assert (
        sorted(sampled_keys["variable"].to_pylist())
        == ["activity"] * 3 + ["mood"] * 3 + ["screen"] * 3
    )
    all_series = run_sql(gaps.FILL_CANDIDATES_SQL, small_study)
    assert_same_table(
        sample,
        all_series.join(sampled_keys, sampled_keys.column_names, join_type="inner"),
    )
    non_null_fraction = (
        sample.to_pandas()
        .groupby(["id", "variable"])
        .value_numeric.agg(lambda values: values.notna().mean())
    )
    assert non_null_fraction.between(0, 1, inclusive="neither").all()


@pytest.mark.parametrize(
    "query",
    [
        gaps.smooth_and_fill_series,
        gaps.sample_series_for_review,
        outliers.mask_outliers_until_stable,
        outliers.robust_series_levels,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_study, query):
    assert query(spark, empty_study).collect() == []
