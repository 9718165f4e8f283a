"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelwash.queries import estimates
from panelwash.queries.inputs import IN_CATALOGUE
from tests.compare import query_cleaning_stages


@pytest.fixture(params=["generated", "odd", "empty"])
def case(request, spark, cutting_spark, data_root, odd_study, empty_study):
    """Return a session and a study directory. The generated study is large enough for the sketches to become lossy."""
    cases = {
        "generated": (spark, str(data_root / "sf0.01")),
        "odd": (cutting_spark, odd_study),
        "empty": (spark, empty_study),
    }
    return cases[request.param]


def get_sorted_values_by_group(
    study_dir: str, group_cols: list[str]
) -> dict[tuple, np.ndarray]:
    pdf = query_cleaning_stages(
        f"SELECT id, variable, value_numeric FROM merged WHERE {IN_CATALOGUE}",
        study_dir,
    )
    return {
        key: np.sort(group.value_numeric.dropna())
        for key, group in pdf.groupby(group_cols)
    }


def assert_near_rank(
    estimate: float, sorted_values: np.ndarray, probability: float, rank_error: float
) -> None:
    n = len(sorted_values)
    min_rank, max_rank = np.clip(
        [
            math.floor((probability - rank_error) * n),
            math.ceil((probability + rank_error) * n) + 1,
        ],
        1,
        n,
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_percentiles_are_within_rank_error(case):
    values_by_group = get_sorted_values_by_group(case[1], ["variable"])
    rows = estimates.approx_describe_variables(*case).collect()
    assert sorted((row.variable,) for row in rows) == sorted(values_by_group)
    for row in rows:
        values = values_by_group[(row.variable,)]
        exact = (len(values), values.mean(), values.std(ddof=1), values[0], values[-1])
        assert (row.n, row.mean, row.std, row.min, row.max) == pytest.approx(exact)
        for percentile in (1, 25, 50, 75, 99):
            assert_near_rank(row[f"p{percentile:02}"], values, percentile / 100, 0.001)


def test_approx_iqr_fences_are_within_rank_error(case):
    values_by_group = {
        key: values
        for key, values in get_sorted_values_by_group(
            case[1], ["id", "variable"]
        ).items()
        if len(values)
    }
    rows = estimates.approx_iqr_fences(*case).collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_group)
    for row in rows:
        values, iqr = values_by_group[row[:2]], row.q3 - row.q1
        assert_near_rank(row.q1, values, 0.25, 0.005)
        assert_near_rank(row.q3, values, 0.75, 0.005)
        lower, upper = (
            (row.q1 - 1.5 * iqr, row.q3 + 1.5 * iqr) if iqr > 1e-9 else (None, None)
        )
        n_outliers = (
            0
            if lower is None
            else ((values < lower - 1e-9) | (values > upper + 1e-9)).sum()
        )
        assert (row.n, row.lower, row.upper, row.n_outliers) == (
            len(values),
            lower,
            upper,
            n_outliers,
        )


def test_approx_distinct_counts_are_within_tolerance(case):
    count_exprs = "count(*), count(DISTINCT id), count(DISTINCT (id, time)), count(DISTINCT value)"
    exact = query_cleaning_stages(
        f"SELECT variable, {count_exprs} FROM keyed GROUP BY variable", case[1]
    ).set_index("variable")
    rows = estimates.approx_distinct_keys(*case).collect()
    assert sorted(row.variable for row in rows) == sorted(exact.index)
    for variable, n_rows, *approx_counts in rows:
        exact_n_rows, *exact_counts = exact.loc[variable]
        assert n_rows == exact_n_rows
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
        assert [count == 0 for count in approx_counts] == [
            count == 0 for count in exact_counts
        ]


def test_approx_kde_is_within_tolerance(case):
    values_by_variable = {
        key[0]: values
        for key, values in get_sorted_values_by_group(case[1], ["variable"]).items()
        if len(set(values)) > 1
    }
    curves = dict(
        list(
            estimates.approx_kde(*case)
            .toArrow()
            .to_pandas()
            .sort_values("grid_index")
            .groupby("variable")
        )
    )
    assert curves.keys() == values_by_variable.keys()
    for variable, values in values_by_variable.items():
        grid = np.linspace(values[0], values[-1], 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curves[variable].x, grid, atol=1e-9)
        np.testing.assert_allclose(
            curves[variable].density, exact, rtol=0, atol=0.003 * exact.max()
        )


def test_approx_frequent_values_are_within_tolerance(case):
    exact = query_cleaning_stages(
        f"""SELECT variable, value, count(*) AS n, (sum(count(*)) OVER (PARTITION BY variable))::BIGINT AS total
            FROM keyed WHERE {IN_CATALOGUE} AND value IS NOT NULL GROUP BY variable, value""",
        case[1],
    )
    exact_counts = {
        (row.variable, row.value): (row.n, row.total) for row in exact.itertuples()
    }
    rows = estimates.approx_frequent_values(*case).collect()
    assert {row[:2] for row in rows} >= {
        key for key, (n, total) in exact_counts.items() if n >= 0.002 * total
    }
    for row in rows:
        n, total = exact_counts[row[:2]]
        assert (
            row.n_total == total
            and n >= 0.001 * total
            and abs(row.n - n) <= 0.001 * total
        )
