"""Test profiling reports against hand-computed or NumPy reference results."""

from __future__ import annotations

import numpy as np
import pytest

from panelwash import merge_duplicates
from panelwash.operators.distribution import Distributions, histogram, kde
from panelwash.operators.duplicates import (
    to_partial_aggregates,
    merge_partial_aggregates,
)
from panelwash.operators.selection import entity_slice
from panelwash.operators.sequence import presence_matrix, record_index, value_sequence
from tests.compare import assert_rows
from tests.studies import readings, make_series_rows


def make_merged_readings(spark, **values):
    return merge_duplicates(
        readings(
            spark,
            make_series_rows(
                {("A", variable): series for variable, series in values.items()}
            ),
        )
    )


@pytest.mark.parametrize("n_bins", [None, 10])
def test_histograms_match_numpy_including_values_on_bin_edges(spark, n_bins):
    samples = {
        "screen": np.random.default_rng(5).lognormal(3, 1.5, 400),
        "activity": np.arange(31) / 10,
        "mood": np.full(3, 5.0),
    }
    expected = []
    for variable, values in samples.items():
        counts, edges = np.histogram(values, n_bins or "auto")
        expected += [
            (variable, index, edges[index], edges[index + 1], count)
            for index, count in enumerate(counts)
        ]
    assert_rows(
        histogram(make_merged_readings(spark, **samples), n_bins=n_bins), expected
    )


def test_kde_skips_variables_without_variance(spark):
    density_df = kde(
        make_merged_readings(
            spark, screen=[1, 2, 3, 4, 100], mood=[5, 5, 5], activity=[None, 0.5]
        ),
        grid_size=2,
    )
    assert_rows(
        density_df,
        [
            ("screen", 0, 1, 0.010096673, 0.999571),
            ("screen", 1, 100, 0.002611181, 0.258507),
        ],
        1e-6,
    )


def test_extreme_values_do_not_overflow(spark):
    distributions = Distributions(
        make_merged_readings(spark, screen=[1, 2, 1e200], activity=[1e308, 1.5e308])
    )
    assert_rows(
        distributions.describe().select("variable", "mean", "std"),
        [
            ("screen", 1e200 / 3, 1e200 / 3**0.5),
            ("activity", 1.25e308, 0.5e308 / 2**0.5),
        ],
    )
    for density_df in (
        distributions.density(["screen"], grid_size=3),
        distributions.approximate_density(["screen"], grid_size=3),
    ):
        assert_rows(density_df.select("x"), [(1.0,), (5e199,), (1e200,)])
    duplicates_df = readings(
        spark,
        [("A", "1", "screen", "1e308")] * 2 + [("A", "2", "screen", "1e-320")] * 2,
    )
    for merged_df in (
        merge_duplicates(duplicates_df),
        merge_partial_aggregates(to_partial_aggregates(duplicates_df)),
    ):
        assert_rows(
            merged_df.select("value_numeric"), [(1e308,), (1e-320,)], tolerance=0
        )


def test_describe_handles_single_value_and_all_null_variables(spark):
    summary_df = Distributions(
        make_merged_readings(spark, mood=[4], call=[None, "err"], battery=[1])
    ).describe()
    assert_rows(
        summary_df, [("mood", 1, 4, None, 4, 4, 4, 4, 4), ("call", 0, *[None] * 7)]
    )


def test_excluded_records_leave_gaps_in_record_index(spark):
    rows = [
        ("A", "11:00:00", "mood", "7"),
        ("A", "11:00:00", "appCat.game", "30"),
        ("A", "10:00:00", "appCat.game", None),
        ("A", "09:00:00", "call", "1"),
        ("A", "08:00:00", "mood", "6"),
        ("B", "08:00:00", "mood", "2"),
    ]
    indexed_df = record_index(merge_duplicates(readings(spark, rows)))
    presence_df = presence_matrix(indexed_df, ["appCat.game", "mood"])
    assert presence_df.columns == ["id", "record_index", "appCat.game", "mood"]
    assert_rows(
        presence_df,
        [
            ("A", 0, 0, 1),
            ("A", 2, 0, 0),
            ("A", 3, 1, 0),
            ("A", 4, 0, 1),
            ("B", 0, 0, 1),
        ],
    )
    assert_rows(
        value_sequence(indexed_df).drop("variable"),
        [("A", 0, 6), ("A", 4, 7), ("B", 0, 2)],
    )


def test_entity_slice_defaults_to_first_participant_with_complete_key(spark):
    rows = [
        ("A", "NA", "mood", "1"),
        ("#NA", "1", "mood", "2"),
        ("C", "1", "mood", "3"),
        ("B", "1", "x", "4"),
    ]
    raw_df = readings(spark, rows)
    assert_rows(entity_slice(raw_df).select("value"), [("4",)])
    assert_rows(entity_slice(raw_df, "C").select("value"), [("3",)])
