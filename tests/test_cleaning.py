"""Tests for the cleaning rules: hand-computed examples and property-based checks."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelwash import (
    ColumnNames,
    OutlierPolicy,
    as_readings,
    as_series,
    clean,
    merge_duplicates,
    merge_into_series,
)
from panelwash.functions.times import clock_order
from panelwash.operators.fill import (
    with_fill_candidates,
    fill_short_gaps,
    impute,
    interpolate_by_time,
)
from panelwash.operators.outliers import mask_outliers
from panelwash.queries import gaps
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.studies import readings, make_series_rows

_ = None

# Maps (id, variable) to its raw, outlier-masked, forward-filled and interpolated values.
CASES = {
    ("trailing outlier", "screen"): (
        [1, 2, 3, 4, 100],
        [1, 2, 3, 4, _],
        [1, 2, 3, 4, 4],
        [1, 2, 3, 4, 4],
    ),
    ("interior outlier", "screen"): (
        [1, 2, 100, 3, 4],
        [1, 2, _, 3, 4],
        [1, 2, 2, 3, 4],
        [1, 2, 2.5, 3, 4],
    ),
    ("on the fence", "screen"): ([1, 2, 3, 4, 7],) * 4,
    ("one pass only", "screen"): (
        [1, 2, 3, 4, 10, 100],
        [1, 2, 3, 4, 10, _],
        *[[1, 2, 3, 4, 10, 10]] * 2,
    ),
    ("no spread", "call"): ([1, 1, 1, 1, 50],) * 4,
    ("range without spread", "mood"): (
        [7, 7, 11, 7, 7],
        [7, 7, _, 7, 7],
        [7] * 5,
        [7] * 5,
    ),
    ("inclusive range", "mood"): (
        [0, 1, 5, 10, 11],
        [_, 1, 5, 10, _],
        [1, 1, 5, 10, 10],
        [1, 1, 5, 10, 10],
    ),
    ("outlier in range", "mood"): (
        [1, 6, 7, 7, 8],
        [_, 6, 7, 7, 8],
        [6, 6, 7, 7, 8],
        [6, 6, 7, 7, 8],
    ),
    ("no range rule", "circumplex.valence"): ([-9, 0, 9],) * 4,
    ("many gaps", "activity"): (
        [_, 2, _, _, 8, _],
        [_, 2, _, _, 8, _],
        [2, 2, 2, 2, 8, 8],
        [2, 2, 4, 6, 8, 8],
    ),
    ("one value", "screen"): ([_, 5, _], [_, 5, _], [5, 5, 5], [5, 5, 5]),
    ("no value", "activity"): ([_, "oops", _], [_] * 3, [_] * 3, [_] * 3),
    ("not in catalogue", "battery"): (
        [1, 2, _, 3, 100],
        [1, 2, _, 3, 100],
        [1, 2, 2, 3, 100],
        [1, 2, 2.5, 3, 100],
    ),
}


def collect_numeric_values(df) -> list:
    return [
        row.value_numeric
        for row in df.select("time", "value_numeric").orderBy("time").collect()
    ]


def test_outlier_masking_and_imputation_match_expected_values(spark):
    rows = make_series_rows({key: stages[0] for key, stages in CASES.items()})
    expected = [values for stages in CASES.values() for values in zip(*stages[1:])]
    filled_df = with_fill_candidates(
        mask_outliers(merge_into_series(readings(spark, rows)))
    )
    assert_rows(
        filled_df.select(
            "id", "time", "value_numeric", "value_imputed_ffill", "value_imputed_linear"
        ),
        [(*row[:2], *values) for row, values in zip(rows, expected, strict=True)],
    )


def test_merge_duplicates_averages_numbers_and_keeps_first_text(spark):
    rows = [
        ("A", "1", "mood", text) for text in (None, "NA", "oops", "6", "6", "9")
    ] + [("NA", "1", "mood", "1")]
    assert_rows(
        merge_duplicates(readings(spark, rows).orderBy("value")),
        [("A", "1", "mood", 7.0, "oops")],
    )


def test_clock_order_changes_fill_order_but_not_keys(spark):
    samples = [
        ("9:05:00", "3"),
        ("09:05:00", "1"),
        ("10:00:00", None),
        ("25:00:00", "8"),
        ("34:56.7", None),
    ]
    raw_df = readings(spark, [("A", time, "battery", value) for time, value in samples])
    assert collect_numeric_values(clean(raw_df)) == [1, 1, 8, 8, 3]
    assert collect_numeric_values(clean(raw_df, time_order=clock_order)) == [
        1,
        3,
        8,
        8,
        3,
    ]


def test_clean_supports_custom_columns_and_outlier_policy(spark):
    pulses = [60.0, 61, 62, 66, 63, 20]
    rows = [
        (hour, 7, datetime(2024, 1, 1, hour), "pulse", value)
        for hour, value in enumerate(pulses)
    ]
    source_df = create_small_table(
        spark,
        rows,
        "row int, patient bigint, at timestamp_ntz, `sign.name` string, reading double",
    )
    raw_df = as_readings(
        source_df, ColumnNames("patient", "at", "sign.name", "reading"), order="row"
    )
    assert collect_numeric_values(
        clean(raw_df, policy=OutlierPolicy(fenced=(), ranges={"pulse": (30, None)}))
    )[3:] == [66, 63, 63]
    assert collect_numeric_values(
        clean(raw_df, "linear", OutlierPolicy(fenced=["pulse"], k=1.0))
    )[3:] == [62.5, 63, 63]


def test_long_gaps_stay_null_and_interpolation_is_time_weighted(spark):
    series = merge_into_series(
        readings(
            spark, make_series_rows({("A", "battery"): [_, 1, _, _, _, 5, _, _, 8]})
        )
    )
    assert collect_numeric_values(fill_short_gaps(series, max_gap=2)) == [
        1,
        1,
        _,
        _,
        _,
        5,
        5,
        5,
        8,
    ]

    samples = [
        ("00:00:00", "0"),
        ("00:00:00.0", None),
        ("00:00:01", None),
        ("00:00:04", "8"),
        ("00:00:2", None),
    ]
    irregular_df = readings(
        spark,
        [("A", f"2024-03-01 {time}", "battery", value) for time, value in samples],
    )
    assert collect_numeric_values(
        interpolate_by_time(merge_into_series(irregular_df))
    ) == [0, 0, 2, 8, _]


def test_clean_rejects_unknown_fill_method_and_missing_columns(spark):
    raw_df = readings(spark, [])
    with pytest.raises(ValueError, match="unknown fill method 'spline'"):
        clean(raw_df, "spline")
    with pytest.raises(ValueError, match=r"lacks the column\(s\) time, value"):
        clean(raw_df.drop("time", "value"))


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-5, 5) | st.floats(-1e4, 1e4), min_size=1),
        min_size=20,
        max_size=40,
    )
)
def test_imputation_matches_pandas_on_repartitioned_input(spark, sequences):
    rows = make_series_rows(
        {(str(entity), "battery"): values for entity, values in enumerate(sequences)}
    )
    series = as_series(merge_duplicates(readings(spark, rows).repartition(5)))
    pandas_series = [pd.Series(values, dtype=float) for values in sequences]
    for method, fill in (("ffill", pd.Series.ffill), ("linear", pd.Series.interpolate)):
        expected = [
            None if pd.isna(value) else value
            for values in pandas_series
            for value in fill(values).bfill()
        ]
        assert_rows(
            impute(series, method).select("id", "time", "value_numeric"),
            [(*row[:2], value) for row, value in zip(rows, expected, strict=True)],
        )


@pytest.mark.parametrize(
    "query", [gaps.choose_fill_methods, gaps.fill_error_by_gap_length]
)
def test_fill_reports_include_variables_not_in_catalogue(spark, odd_study, query):
    assert {"mood", "appCat.game", "battery"} <= {
        row.variable for row in query(spark, odd_study).collect()
    }
