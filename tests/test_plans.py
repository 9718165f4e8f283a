"""Test the structure of the physical plans, which determines how the jobs scale."""

from __future__ import annotations

import re

import pytest

from panelwash import run_cleaning
from panelwash.operators.fill import impute
from panelwash.operators.outliers import mask_outliers
from panelwash.operators.series import merge_and_sort
from panelwash.queries import (
    cleaning,
    gaps,
    inputs,
    outliers,
    preparation,
    profiling,
    timeline,
)
from panelwash.skew.cuts import CHUNK_COLUMN, GROUP_ROWS_SETTING
from tests.plans import get_physical_plan, count_rows_read, count_rows_read_per_stage


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (preparation.coerce_numeric, 0),
        (preparation.merge_duplicates, 1),
        (cleaning.clean, 1),
        (profiling.presence_matrix, 1),
        (profiling.downsample_sequences, 1),
        (outliers.iqr_fences, 1),
        (outliers.rolling_iqr_outliers, 1),
        (outliers.mask_outliers_until_stable, 1),
        (outliers.robust_series_levels, 1),
        (gaps.fill_candidates, 1),
        (gaps.gap_runs, 1),
        (gaps.series_quality, 1),
        (timeline.hourly_activity_grid, 1),
        (timeline.daily_panel, 2),
        (timeline.usage_before_mood, 3),
    ],
    ids=lambda param: getattr(param, "__name__", param),
)
def test_operators_share_shuffles_and_stay_in_the_jvm(
    spark, small_study, query, shuffles
):
    plan = get_physical_plan(query(spark, small_study))
    assert count_shuffles(plan) == shuffles
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_cleaning_sorts_once(spark, small_study):
    assert get_physical_plan(cleaning.clean(spark, small_study)).count("- Sort ") == 1


def test_sorted_output_adds_no_extra_shuffle(either_spark, odd_study):
    raw_df = inputs.load_raw(either_spark, odd_study)
    plan = get_physical_plan(
        merge_and_sort(raw_df, lambda series: impute(mask_outliers(series)))
    )
    chunk_shuffles = len(
        re.findall(rf"Exchange hashpartitioning\(.*{CHUNK_COLUMN}", plan)
    )
    assert (
        count_shuffles(plan) - chunk_shuffles == 1
        and chunk_shuffles <= 1
        and "rangepartitioning" not in plan
    )


def test_cleaning_uses_one_sampling_pass_one_shuffle_and_one_sort(
    spark, data_root, set_conf, tmp_path
):
    set_conf(GROUP_ROWS_SETTING, 10_000)
    raw_df = inputs.load_raw(spark, str(data_root / "sf0.01"))
    n_rows = raw_df.count()
    assert (
        count_rows_read_per_stage(spark, lambda: run_cleaning(raw_df, str(tmp_path)))
        == [n_rows] * 3
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("cleaned/*.csv")]
    assert len(file_sizes) == 8 and max(file_sizes) < 1.5 * sum(file_sizes) / 8

    plan = get_physical_plan(
        merge_and_sort(raw_df, lambda series: impute(mask_outliers(series)))
    )
    assert count_shuffles(plan) == plan.count("- Sort ") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_study, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    assert "EqualTo(variable,mood)" in get_physical_plan(
        preparation.observed_values(spark, small_study)
    )
    assert "EqualTo(id,someone)" in get_physical_plan(
        preparation.entity_slice(spark, small_study, "someone")
    )
    pruned_schema = "ReadSchema: struct<id:string,time:string,variable:string>"
    assert pruned_schema in get_physical_plan(
        preparation.duplicate_report(spark, small_study)
    )
    assert "src_order" not in get_physical_plan(
        outliers.flag_outliers(spark, small_study)
    )


@pytest.mark.parametrize(
    "query",
    [timeline.silent_periods, timeline.daily_panel, preparation.merge_by_instant],
)
def test_timestamps_are_parsed_once(spark, small_study, query):
    assert get_physical_plan(query(spark, small_study)).count("RLIKE(time") == 1


def test_preview_indexes_only_the_first_participants(spark, small_study, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(profiling.presence_preview(spark, small_study))
    assert "TakeOrderedAndProject" in plan and re.search(
        r"(?<!Not\()In\(id, \[[^,]*(,[^,]*){4}\]\)", plan
    )


@pytest.mark.parametrize(
    ("query", "passes"),
    [(profiling.profile_readings, 8), (preparation.validate_readings, 1)],
)
def test_number_of_passes_over_input_is_bounded(spark, data_root, query, passes):
    study_dir = str(data_root / "sf0.01")
    n_rows = inputs.load_raw(spark, study_dir).count()
    assert (
        n_rows
        <= count_rows_read(spark, lambda: query(spark, study_dir))
        <= passes * n_rows
    )
