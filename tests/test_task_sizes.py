"""Tests that series operations keep rows per task bounded, even with few shuffle partitions configured."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelwash.queries import cleaning, gaps, models, outliers, timeline
from panelwash.skew import OrderedGroups, last_before
from panelwash.skew.cuts import GROUP_ROWS_SETTING
from tests.compare import assert_rows
from tests.plans import get_physical_plan, mean_shuffle_rows_per_task

TASK_ROWS = 400

SERIES_QUERIES = [
    outliers.robust_series_levels,
    gaps.series_autocorrelation,
    gaps.series_quality,
    models.missingness_model,
    gaps.interpolate_by_time,
    models.low_rank_panel_fill,
    timeline.daily_panel,
    outliers.stuck_value_runs,
    gaps.gap_runs,
    cleaning.completeness_check,
    gaps.fill_forward_backward,
    gaps.fill_short_gaps,
    gaps.fill_with_variable_median,
    gaps.choose_fill_methods,
    cleaning.clean_by_rule_table,
    gaps.compare_imputations,
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, set_conf) -> None:
    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", TASK_ROWS)
    set_conf("spark.sql.shuffle.partitions", 2)


@pytest.mark.parametrize("query", SERIES_QUERIES, ids=lambda query: query.__name__)
def test_task_count_scales_with_row_count(spark, small_study, query):
    assert (
        mean_shuffle_rows_per_task(spark, lambda: query(spark, small_study).toArrow())
        <= TASK_ROWS
    )


def test_skewed_group_chunks_are_shuffled_once_for_chained_windows(spark, set_conf):
    set_conf(GROUP_ROWS_SETTING, 400)
    groups = OrderedGroups.of(
        spark.range(6_000).withColumn("group", F.col("id") * 0), ["group"], ["id"]
    )
    scanned = groups.with_position("position").scan(before=last_before(F.col("id")))
    assert get_physical_plan(scanned.chunked).count("Exchange hashpartitioning") == 1

    lagged = scanned.slide(1, lambda window: {"lagged": F.lag("id").over(window)})
    for result in (scanned, lagged):
        assert max(result.chunked.rdd.glom().map(len).collect()) <= 3 * TASK_ROWS
    expected = [(0, 0, None, None), *[(i, i, i - 1, i - 1) for i in range(1, 6_000)]]
    assert_rows(lagged.select("id", "position", "before", "lagged"), expected)
