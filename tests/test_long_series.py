"""Skew tests: task size stays bounded regardless of series length or day count, and results are unchanged."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from panelwash.operators.rules import clean_by_rules
from panelwash.queries import cleaning, gaps, inputs, models, outliers, timeline
from panelwash.skew import exact_quantiles, last_before
from panelwash.skew.joins import store
from panelwash.sources.tables import load_table
from panelwash.study import KEY_VARIABLES
from tests import studies
from tests.compare import assert_same_table, run_sql
from tests.plans import get_physical_plan, max_shuffle_rows_per_task

TASK_ROWS = 2_000

SERIES_QUERIES = [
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

NUMERIC_CARRY_QUERIES = [
    models.missingness_model,
    gaps.interpolate_by_time,
    cleaning.completeness_check,
    gaps.fill_forward_backward,
    gaps.fill_short_gaps,
    gaps.fill_with_variable_median,
    gaps.choose_fill_methods,
    cleaning.clean_by_rule_table,
    gaps.compare_imputations,
]


@pytest.fixture(scope="module")
def lopsided_study(tmp_path_factory) -> str:
    """Write a skewed synthetic study: one series with thousands of runs, some long, and many short daily series."""
    alternating_nulls = [None if i % 2 else 3 + i % 5 for i in range(10_000)]
    rows = studies.make_series_rows(
        {
            ("shared", "mood"): [None] * 300
            + [6] * 400
            + alternating_nulls
            + [5] * 400
            + [None] * 300
        }
    )
    days = [str(datetime(2024, 3, 1) + timedelta(days=day)) for day in range(20)]
    rows += [
        (
            f"p{participant}",
            time,
            variable,
            (
                str(3 + (participant * day + offset) % 5)
                if (participant + day + offset) % 11
                else None
            ),
        )
        for participant in range(200)
        for day, time in enumerate(days)
        for offset, variable in enumerate(KEY_VARIABLES)
    ]
    rules = [("mood", 1.0, 10.0, 1.5, "linear"), ("screen", 0.0, None, 3.0, "ffill")]
    return studies.write_study(
        tmp_path_factory.mktemp("lopsided_study"), rows, rules=rules
    )


@pytest.mark.parametrize("query", SERIES_QUERIES, ids=lambda query: query.__name__)
def test_task_size_is_bounded_on_skewed_data(
    spark, lopsided_study, monkeypatch, set_conf, query
):
    set_conf("spark.sql.shuffle.partitions", 1)
    expected = query(spark, lopsided_study).toArrow()
    results = []

    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", TASK_ROWS)
    max_task_rows = max_shuffle_rows_per_task(
        spark, lambda: results.append(query(spark, lopsided_study).toArrow())
    )
    assert 0 < max_task_rows <= 2 * TASK_ROWS
    assert expected.num_rows > 0
    assert_same_table(results[0], expected)


@pytest.fixture
def chunk_plans(monkeypatch) -> list[str]:
    """Lower the task size and capture the physical plans of tables computed from chunks of long series."""
    plans = []

    def capture_plan_and_store(df):
        plans.append(get_physical_plan(df))
        return store(df)

    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr("panelwash.skew.groups.store", capture_plan_and_store)
    return plans


@pytest.mark.parametrize(
    "query", NUMERIC_CARRY_QUERIES, ids=lambda query: query.__name__
)
def test_numeric_carry_across_chunks_avoids_sort_aggregate(
    spark, lopsided_study, chunk_plans, query
):
    query(spark, lopsided_study)
    assert any("partial_max_by" in plan for plan in chunk_plans)
    assert not any("SortAggregate" in plan for plan in chunk_plans)


def test_string_carry_repartitions_chunks_before_sorting(
    spark, lopsided_study, chunk_plans
):
    inputs.load_series(spark, lopsided_study).scan(previous=last_before(F.col("time")))
    (plan,) = chunk_plans
    assert "REPARTITION_BY_NUM" in plan.partition("partial_max_by")[2]


def test_filtered_chunks_match_unchunked_positions_and_previous_values(
    spark, cutting_spark, odd_study
):
    def run_query(session):
        non_null_series = inputs.load_series(session, odd_study).where(
            F.isnotnull("value_numeric")
        )
        return (
            non_null_series.with_position("position")
            .scan(before=last_before(F.col("value_numeric")))
            .select("*")
            .toArrow()
        )

    assert_same_table(run_query(cutting_spark), run_query(spark))


@pytest.mark.parametrize(
    "stuck_time", ["2024-04-01 00:00:00", None], ids=["one label", "no label"]
)
def test_duplicate_or_null_timestamps_do_not_cause_skew(
    spark, tmp_path, monkeypatch, set_conf, stuck_time
):
    # Synthetic data: a long series with thousands of extra readings that share one timestamp.
    rows = studies.make_series_rows(
        {("shared", "mood"): [3 + i % 5 if i % 7 else None for i in range(10_000)]}
    )
    rows += [("shared", stuck_time, "mood", str(3 + i % 4)) for i in range(5_000)]
    study_dir = studies.write_study(tmp_path, rows)
    results = []
    set_conf("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", TASK_ROWS)

    max_task_rows = max_shuffle_rows_per_task(
        spark, lambda: results.append(cleaning.clean(spark, study_dir).toArrow())
    )
    assert 0 < max_task_rows <= 2 * TASK_ROWS
    assert_same_table(results[0], run_sql(cleaning.CLEAN_SQL, study_dir))


def test_median_fill_does_not_skew_on_variable(spark, tmp_path, monkeypatch, set_conf):
    # Synthetic data: most participants have only null values.
    values_by_series = {
        (f"p{participant}", "mood"): [None if participant % 10 else 1 + participant % 7]
        * 20
        for participant in range(500)
    }
    study_dir = studies.write_study(
        tmp_path, studies.make_series_rows(values_by_series)
    )
    results = []
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", TASK_ROWS)

    query = gaps.fill_with_variable_median
    max_task_rows = max_shuffle_rows_per_task(
        spark, lambda: results.append(query(spark, study_dir).toArrow())
    )
    assert 0 < max_task_rows <= 2 * TASK_ROWS
    assert_same_table(
        results[0], run_sql(gaps.FILL_WITH_VARIABLE_MEDIAN_SQL, study_dir)
    )


@pytest.mark.parametrize(
    "query",
    [gaps.choose_fill_methods, gaps.fill_forward_backward, gaps.compare_imputations],
    ids=lambda query: query.__name__,
)
def test_iqr_fences_and_imputation_share_one_sort(spark, lopsided_study, query):
    assert get_physical_plan(query(spark, lopsided_study)).count("Sort [") == 1


def test_clean_by_rules_sorts_once(spark, lopsided_study):
    cleaned_df = clean_by_rules(
        inputs.load_series(spark, lopsided_study),
        load_table(spark, lopsided_study, "variable_rules"),
    )
    assert get_physical_plan(cleaned_df).count("Sort [") == 1


def test_rules_too_large_to_broadcast_do_not_cause_join_skew(
    spark, lopsided_study, monkeypatch
):
    # Synthetic data: 40 MB of rules for variables that have no readings.
    unused_rules_df = spark.range(400).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x").alias("variable")
    )
    rules_df = load_table(spark, lopsided_study, "variable_rules").unionByName(
        unused_rules_df, True
    )
    results = []
    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", TASK_ROWS)

    series = inputs.load_series(spark, lopsided_study)
    max_task_rows = max_shuffle_rows_per_task(
        spark, lambda: results.append(clean_by_rules(series, rules_df).toArrow())
    )
    assert 0 < max_task_rows <= 2 * TASK_ROWS
    assert_same_table(
        results[0], run_sql(cleaning.CLEAN_BY_RULE_TABLE_SQL, lopsided_study)
    )


def test_long_series_quartiles_repartition_by_value_count(spark, tmp_path, chunk_plans):
    # Synthetic data: several series that each exceed one task as full rows, but fit as values only.
    values = [i % 997 if i % 7 else None for i in range(TASK_ROWS)]
    study_dir = studies.write_study(
        tmp_path,
        studies.make_series_rows({(f"p{n}", "screen"): values for n in range(6)}),
    )
    actual = gaps.compare_imputations(spark, study_dir).toArrow()

    (plan,) = [plan for plan in chunk_plans if "partial_percentile" in plan]
    assert "REPARTITION_BY_NUM" in plan.partition("partial_percentile")[2]
    assert_same_table(actual, run_sql(gaps.COMPARE_IMPUTATIONS_SQL, study_dir))


def test_exact_quantiles_distributes_long_series_across_tasks(
    spark, monkeypatch, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", TASK_ROWS)
    df = spark.range(60_000).withColumn("series", F.floor(F.col("id") / 1_000))
    medians_df = exact_quantiles(
        df, ["series"], F.col("id").cast("double"), {"median": 0.5}
    )
    actual = medians_df.withColumn("task", F.spark_partition_id()).toPandas()

    assert actual.task.value_counts().max() <= 10
    assert sorted(actual["median"]) == [1_000 * series + 499.5 for series in range(60)]
