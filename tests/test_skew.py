"""Tests that skewed groups are split into balanced chunks without changing results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelwash import merge_into_series
from panelwash.operators.outliers import mask_outliers
from panelwash.operators.peeling import outliers_until_stable
from panelwash.operators.series import merge_and_sort
from panelwash.operators.smoothing import smooth_and_fill
from panelwash.queries import inputs
from panelwash.skew import (
    OrderedGroups,
    broadcast_if_small,
    exact_quantiles,
    first_after,
    last_before,
    max_before,
    sum_after,
    sum_before,
)
from panelwash.skew.cuts import (
    CHUNK_COLUMN,
    GROUP_ROWS_SETTING,
    MAX_CHUNKS,
    find_split_points,
    get_group_row_limit,
)
from panelwash.skew.joins import skew_aware_join, store
from panelwash.skew.ranges import RangeLayout
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows, assert_same_table
from tests.plans import get_physical_plan
from tests.studies import readings


def test_chunked_windows_match_native_windows(cutting_spark):
    df = cutting_spark.range(900).select(
        F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 60).alias("group"),
        F.hash("id").alias("place"),
        F.when(F.pmod(F.hash("id", F.lit(1)), 11) == 0, F.col("id") / 4).alias("x"),
    )
    x = F.col("x")
    groups = OrderedGroups.of(df, ["group"], ["place"])
    assert groups.chunked.count() == 600
    actual = (
        groups.with_position("position")
        .scan(
            before=last_before(x),
            after=first_after(x),
            peak=max_before(x),
            head=sum_before(x),
            tail=sum_after(x),
        )
        .with_totals(n=F.count(x))
        .with_quantiles(x, third=1 / 3)
        .slide(9, lambda window: {"near": F.sum(x).over(window.rowsBetween(-9, 9))})
        .select("*")
    )

    group_window = Window.partitionBy("group")
    ordered_window = group_window.orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "position": F.count("*").over(preceding_window),
        "before": F.last(x, True).over(preceding_window),
        "after": F.first(x, True).over(following_window),
        "peak": F.max(x).over(preceding_window),
        "head": F.zeroifnull(F.sum(x).over(preceding_window)),
        "tail": F.zeroifnull(F.sum(x).over(following_window)),
        "n": F.count(x).over(group_window),
        "third": F.percentile(x, 1 / 3).over(group_window),
        "near": F.sum(x).over(ordered_window.rowsBetween(-9, 9)),
    }
    assert_same_table(actual.toArrow(), df.withColumns(expected_columns).toArrow())


def test_skewed_group_is_split_by_default(spark):
    df = spark.range(9_000_000).withColumn(
        "group", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    )
    split_points = find_split_points(df, ["group"], ["id"])
    chunk_sizes = [
        row["count"]
        for row in split_points.cut(df).groupBy("group", CHUNK_COLUMN).count().collect()
    ]
    assert sum(chunk_sizes) == 3_000_000
    assert max(chunk_sizes) < 4 * split_points.chunk_rows
    assert not split_points.has_ties


@pytest.mark.parametrize(
    "most_fetched", [10**6, 400], ids=["whole sample", "thinned sample"]
)
def test_range_partitions_are_balanced_and_ordered_with_hot_key(
    spark, set_conf, monkeypatch, most_fetched
):
    monkeypatch.setattr("panelwash.skew.ranges.MAX_FETCHED_GROUPS", most_fetched)
    set_conf(GROUP_ROWS_SETTING, 2_000)
    df = spark.range(60_000).withColumn(
        "group", F.expr("if(id % 3 = 0, 2500, id % 5000)")
    )
    layout = RangeLayout.of(df, ["group"], ["id"], 60_000)
    partitioned = layout.partition(layout.cuts.cut(df, keep_uncut=True)).withColumn(
        "key", F.struct("group", "id")
    )
    stats = sorted(
        partitioned.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.min("key"), F.max("key"))
        .collect()
    )
    bounds = [bound for row in stats for bound in row[2:]]
    assert (
        len(stats) == 8
        and bounds == sorted(bounds)
        and max(row[1] for row in stats) < 1.6 * 60_000 / 8
    )


def test_chunk_count_is_bounded_for_large_inputs(spark):
    assert 10**13 / get_group_row_limit(spark, 10**13) < MAX_CHUNKS


def test_heavily_duplicated_readings_are_aggregated_before_shuffle(cutting_spark):
    duplicates = readings(
        cutting_spark, [("A", "1", "mood", str(i % 5)) for i in range(500)]
    )
    series = merge_into_series(duplicates)
    assert series.cuts.has_ties
    assert_rows(series.select("value_numeric", "value", "n_rows"), [(2.0, "0", 500)])


@pytest.mark.parametrize("memory_rows", [10**6, 1], ids=["in memory", "sorted"])
def test_quantiles_are_exact_for_every_strategy(either_spark, monkeypatch, memory_rows):
    monkeypatch.setattr("panelwash.skew.quantiles.MAX_GROUP_ROWS", memory_rows)
    rng = np.random.default_rng(3)
    samples = {
        "skewed": rng.lognormal(0, 3, 1001),
        "tied": np.append(np.ones(700), rng.normal(1, 1, 300)),
        "constant": np.full(200, -2.5),
        "two_halves": np.repeat([0.0, 10.0], 100),
        "signed_zeros": np.tile([0.0, -0.0, 1.0], 60),
        "short": np.array([1.0, 2.0, 3.0, 4.0]),
    }
    rows = [
        (name, value) for name, values in samples.items() for value in (*values, None)
    ] + [("empty", None)]
    probs = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    actual = exact_quantiles(
        create_small_table(either_spark, rows, "name string, x double"),
        ["name"],
        F.col("x"),
        probs,
    )
    assert_rows(
        actual,
        [
            (name, *np.quantile(values, list(probs.values())))
            for name, values in samples.items()
        ],
    )


def test_sort_based_outlier_fences_match_in_memory_fences(spark, monkeypatch):
    values = ["1", "2", None, "2", "3", "900", "4", "-700"]
    rows = [("A", str(time), "screen", value) for time, value in enumerate(values)]
    raw = readings(
        spark, [*rows, ("B", "0", "screen", None), ("C", "0", "screen", "5")]
    )
    in_memory = merge_and_sort(raw, mask_outliers)
    monkeypatch.setattr("panelwash.skew.quantiles.MAX_GROUP_ROWS", 1)
    sort_based = merge_and_sort(raw, mask_outliers)

    assert "percentile(" in get_physical_plan(
        in_memory
    ) and "percentile(" not in get_physical_plan(sort_based)
    assert [row.value_numeric for row in sort_based.collect()] == [
        1,
        2,
        None,
        2,
        3,
        None,
        4,
        None,
        None,
        5,
    ]
    assert sort_based.collect() == in_memory.collect()


def test_results_match_when_split_points_exceed_broadcast_limit(
    cutting_spark, without_broadcasts
):
    df = cutting_spark.range(300).withColumn(
        "group", F.when(F.col("id") < 200, -1).otherwise(F.col("id") % 10)
    )
    groups = OrderedGroups.of(df, ["group"], ["id"])
    assert "SortMergeJoin" in get_physical_plan(groups.cuts.cut(df))

    window = Window.partitionBy("group")
    expected_columns = {
        "position": F.row_number().over(window.orderBy("id")) - 1,
        "middle": F.median("id").over(window),
    }
    actual = groups.with_position("position").with_quantiles(
        F.col("id").cast("double"), middle=0.5
    )
    assert_rows(
        actual.select("id", "group", *expected_columns),
        df.withColumns(expected_columns).collect(),
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(20_000, "BroadcastHashJoin"), (2_000, "SortMergeJoin")]
)
def test_broadcasts_only_tables_within_size_limit(spark, limit, join):
    lookup = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1_000))
    assert join in get_physical_plan(
        spark.range(10**9).join(broadcast_if_small(lookup, limit), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, without_broadcasts, how):
    df = spark.range(90).withColumn(
        "key", F.expr("CASE WHEN id < 30 THEN 0 WHEN id < 80 THEN id END")
    )
    lookup = store(
        spark.range(0, 60, 2).select(
            F.col("id").alias("key"), (F.col("id") * 10).alias("value")
        )
    )
    assert_rows(
        skew_aware_join(df, lookup, "key", how),
        df.join(lookup.rows, "key", how).collect(),
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "identical rows"]
)
def test_hot_key_is_distributed_across_partitions(
    spark, without_broadcasts, set_conf, columns
):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = (
        spark.range(400, numPartitions=40)
        .withColumn("key", F.col("id") * 0)
        .select(*columns)
    )
    joined = skew_aware_join(df, store(spark.range(5).toDF("key")), "key")
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 120
    )


def test_store_reports_size_and_preserves_session_config(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(cleanup_key)
    stored = store(spark.range(10).withColumn("text", F.repeat(F.lit("é"), 500)))
    assert stored.n_rows == 10 and 10_000 <= stored.n_bytes < 11_000
    assert spark.conf.get(cleanup_key) == original_value


@pytest.mark.parametrize("limit", [100, 10**9], ids=["some series cut", "none cut"])
def test_array_size_stays_bounded_when_group_limit_increases(
    spark, odd_study, set_conf, monkeypatch, limit
):
    operators = (smooth_and_fill, outliers_until_stable)
    expected_tables = [
        operator(inputs.load_series(spark, odd_study)).toArrow()
        for operator in operators
    ]
    monkeypatch.setattr("panelwash.skew.groups.MAX_GROUP_ROWS", 10)
    set_conf(GROUP_ROWS_SETTING, limit)
    series = inputs.load_series(spark, odd_study)

    bounded = series.in_bounded_pieces()
    for grouped in (
        bounded.whole.groupBy("id", "variable"),
        bounded.chunked.groupBy("id", "variable", CHUNK_COLUMN),
    ):
        assert grouped.count().agg(F.max("count")).first()[0] <= 10
    for operator, expected in zip(operators, expected_tables):
        assert_same_table(operator(series).toArrow(), expected)
