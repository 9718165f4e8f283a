"""Tests that input splits have a bounded row count and that resizing them does not change results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.queries import gaps, inputs
from panelwash.sources.scratch import materialize
from panelwash.sources.tables import read_parquet_readings
from tests.compare import assert_same_table
from tests.plans import get_physical_plan

SPLIT_ROWS = 200


@pytest.fixture(scope="module")
def dense_study(spark, tmp_path_factory) -> str:
    """Write synthetic readings as ten Parquet files per core and return the study directory."""
    study_dir = tmp_path_factory.mktemp("dense_study")
    n_files = 10 * spark.sparkContext.defaultParallelism
    spark.range(n_files * SPLIT_ROWS // 2, numPartitions=n_files).selectExpr(
        "id AS src_order",
        "concat('p', id % 7) AS id",
        "lpad(id, 8, '0') AS time",
        "'mood' AS variable",
        "if(id % 3 = 0, NULL, string(3 + id % 5)) AS value",
    ).write.parquet(f"{study_dir}/readings.parquet")
    return str(study_dir)


@pytest.fixture
def shrink_splits(monkeypatch, set_conf):
    """Let Spark pack small files into one split per core; return a function that lowers the row limit below that."""
    set_conf("spark.sql.files.openCostInBytes", 1)

    def lower_split_limits() -> None:
        monkeypatch.setattr("panelwash.sources.splits.SPLIT_ROWS", SPLIT_ROWS)
        monkeypatch.setattr("panelwash.sources.splits.SMALL_BYTES", 0)

    return lower_split_limits


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_readings_are_split_by_row_count_in_callers_session(
    spark, dense_study, shrink_splits
):
    baseline = inputs.load_raw(spark, dense_study)
    original_conf = spark.conf.getAll
    expected = gaps.fill_forward_backward(spark, dense_study).toArrow()
    shrink_splits()
    actual = inputs.load_raw(spark, dense_study)

    assert max_partition_rows(actual) <= SPLIT_ROWS < max_partition_rows(baseline)
    assert actual.sparkSession is spark and spark.conf.getAll == original_conf
    assert actual.schema == baseline.schema and "Union" not in get_physical_plan(actual)
    assert_same_table(
        gaps.fill_forward_backward(spark, dense_study).toArrow(), expected
    )


def test_glob_read_preserves_source_order_with_smaller_splits(
    spark, dense_study, shrink_splits, tmp_path
):
    without_src_order = inputs.load_raw(spark, dense_study).drop("src_order")
    without_src_order.write.option("maxRecordsPerFile", SPLIT_ROWS // 2).parquet(
        f"{tmp_path}/site1"
    )
    expected = (
        read_parquet_readings(spark, f"{tmp_path}/site*").orderBy("src_order").collect()
    )
    shrink_splits()
    actual = read_parquet_readings(spark, f"{tmp_path}/site*")

    assert max_partition_rows(actual) <= SPLIT_ROWS
    assert actual.orderBy("src_order").collect() == expected


def test_materialized_rows_are_read_in_bounded_splits(
    spark, dense_study, shrink_splits, set_conf
):
    set_conf("spark.sql.files.maxRecordsPerFile", SPLIT_ROWS // 2)
    df = inputs.load_raw(spark, dense_study)
    shrink_splits()
    materialized = materialize(df, n_rows=df.count())

    assert max_partition_rows(materialized) <= SPLIT_ROWS
    assert_same_table(materialized.toArrow(), df.toArrow())
