"""Test Spark settings scoped to a single DataFrame rather than to the caller's session."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelwash.session import get_default_settings, with_session_settings
from panelwash.sources.tables import create_small_table
from tests.plans import get_physical_plan


def collect_batch_sizes(df: DataFrame) -> list[int]:
    batch_sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    return [row.n for row in batch_sizes_df.collect()]


def test_settings_apply_to_dataframe_without_modifying_caller_session(spark, set_conf):
    # Creating a table activates its session, regardless of which session an earlier test left active.
    create_small_table(spark, [], "n long")
    set_conf("spark.sql.shuffle.partitions", 3)
    df = spark.range(10, numPartitions=1)
    original_conf = spark.conf.getAll
    configured_df = with_session_settings(
        df, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )

    assert collect_batch_sizes(configured_df) == [4, 4, 2] and collect_batch_sizes(
        df
    ) == [10]
    assert configured_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert configured_df.dtypes == df.dtypes and "Union" not in get_physical_plan(
        configured_df
    )
    assert (
        spark.conf.getAll
        == original_conf
        == SparkSession.getActiveSession().conf.getAll
    )


def test_jvm_options_are_set_only_in_local_mode():
    masters = [
        "local",
        "local[*]",
        "local[2,3]",
        "local-cluster[2,1,1024]",
        "yarn",
        None,
    ]
    assert [
        master
        for master in masters
        if "spark.driver.extraJavaOptions" in get_default_settings(master)
    ] == masters[:3]
