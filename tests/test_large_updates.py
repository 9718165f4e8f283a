"""Tests that updates with too many keys to broadcast do not shuffle a table's unaffected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from panelwash.plans.incremental import CleanedTable, MergedTable
from panelwash.skew.joins import store
from panelwash.skew.key_filter import BloomKeyFilter
from panelwash.sources.batch_table import BatchTable
from panelwash.sources.key_ranges import KeySetSummary
from tests.compare import assert_rows
from tests.plans import count_rows_shuffled

N_STORED = 20_000


@pytest.fixture(autouse=True)
def too_many_keys(monkeypatch) -> None:
    monkeypatch.setattr("panelwash.skew.joins.BROADCAST_BYTES", -1)


def make_battery_readings(spark: SparkSession, value: int, every: int = 1) -> DataFrame:
    """Generate ten synthetic readings for each of 2,000 participants, or for every nth one if `every` is n."""
    return spark.range(0, N_STORED, every).selectExpr(
        f"id + {value * N_STORED} AS src_order",
        "format_string('P%04d', id % 2000) AS id",
        "string(id DIV 2000) AS time",
        "'battery' AS variable",
        f"'{value}' AS value",
    )


def test_batch_merge_and_table_read_shuffle_only_affected_rows(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path))
    table.add(make_battery_readings(spark, 50), "history")
    assert (
        count_rows_shuffled(
            spark, lambda: table.add(make_battery_readings(spark, 60, every=50), "late")
        )
        < N_STORED / 5
    )
    assert count_rows_shuffled(spark, lambda: table.read().toArrow()) < N_STORED / 5
    assert_rows(
        table.read().groupBy("value_numeric", "value").count(),
        [(50.0, "50", 19_600), (55.0, "50", 400)],
    )


def test_lookup_matches_keys_of_narrower_type(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), key=["id"])
    table.apply(spark.range(100), 0)
    assert_rows(
        table.lookup(spark.range(3).selectExpr("int(id) AS id")), [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize("max_blocks", [2**19, 1], ids=["roomy filter", "full filter"])
def test_table_sized_batches_are_merged_without_key_summary(
    spark, tmp_path, monkeypatch, max_blocks
):
    monkeypatch.setattr("panelwash.skew.key_filter.MAX_BLOCKS", max_blocks)
    monkeypatch.setattr(
        KeySetSummary, "of", lambda *_: pytest.fail("the keys were summarised")
    )
    table = MergedTable(spark, str(tmp_path))
    for value, step in [(10, 1), (20, 2), (60, 1)]:
        table.add(make_battery_readings(spark, value, step), value)
    assert_rows(
        table.read().groupBy("value_numeric", "n_rows").count(),
        [(30.0, 3, 10_000), (35.0, 2, 10_000)],
    )


def test_bloom_filter_stays_selective_when_keys_exceed_capacity(spark, monkeypatch):
    monkeypatch.setattr("panelwash.skew.key_filter.MAX_BLOCKS", 8)
    df = spark.range(N_STORED)
    bloom_filter = BloomKeyFilter.of(store(spark.range(-N_STORED, 100)), only_for=df)
    passed_ids, failed_ids = (
        [row.id for row in apply_filter(df).collect()]
        for apply_filter in (bloom_filter.passing, bloom_filter.failing)
    )
    assert set(range(100)) <= set(passed_ids) and len(passed_ids) < N_STORED / 50
    assert sorted(passed_ids + failed_ids) == list(range(N_STORED))


def test_recleaning_looks_up_series_once_and_shuffles_only_affected_series(
    spark, tmp_path, monkeypatch
):
    table = CleanedTable(spark, str(tmp_path))
    table.add(make_battery_readings(spark, 50), "history")
    key_counts = []
    original_summarise = KeySetSummary.of

    def spy_summarise(keys, *args):
        key_counts.append(keys.count())
        return original_summarise(keys, *args)

    monkeypatch.setattr(KeySetSummary, "of", spy_summarise)
    assert (
        count_rows_shuffled(
            spark, lambda: table.add(make_battery_readings(spark, 60, every=50), "late")
        )
        < N_STORED / 5
    )
    assert key_counts == [40]
    assert_rows(
        table.read().groupBy("value_numeric").count(), [(50.0, 19_600), (55.0, 400)]
    )
