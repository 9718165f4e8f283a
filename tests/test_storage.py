"""Tests for batch tables and shared scratch storage."""

from __future__ import annotations

import json
import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from panelwash.sources.batch_table import BatchTable
from panelwash.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    discarding_intermediates,
    materialize,
    get_checkpoint_dir,
)
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.plans import count_rows_read


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_table(
        spark, records, "name string, amount int"
    )


def test_upsert_replaces_all_rows_per_key_across_compaction(spark, tmp_path, rows):
    batches = [
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4), ("c", 5)],
        [],
        [("b", 6), ("b", 7)],
        [("a", 8)],
        [("a", 9)],
    ]
    expected = []
    for batch_id, batch in enumerate(batches):
        table = BatchTable(spark, str(tmp_path), key=["name"], max_parts=4)
        table.apply(rows(*batch), batch_id)
        expected = [
            record for record in expected if record[0] not in dict(batch)
        ] + batch
        assert_rows(table.read(), expected)
    assert_rows(table.lookup(rows(("a", 0), ("a", 0), ("z", 0))), [("a", 9)])
    unused_dirs = table.unused_folders()
    assert len(unused_dirs) >= 4
    for directory in unused_dirs:
        shutil.rmtree(directory)
    assert len(list(tmp_path.glob("_parts/*/*"))) < 4
    assert_rows(table.read(), expected)


@pytest.mark.parametrize("key", [["name"], []], ids=["keyed", "appended"])
def test_compaction_keeps_manifest_small_without_rewriting_large_part(
    spark, tmp_path, rows, key
):
    table = BatchTable(spark, str(tmp_path), key, max_parts=3)
    table.apply(
        spark.range(5000).selectExpr("string(id) AS name", "int(id) AS amount"), "base"
    )
    base_files = set(table.read().inputFiles())
    for batch_id in (0, 1, 2, 5, 3):
        table.apply(rows(("7", -batch_id)), batch_id)

    table = BatchTable(spark, str(tmp_path), key)
    manifest = json.loads(max(tmp_path.glob("_manifests/*.json")).read_text())
    assert len(manifest["parts"]) == 2 and manifest["numbered_batches"] == [
        [0, 3],
        [5, 5],
    ]
    assert table.has_applied("base", 2, "5") and not table.has_applied(4)
    assert base_files < set(table.read().inputFiles())
    assert_rows(
        table.read().where("name = '7'"),
        [("7", n) for n in ([-3] if key else [7, 0, -1, -2, -5, -3])],
    )


def test_lookup_prunes_files_by_key_range(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr("panelwash.sources.batch_table.FILE_ROWS", 4)
    table = BatchTable(spark, str(tmp_path), key=["name", "amount"])
    for start in (0, 10):
        table.apply(
            rows(
                *[(name, start + offset) for name in "abcdefghjk" for offset in (0, 1)]
            ),
            start,
        )

    for lookup_keys, n_files in [
        ([("a", 0), ("k", 11), (None, 0)], 2),
        ([("c", 1), ("d", 10)], 2),
        ([("i", 0)], 0),
    ]:
        actual = table.lookup(rows(*lookup_keys))
        assert len(actual.inputFiles()) == n_files
        assert_rows(actual, [key for key in lookup_keys if key[0] not in (None, "i")])
    assert_rows(
        table.lookup(rows(("e", 99)), by=["name"]),
        [("e", amount) for amount in (0, 1, 10, 11)],
    )


@pytest.mark.parametrize(
    ("n_names", "bytes_per_scan"),
    [(20, 2**30), (100, 1)],
    ids=["one scan", "several scans"],
)
def test_lookup_skips_parquet_pages_between_keys(
    spark, tmp_path, rows, monkeypatch, n_names, bytes_per_scan
):
    monkeypatch.setattr("panelwash.sources.batch_table.PAGE_ROWS", 100)
    monkeypatch.setattr("panelwash.sources.batch_table.BYTES_PER_SCAN", bytes_per_scan)
    n_rows = 200_000
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "lpad(id DIV 10, 5, '0') AS name", "int(id) AS amount"
    )
    table = BatchTable(spark, str(tmp_path), key=["name", "amount"])
    table.commit(table.write(df, is_sorted=True), "base")

    lookup_keys = range(7, n_rows // 10, n_rows // 10 // n_names)
    actual = table.lookup(
        rows(*[(f"{key:05d}", 0) for key in lookup_keys]), by=["name"]
    )
    assert 10 * n_names <= count_rows_read(spark, actual.collect) <= n_rows // 10
    assert_rows(
        actual,
        [
            (f"{key:05d}", 10 * key + offset)
            for key in lookup_keys
            for offset in range(10)
        ],
    )


@pytest.mark.parametrize(
    ("n_boxes", "n_scans"),
    [(2**15, 32), (64, 32), (1, 2)],
    ids=["own lanes", "shared lanes", "joined ranges"],
)
def test_lookup_returns_each_row_once_at_any_summary_granularity(
    spark, tmp_path, rows, monkeypatch, n_boxes, n_scans
):
    for name, value in {
        "FILE_ROWS": 30,
        "BYTES_PER_SCAN": 1,
        "MAX_SCANS": n_scans,
    }.items():
        monkeypatch.setattr(f"panelwash.sources.batch_table.{name}", value)
    for name, value in {"MAX_PUSHED_RANGES": 3, "MAX_SUMMARY_BOXES": n_boxes}.items():
        monkeypatch.setattr(f"panelwash.sources.key_ranges.{name}", value)
    rng = random.Random(3)
    names = [
        f"{prefix}{i}" for prefix in ("", "a", "é", "\uffff", "😀") for i in range(30)
    ]
    table, latest_batch_by_name = BatchTable(spark, str(tmp_path), key=["name"]), {}
    for batch_id, batch_size in enumerate((100, 40)):
        updates = dict.fromkeys(rng.sample(names, batch_size), batch_id)
        table.apply(rows(*updates.items()), batch_id)
        latest_batch_by_name |= updates

    lookup_keys = [*rng.choices(names, k=25), None]
    actual = table.lookup(rows(*[(name, 0) for name in lookup_keys]))
    assert_rows(
        actual,
        [
            (name, batch_id)
            for name, batch_id in latest_batch_by_name.items()
            if name in lookup_keys
        ],
    )
    assert_rows(table.lookup(rows()), [])


def test_lookup_returns_matches_when_keys_exceed_broadcast_limit(
    spark, tmp_path, rows, without_broadcasts
):
    table = BatchTable(spark, str(tmp_path), key=["name"])
    table.apply(rows(("a", 1), ("b", 2), ("c", 3)), 0)
    assert_rows(table.lookup(rows(*[("a", 0)] * 9, ("c", 0))), [("a", 1), ("c", 3)])


def test_batch_replay_is_idempotent(spark, tmp_path, rows):
    BatchTable(spark, str(tmp_path)).apply(rows(("a", 1)), "first")
    table = BatchTable(spark, str(tmp_path))
    table.apply(rows(("a", 1)), "first")
    table.commit(table.write(rows(("a", 1))), "first")
    table.apply(rows(("a", 2)), "second")
    assert_rows(table.read(), [("a", 1), ("a", 2)])


def test_uncommitted_rows_are_invisible_and_conflicting_commit_fails(
    spark, tmp_path, rows
):
    table, concurrent_writer = (BatchTable(spark, str(tmp_path)) for _ in range(2))
    uncommitted = concurrent_writer.write(rows(("b", 2)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.apply(rows(("a", 1)), 1)
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(uncommitted, 2)
    assert_rows(BatchTable(spark, str(tmp_path)).read(), [("a", 1)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_CONF)).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_context_exit_deletes_only_its_own_intermediates(spark):
    def input_files_exist(df) -> bool:
        return all(
            Path(path.removeprefix("file://")).exists() for path in df.inputFiles()
        )

    preexisting = materialize(spark.range(3))
    with discarding_intermediates():
        scoped = materialize(preexisting)
        assert input_files_exist(scoped)
    assert [
        input_files_exist(df) for df in (preexisting, scoped, materialize(preexisting))
    ] == [True, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(session)
