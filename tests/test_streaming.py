"""Tests comparing streaming jobs with reference implementations across batches, restarts and a post-commit crash."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelwash.queries import cleaning, inputs, outliers, preparation
from panelwash.queries.inputs import IN_CATALOGUE
from panelwash.sources.batch_table import BatchTable
from panelwash.streaming import alerts, csv_ingest, forward_fill, monitoring, tables
from panelwash.streaming.runner import stream_readings
from tests.compare import assert_rows, assert_same_table, run_sql, query_cleaning_stages
from tests.studies import write_readings_file


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that crashes a job right after its first commit, so a restart replays the batch."""

    def run_until_crash(start_job) -> None:
        original_commit = BatchTable.commit

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(BatchTable, "commit", commit_then_fail)
            start_job().awaitTermination()

    return run_until_crash


@pytest.fixture
def replay(tmp_path, odd_study, crash_once):
    """Return a function that streams `odd_study` in three multi-file batches, optionally redelivering the second."""

    def run_stream(session, start_job, redeliver: bool = False) -> str:
        landing_dir = tmp_path / "landing"
        path = str(tmp_path / "table")
        landing_dir.mkdir()
        rows = pq.read_table(f"{odd_study}/readings.parquet").sort_by("src_order")
        job = partial(start_job, stream_readings(session, str(landing_dir)), path)
        for batch_id, batch in enumerate(
            [rows[:700], rows[700:900], rows[700 if redeliver else 900 :]]
        ):
            for file_index in reversed(range(5)):
                pq.write_table(
                    batch[file_index::5],
                    landing_dir / f"{batch_id}-{file_index}.parquet",
                )
            if batch_id == 1:
                crash_once(job)
            job().awaitTermination()
        return path

    return run_stream


def load_input_rows(study_dir: str, condition: str = "true") -> list:
    pdf = query_cleaning_stages(
        f"SELECT * FROM keyed WHERE {condition} ORDER BY src_order", study_dir
    )
    return list(pdf.astype(object).where(pdf.notna(), None).itertuples())


def test_streaming_merge_matches_reference_sql(spark, odd_study, replay):
    merged = tables.read_merged(spark, replay(spark, tables.start_merging)).toArrow()
    assert_same_table(
        merged.drop_columns("n_rows"),
        run_sql(preparation.MERGE_DUPLICATES_SQL, odd_study),
    )
    assert sum(merged["n_rows"].to_pylist()) == len(load_input_rows(odd_study))


def test_streaming_cleaning_matches_reference_sql(spark, odd_study, replay):
    cleaned = tables.read_cleaned(spark, replay(spark, tables.start_cleaning))
    assert_same_table(cleaned.toArrow(), run_sql(cleaning.CLEAN_SQL, odd_study))


def test_alerts_are_emitted_exactly_once(spark, odd_study, replay):
    quartiles = run_sql(outliers.IQR_FENCES_SQL, odd_study).to_pylist()
    fences = {(row["id"], row["variable"]): row for row in quartiles if row["iqr"]}
    expected = []
    for row in load_input_rows(odd_study, "value_numeric IS NOT NULL"):
        fence = fences.get((row.id, row.variable))
        is_outlier = (
            fence is not None
            and not fence["lower"] - 1e-9 <= row.value_numeric <= fence["upper"] + 1e-9
        )
        out_of_range = row.variable == "mood" and not 1 <= row.value_numeric <= 10
        if is_outlier or out_of_range:
            expected.append(
                (
                    row.src_order,
                    row.id,
                    row.time,
                    row.variable,
                    row.value_numeric,
                    is_outlier,
                    out_of_range,
                )
            )
    start_job = partial(
        alerts.start_outlier_alerts, history=inputs.load_raw(spark, odd_study)
    )
    assert_rows(
        alerts.read_alerts(spark, replay(spark, start_job, redeliver=True)), expected
    )


def test_forward_fill_matches_reference(cutting_spark, odd_study, replay):
    last_valid, expected = {}, []
    for row in load_input_rows(odd_study):
        is_valid = row.value_numeric is not None and (
            row.variable != "mood" or 1 <= row.value_numeric <= 10
        )
        if is_valid:
            last_valid[row.id, row.variable] = row.value_numeric
        value = last_valid.get((row.id, row.variable))
        expected.append(
            (
                row.src_order,
                row.id,
                row.time,
                row.variable,
                value,
                not is_valid and value is not None,
            )
        )
    path = replay(cutting_spark, forward_fill.start_forward_fill)
    assert_rows(forward_fill.read_filled(cutting_spark, path), expected)


def test_series_status_matches_reference(cutting_spark, odd_study, replay):
    rows_by_series, expected = defaultdict(list), []
    for row in load_input_rows(odd_study, "instant IS NOT NULL"):
        rows_by_series[row.id, row.variable].append(row)
    for key, rows in rows_by_series.items():
        n_out_of_order = sum(
            any(prev.instant > row.instant for prev in rows[:i])
            for i, row in enumerate(rows)
        )
        records = [
            (row.instant, row.src_order, row.time, row.value_numeric) for row in rows
        ]
        latest = max(
            (record for record in records if record[-1] is not None), default=[None] * 4
        )
        expected.append((*key, len(rows), n_out_of_order, *latest[2:]))
    path = replay(cutting_spark, monitoring.start_series_status)
    assert_rows(monitoring.read_series_status(cutting_spark, path), expected)


@pytest.mark.parametrize(
    ("start", "read"),
    [
        (forward_fill.start_forward_fill, forward_fill.read_filled),
        (monitoring.start_series_status, monitoring.read_series_status),
    ],
)
def test_out_of_order_batch_fails_job_and_leaves_table_unchanged(
    spark, tmp_path, start, read
):
    landing_dir = tmp_path / "landing"
    path = str(tmp_path / "table")
    landing_dir.mkdir()
    job = partial(start, stream_readings(spark, str(landing_dir)), path)
    row = ("A", "2024-03-01 09:00:00", "mood", "5")
    write_readings_file(landing_dir / "first.parquet", [(1, *row), (9, *row)])
    job().awaitTermination()
    expected = read(spark, path).collect()

    write_readings_file(landing_dir / "second.parquet", [(5, *row), (20, *row)])
    with pytest.raises(StreamingQueryException, match="5 came after 9"):
        job().awaitTermination()
    assert_rows(read(spark, path), expected)


def test_recording_spells_are_sessionized_by_inactivity_gap(spark, odd_study, replay):
    sessions = []
    for row in sorted(
        load_input_rows(odd_study, "instant IS NOT NULL"),
        key=lambda row: (row.id, row.instant),
    ):
        event_time = row.instant.to_pydatetime()
        if (
            not sessions
            or sessions[-1][0] != row.id
            or event_time - sessions[-1][2] > timedelta(hours=3)
        ):
            sessions.append((row.id, event_time, event_time, 0, 0))
        entity_id, start_time, _, n_rows, n_numeric = sessions[-1]
        sessions[-1] = (
            entity_id,
            start_time,
            event_time,
            n_rows + 1,
            n_numeric + (row.value_numeric is not None),
        )
    assert_rows(
        monitoring.read_recording_spells(
            spark, replay(spark, monitoring.start_recording_spells)
        ),
        sessions,
    )


def test_daily_quality_matches_reference(spark, odd_study, replay):
    daily_groups, expected = defaultdict(list), []
    for row in load_input_rows(odd_study, f"instant IS NOT NULL AND {IN_CATALOGUE}"):
        daily_groups[row.instant.date(), row.variable].append(row)
    for key, rows in daily_groups.items():
        numeric_values = pd.Series(
            [row.value_numeric for row in rows], dtype=float
        ).dropna()
        n_missing = sum(row.value is None for row in rows)
        stats = (
            numeric_values.agg(["mean", "min", "max"])
            if len(numeric_values)
            else [None] * 3
        )
        expected.append(
            (
                *key,
                len(rows),
                n_missing,
                len(rows) - n_missing - len(numeric_values),
                *stats,
            )
        )
    assert_rows(
        monitoring.read_daily_quality(
            spark, replay(spark, monitoring.start_daily_quality)
        ),
        expected,
    )


def test_csv_files_are_ingested_or_quarantined_exactly_once(
    spark, tmp_path, crash_once, set_conf
):
    set_conf("spark.sql.streaming.fileSource.log.compactInterval", 2)
    landing_dir = tmp_path / "landing"
    path = str(tmp_path / "table")
    header = "id,time,variable,value\n"
    landing_dir.mkdir()
    job = partial(csv_ingest.start_csv_ingest, spark, str(landing_dir), path)
    assert csv_ingest.read_ingested(spark, path).collect() == []

    # The malformed files are synthetic test data.
    batches = [
        {1: ""},
        {2: header + "A,1,mood,5\nA,,mood,6\nA,2,mood,7,8\n", 3: "id\nA\n", 4: ""},
        {5: 'value,variable,time,id\n"no\nnumber",note,3,A'},
    ]
    for batch_id, files in enumerate(batches):
        for file_id, content in files.items():
            (landing_dir / f"{file_id}.csv").write_text(content)
        if batch_id == 1:
            crash_once(job)
        job().awaitTermination()

    ingested = [
        (2, 1, "A", "1", "mood", 5.0, "5"),
        (5, 1, "A", "3", "note", None, "no\nnumber"),
    ]
    assert_rows(csv_ingest.read_ingested(spark, path).drop("file"), ingested)
    rejected = [
        (1, None, "empty_file"),
        (2, 2, "missing_key"),
        (2, 3, "too_many_fields"),
    ]
    rejected += [(3, 0, "bad_header"), (3, 1, "bad_header"), (4, None, "empty_file")]
    assert_rows(
        csv_ingest.read_quarantine(spark, path).select(
            "file_id", "record_no", "reason"
        ),
        rejected,
    )


def test_csv_ingest_handles_same_filename_across_sites(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    path = str(tmp_path / "table")
    for site, content in {
        "north end": "id,time,variable,value\nA,1,mood,5\n",
        "south end": "",
    }.items():
        (landing_dir / site).mkdir(parents=True)
        (landing_dir / site / "export.csv").write_text(content)
    csv_ingest.start_csv_ingest(spark, str(landing_dir), path).awaitTermination()
    assert_rows(
        csv_ingest.read_ingested(spark, path).select("file", "value"),
        [("north end/export.csv", "5")],
    )
    assert_rows(
        csv_ingest.read_quarantine(spark, path).select("file"),
        [("south end/export.csv",)],
    )
