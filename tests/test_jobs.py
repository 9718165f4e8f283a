"""Tests for job output, reporting and rerun behaviour. The malformed input is synthetic."""

from __future__ import annotations

import csv
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelwash import (
    ColumnNames,
    as_readings,
    clean,
    merge_duplicates,
    profile_and_clean_csv,
    run_cleaning,
    run_csv_cleaning,
)
from panelwash.cli import main
from panelwash.operators.sequence import record_index
from panelwash.plans.cleaning import run_rule_cleaning
from panelwash.plans.deliveries import reclean_after_deliveries, upsert_deliveries
from panelwash.plans.full_run import profile_and_clean
from panelwash.plans.incremental import CleanedTable, MergedTable
from panelwash.plans.resumable import ResumableCleaning, read_committed_units
from panelwash.queries import cleaning, inputs
from panelwash.schema import MERGED_COLUMNS
from panelwash.sources.csv_output import read_saved_csv
from panelwash.sources.scratch import materialize
from panelwash.sources.tables import load_table
from panelwash.streaming.tables import read_cleaned
from panelwash.study import VARIABLE_CATALOGUE, OutlierPolicy
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.plans import count_rows_read, count_rows_read_per_stage
from tests.studies import readings, make_series_rows, write_readings_file, write_study

EXPORT = """,id,time,variable,value
0,B,9:00:00,mood,2
1,B,10:00:00,mood,55
2,B,11:00:00,mood,7
3,B,11:00:00,mood,9
4,A,9:00:00,screen,NA
5,,9:00:00,screen,1
"""


def read_saved_records(folder: Path) -> list[list[str]]:
    """Return the records of all CSV part files in file name order, checking each header."""
    records = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == list(MERGED_COLUMNS)
        records += data_rows
    return records


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture
def export(tmp_path) -> Path:
    path = tmp_path / "in" / "export.csv"
    path.parent.mkdir()
    path.write_text(EXPORT)
    return path


def test_cli_profiles_and_cleans_csv(spark, tmp_path, export, caplog):
    output = tmp_path / "out"
    main(
        [
            "run",
            "--input",
            str(export),
            "--output",
            str(output),
            "--method",
            "linear",
            "--clock-order",
        ]
    )

    assert read_saved_records(output / "cleaned") == [
        ["A", "9:00:00", "screen", "", ""],
        ["B", "10:00:00", "mood", "5.0", "55"],
        ["B", "11:00:00", "mood", "8.0", "7"],
        ["B", "9:00:00", "mood", "2.0", "2"],
    ]
    assert_rows(
        spark.read.parquet(str(output / "audit")),
        [(6, 1, 4, 2, 1, 1, 2, 1, 1, 1, False)],
    )
    row_counts = {
        report.name: pq.read_table(report).num_rows
        for report in (output / "profile").iterdir()
    }
    assert row_counts == {
        "columns": 5,
        "keys": 4,
        "time_range": 3,
        "statistics": 2,
        "histograms": 3,
        "densities": 200,
        "presence": 1,
        "sequences": 0,
        "headline": 25,
    }
    assert "times of day run from 32400.0 to 39600.0 seconds" in caplog.text
    assert "1 value(s) are still missing" in caplog.text


def test_cli_ingests_parquet_without_order_column(spark, tmp_path, odd_study, caplog):
    source = tmp_path / "plain.parquet"
    sorted_table = pq.read_table(f"{odd_study}/readings.parquet").sort_by("src_order")
    pq.write_table(sorted_table.drop_columns("src_order"), source)
    main(["ingest", "--input", str(source), "--output", str(tmp_path / "out")])
    merged_table = pq.read_table(tmp_path / "out" / "merged")
    assert_same_table(
        merged_table.drop_columns("record_index"),
        inputs.load_merged(spark, odd_study).toArrow(),
    )
    assert f"kept {merged_table.num_rows}" in caplog.text


def test_cli_applies_parquet_deliveries_to_csv_export(spark, tmp_path, export):
    write_study(
        tmp_path,
        late=[
            (0, 1, "A", "9:00:00", "screen", "4"),
            (1, 1, "B", "9:00:00", "mood", "6"),
        ],
    )
    output = tmp_path / "out"
    main(
        [
            "update",
            "--input",
            str(export),
            "--late",
            str(tmp_path / "late_readings.parquet"),
            "--output",
            str(output),
        ]
    )
    cleaned_df = (
        CleanedTable(spark, str(output / "cleaned_table"))
        .read()
        .where("time = '9:00:00'")
    )
    assert_rows(
        cleaned_df.select("id", "value_numeric", "value"),
        [("A", 4.0, "4"), ("B", 4.0, "2")],
    )


def test_cli_stream_processes_available_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    write_readings_file(
        landing / "first.parquet",
        [(0, "A", "1", "pulse", "70"), (1, "A", "2", "pulse", "700")],
    )
    path_args = ["--input", str(landing), "--output", str(tmp_path / "out")]
    main(["stream", "cleaned", *path_args, "--range", "pulse", "0", "250"])
    assert_rows(
        read_cleaned(spark, str(tmp_path / "out" / "cleaned")).select("value_numeric"),
        [(70.0,), (70.0,)],
    )


@pytest.mark.parametrize(
    ("folder", "options", "message"),
    [
        (
            "out",
            ["--columns", "id", "time", "variable", "reading"],
            "lacks the column(s) reading",
        ),
        ("out", ["--method", "spline"], "invalid choice"),
        ("out", ["--input", "no/such/folder"], "Path does not exist"),
        ("in", [], "inside the output folder"),
        ("out", ["--format", "parquet", "--time-type", "bigint"], "is for CSV input"),
    ],
)
def test_cli_rejects_invalid_arguments(
    spark, tmp_path, export, capsys, folder, options, message
):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "clean",
                "--input",
                str(export),
                "--output",
                str(tmp_path / folder),
                *options,
            ]
        )
    assert message in capsys.readouterr().err


def test_output_is_globally_sorted_and_overwrite_preserves_unrelated_files(
    spark, tmp_path, odd_study
):
    session = spark.newSession()
    session.conf.set("spark.panelwash.maxGroupRows", "48")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    (tmp_path / "cleaned").mkdir()
    (tmp_path / "cleaned" / "part-stale.csv").write_text("stale")
    (tmp_path / "notes.txt").write_text("keep me")

    result = run_cleaning(inputs.load_raw(session, odd_study), str(tmp_path))
    keys = [
        (entity, variable, time)
        for entity, time, variable, *_ in read_saved_records(tmp_path / "cleaned")
    ]
    assert len(list((tmp_path / "cleaned").glob("*.csv"))) > 4
    assert keys == sorted(set(keys)) and len(keys) == result.n_rows
    assert (tmp_path / "notes.txt").exists()


def test_full_run_sorts_output_with_bounded_task_size(
    spark, tmp_path, small_study, monkeypatch
):
    monkeypatch.setattr("panelwash.skew.tasks.TASK_ROWS", 400)
    profile_and_clean(inputs.load_raw(spark, small_study), str(tmp_path), "linear")
    keys = [
        (entity, variable, time)
        for entity, time, variable, *_ in read_saved_records(tmp_path / "cleaned")
    ]
    assert (
        keys == sorted(keys)
        and len(list(tmp_path.glob("cleaned/*.csv"))) >= len(keys) / 400
    )
    saved_df = read_saved_csv(spark, str(tmp_path / "cleaned"))
    assert_same_table(
        saved_df.toArrow(), run_sql(cleaning.CLEAN_READINGS_LINEAR_SQL, small_study)
    )


def test_cleaning_reports_duplicate_and_outlier_counts(either_spark, tmp_path, caplog):
    rows = make_series_rows(
        {
            ("A", "screen"): [10, 11, 12] * 60 + [900, None],
            ("B", "mood"): [5, 11],
            ("C", "sms"): [None],
        }
    )
    with caplog.at_level(logging.INFO, "panelwash"):
        result = run_cleaning(
            readings(either_spark, [*rows, *rows[:2], rows[0], rows[-2], (None,) * 4]),
            str(tmp_path),
        )
    assert (
        result.n_rows,
        result.n_duplicates,
        result.n_outliers,
        result.n_missing,
    ) == (185, 4, 2, 1)
    assert "merged 4 repeated reading(s) and blanked 2 outlier(s)" in caplog.text


def test_numeric_times_are_filled_indexed_and_saved_in_numeric_order(
    either_spark, tmp_path
):
    steps_df = either_spark.range(1, 121).selectExpr(
        "'A' AS who",
        "id AS step",
        "'count' AS what",
        "nullif(id, 10) AS amount",
        "id AS src_order",
    )
    raw_df = as_readings(steps_df, ColumnNames("who", "step", "what", "amount"))
    expected = [(str(step), 9.0 if step == 10 else step) for step in range(1, 121)]

    run_cleaning(raw_df, str(tmp_path))
    assert [
        (record[1], float(record[3]))
        for record in read_saved_records(tmp_path / "cleaned")
    ] == expected
    table = CleanedTable(either_spark, str(tmp_path / "table"))
    table.add(raw_df, "first")
    for cleaned_df in (
        clean(raw_df),
        table.read(),
        ResumableCleaning(either_spark, str(tmp_path), n_units=1).run(raw_df),
    ):
        assert_rows(cleaned_df.select("time", "value_numeric"), expected)
    assert (
        record_index(materialize(merge_duplicates(raw_df)))
        .where("record_index + 1 != time")
        .count()
        == 0
    )


@pytest.mark.parametrize("job", [run_csv_cleaning, profile_and_clean_csv])
def test_invalid_input_preserves_existing_output(spark, tmp_path, export, job):
    export.write_text(EXPORT.replace(",id,", ",ID,"))
    existing_file = tmp_path / "out" / "cleaned" / "part-0.csv"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("earlier")
    with pytest.raises(ValueError, match="no input file is usable"):
        job(spark, str(export.parent), str(tmp_path / "out"))
    assert existing_file.exists()


def test_malformed_file_is_quarantined_without_failing_job(
    spark, tmp_path, export, caplog
):
    export.with_name("other.csv").write_text("id,time\nA,1\nA,2\n")
    result = run_csv_cleaning(spark, str(export.parent), str(tmp_path / "out"))
    assert (result.n_rows, result.n_missing) == (4, 1)
    assert "rejected 2 record(s) of 1 file(s) as bad_header" in caplog.text
    assert pq.read_table(tmp_path / "out" / "quarantine").num_rows == 3


def test_csv_cleaning_reads_each_file_once_and_counts_without_extra_scan(
    spark, tmp_path, export
):
    n_files, *stage_row_counts = count_rows_read_per_stage(
        spark,
        lambda: run_csv_cleaning(spark, str(export.parent), str(tmp_path / "out")),
    )
    assert n_files == 1 and len(stage_row_counts) <= 2
    with pytest.raises(ValueError, match="inside the input folder"):
        run_csv_cleaning(spark, str(tmp_path), str(tmp_path / "out"))


def test_cli_cleans_multi_site_exports_with_integer_times(spark, tmp_path):
    sites = {
        "north": "A,10,x,\nA,-2.0,x,oops\nA,2,x,4\n",
        "south": "A,-2,x,1\nA,2.0,x,6\nA,-10,x,\n",
    }
    for site, records in sites.items():
        (tmp_path / "in" / site).mkdir(parents=True)
        (tmp_path / "in" / site / "export.csv").write_text(
            f"id,time,variable,value\n{records}"
        )
    main(
        [
            "clean",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
            "--time-type",
            "bigint",
        ]
    )
    saved_rows = [
        (time, number, text)
        for _, time, _, number, text in read_saved_records(tmp_path / "out" / "cleaned")
    ]
    assert saved_rows == [
        ("-10", "1.0", ""),
        ("-2", "1.0", "oops"),
        ("2", "5.0", "4"),
        ("10", "5.0", ""),
    ]


def test_validation_accepts_or_rejects_every_reading_unchanged(
    spark, tmp_path, odd_study
):
    source = f"{odd_study}/readings.parquet"
    main(["validate", "--input", source, "--output", str(tmp_path)])
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/validated/rejected={flag}")
        for flag in ("false", "true")
    )
    assert_same_table(
        accepted_df.union(rejected_df).drop("problems").toArrow(), pq.read_table(source)
    )
    assert all(
        {"missing_id", "missing_time", "missing_variable"} & set(row.problems)
        for row in rejected_df.collect()
    )


def test_rules_with_an_unknown_fill_method_are_reported(
    spark, tmp_path, odd_study, caplog
):
    with caplog.at_level(logging.WARNING):
        run_rule_cleaning(
            inputs.load_raw(spark, odd_study),
            load_table(spark, odd_study, "variable_rules"),
            str(tmp_path),
        )
    assert_rows(
        spark.read.parquet(str(tmp_path / "unknown_fill_methods")),
        [("screen", "spline")],
    )
    assert "1 rule(s) name an unknown fill method" in caplog.text


def test_upsert_deliveries_is_order_independent_and_idempotent(
    spark, tmp_path, odd_study
):
    raw_df = inputs.load_raw(spark, odd_study)
    late_df = load_table(spark, odd_study, "late_readings")
    upsert_deliveries(raw_df, late_df.where("batch_no = 7"), str(tmp_path))
    upsert_deliveries(raw_df, late_df, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    result_df = upsert_deliveries(raw_df, late_df, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_table(
        result_df.toArrow(), run_sql(cleaning.UPSERT_LATE_READINGS_SQL, odd_study)
    )


def test_recleaning_matches_full_recompute_and_writes_only_changed_rows(
    spark, tmp_path, odd_study
):
    raw_df = inputs.load_raw(spark, odd_study)
    late_df = load_table(spark, odd_study, "late_readings")
    recleaned = reclean_after_deliveries(raw_df, late_df, str(tmp_path)).toArrow()
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_table(
        reclean_after_deliveries(raw_df, late_df, str(tmp_path)).toArrow(), recleaned
    )
    assert get_file_mtimes(tmp_path) == mtimes_before

    table = CleanedTable(spark, str(tmp_path)).read().select(*MERGED_COLUMNS).toArrow()
    recompute_sql = (
        f"{cleaning.DELIVERED_STAGES} SELECT {', '.join(MERGED_COLUMNS)} FROM cleaned"
    )
    assert_same_table(table, run_sql(recompute_sql, odd_study))
    assert (
        pq.read_table(next(tmp_path.glob("_parts/*=2/*"))).num_rows
        < recleaned.num_rows
        < table.num_rows
    )


def test_long_backlog_is_committed_one_delivery_at_a_time(spark, tmp_path, monkeypatch):
    write_study(
        tmp_path,
        late=[
            (batch_no, batch_no, "A", "1", "mood", str(batch_no))
            for batch_no in range(13)
        ],
    )
    add_calls, original_add = [], MergedTable.add

    def spy_add(table, df, *batches):
        add_calls.append((batches, [row.value for row in df.collect()]))
        if not table.version:
            original_add(table, df, *batches)

    monkeypatch.setattr(MergedTable, "add", spy_add)
    raw_df, late_df = (
        load_table(spark, str(tmp_path), name) for name in ("readings", "late_readings")
    )
    upsert_deliveries(raw_df, late_df, str(tmp_path / "table"))
    assert add_calls[1:] == [((batch_no,), [str(batch_no)]) for batch_no in range(13)]


@pytest.mark.parametrize(("kind", "n_changed"), [(MergedTable, 1), (CleanedTable, 2)])
def test_single_row_upsert_scans_few_rows_and_writes_only_changes(
    spark, tmp_path, kind, n_changed
):
    history = make_series_rows(
        {(f"P{index}", "battery"): [50, 60, None, *range(200)] for index in range(60)}
    )
    table = kind(spark, str(tmp_path))
    table.add(readings(spark, history), "history")

    late_df = readings(spark, [("P7", "2024-03-01 01:30:00", "battery", "65")])
    assert count_rows_read(spark, lambda: table.add(late_df, "late")) < len(history) / 3
    assert pq.read_table(next(tmp_path.glob("_parts/*=2/*"))).num_rows == n_changed
    assert table.read().count() == len(history) + 1


@pytest.mark.parametrize("kind", [MergedTable, CleanedTable])
def test_upsert_of_few_participants_across_all_days_scans_few_rows(
    spark, tmp_path, set_conf, kind
):
    set_conf("spark.panelwash.maxGroupRows", 10_000)
    history_df = spark.range(80_000).selectExpr(
        "id AS src_order",
        "format_string('P%04d', id % 800) AS id",
        "string(date_add(DATE '2024-01-01', int(id DIV 800))) AS time",
        "'battery' AS variable",
        "'50' AS value",
    )
    table = kind(spark, str(tmp_path))
    table.add(history_df, "history")

    days = [row.time for row in history_df.where("id = 'P0000'").collect()]
    late_df = readings(
        spark,
        [
            (entity, day, "battery", "60")
            for entity in ("P0003", "P0790")
            for day in days
        ],
    )
    assert count_rows_read(spark, lambda: table.add(late_df, "late")) < 80_000 / 8
    assert_rows(
        table.read().groupBy("value_numeric").count(), [(50.0, 79_800), (55.0, 200)]
    )


def test_cleaned_table_rejects_mismatched_settings(spark, tmp_path):
    df = readings(spark, [("A", "1", "mood", "5")])
    CleanedTable(spark, str(tmp_path), "ffill").add(df, 1)
    CleanedTable(
        spark,
        str(tmp_path),
        "ffill",
        OutlierPolicy(sorted(VARIABLE_CATALOGUE), ranges={"mood": (1, 10)}),
    ).add(df, 1)
    for settings in (["linear"], ["ffill", OutlierPolicy(k=3)]):
        with pytest.raises(ValueError, match="other settings"):
            CleanedTable(spark, str(tmp_path), *settings).add(df, 2)


def test_interrupted_run_resumes_without_reprocessing_or_exposing_uncommitted_data(
    spark, tmp_path, odd_study
):
    raw_df = inputs.load_raw(spark, odd_study)
    output = str(tmp_path)
    interrupted_job = ResumableCleaning(spark, output, n_units=3)
    interrupted_job.store_input(raw_df)
    interrupted_job.finish_unit(2, interrupted_job.write_unit(2))
    n_committed_rows = read_committed_units(spark, output).count()
    interrupted_job.write_unit(0)

    resumed_job = ResumableCleaning(spark, output, n_units=3)
    mtimes_before = get_file_mtimes(tmp_path)
    assert resumed_job.pending_units() == [0, 1]
    assert read_committed_units(spark, output).count() == n_committed_rows
    assert_same_table(
        resumed_job.run(raw_df).toArrow(), run_sql(cleaning.CLEAN_SQL, odd_study)
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()

    ResumableCleaning(spark, output, n_units=3).run(raw_df)
    assert get_file_mtimes(tmp_path) == mtimes_after
    with pytest.raises(ValueError, match="other settings"):
        ResumableCleaning(spark, output, n_units=4)
