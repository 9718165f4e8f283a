"""Tests for the cleaning change log. Readings are synthetic."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from panelwash import run_cleaning, run_logged_cleaning
from panelwash.cli import main
from panelwash.queries import inputs
from tests.compare import assert_rows
from tests.studies import write_study


def test_logs_merged_blanked_and_filled_actions_for_same_key(spark, tmp_path):
    rows = [
        ("A", "1", "mood", "4"),
        ("A", "2", "mood", "NA"),
        ("A", "2", "mood", "30"),
        ("A", "2", "mood", "50"),
        ("A", "3", "mood", "err"),
        ("B", "1", "mood", "11"),
        ("NA", "1", "mood", " 6 "),
    ]
    write_study(tmp_path, rows)
    main(
        [
            "clean",
            "--log-changes",
            "--input",
            str(tmp_path / "readings.parquet"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "changes")),
        [
            (-47, "merged", "A", "2", "mood", None, 40.0, 2),
            (-47, "blanked", "A", "2", "mood", 40.0, None, 0),
            (-47, "filled", "A", "2", "mood", None, 4.0, 0),
            (-38, "filled", "A", "3", "mood", None, 4.0, 0),
            (-35, "blanked", "B", "1", "mood", 11.0, None, 0),
            (-32, "dropped", None, "1", "mood", 6.0, None, 1),
        ],
    )


def test_change_log_reconciles_row_counts_without_changing_output(
    either_spark, tmp_path, odd_study
):
    def read_records(output_dir: str) -> bytes:
        return b"".join(
            part.read_bytes().partition(b"\n")[2]
            for part in sorted(Path(output_dir).glob("part-*"))
        )

    raw_df = inputs.load_raw(either_spark, odd_study)
    logged = run_logged_cleaning(raw_df, str(tmp_path / "logged"))
    baseline = run_cleaning(raw_df, str(tmp_path / "plain"))
    assert read_records(logged.cleaned.path) == read_records(baseline.path)

    totals_df = logged.changes.groupBy("action").agg(
        F.count("*").alias("n"), F.sum("n_removed").alias("removed")
    )
    totals_by_action = {row.action: row for row in totals_df.collect()}
    assert (
        sum(row.removed for row in totals_by_action.values())
        == raw_df.count() - logged.cleaned.n_rows
    )
    assert (
        totals_by_action["merged"].removed
        == logged.cleaned.n_duplicates
        == baseline.n_duplicates
    )
    assert (
        totals_by_action["blanked"].n
        == logged.cleaned.n_outliers
        == baseline.n_outliers
    )
    assert logged.cleaned.n_missing == baseline.n_missing > 0
