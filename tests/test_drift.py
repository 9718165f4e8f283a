"""Tests for drift detection between deliveries and the main export. All readings are synthetic."""

from __future__ import annotations

from panelwash.cli import main
from panelwash.queries import cleaning
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.studies import make_series_rows, write_study


def test_drift_handles_unit_changes_ties_and_non_numeric_samples(spark, tmp_path):
    history = make_series_rows(
        {
            ("A", "screen"): [1, 2, 3, 4, None],
            ("A", "level"): [0, 0],
            ("A", "note"): ["fine"],
        }
    )
    deliveries = {
        (1, "screen"): ["1000", "2000"],
        (2, "screen"): ["4", "3", "2", "1"],
        (3, "screen"): ["4", "err"],
        (4, "screen"): ["NA"],
        (1, "level"): ["-0"],
        (1, "note"): ["5"],
        (1, "steps"): ["7"],
        (1, "NA"): ["7"],
    }
    rows = [
        (batch, "B", "1", variable, value)
        for (batch, variable), values in deliveries.items()
        for value in values
    ]
    late_rows = [(src_order, *row) for src_order, row in enumerate(rows)]
    write_study(tmp_path, history, late_rows + late_rows[:3])
    input_args = [
        "--input",
        str(tmp_path / "readings.parquet"),
        "--late",
        str(tmp_path / "late_readings.parquet"),
    ]
    main(["drift", *input_args, "--output", str(tmp_path / "out")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "drift")),
        [
            (1, "screen", 2, 5, 1.0, 0.8, 1.0),
            (2, "screen", 4, 5, 1.0, 0.8, 0.0),
            (3, "screen", 2, 5, 0.5, 0.8, 0.75),
            (4, "screen", 1, 5, 0.0, 0.8, None),
            (1, "level", 1, 2, 1.0, 1.0, 0.0),
            (1, "note", 1, 1, 1.0, 0.0, None),
            (1, "steps", 1, 0, 1.0, None, None),
        ],
    )


def test_drift_distances_are_exact_without_broadcast_joins(
    spark, odd_study, without_broadcasts
):
    drift_df = cleaning.delivery_drift(spark, odd_study)
    assert_same_table(
        drift_df.toArrow(), run_sql(cleaning.DELIVERY_DRIFT_SQL, odd_study)
    )
