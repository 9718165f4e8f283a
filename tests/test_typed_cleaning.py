"""Tests for cleaning tables while preserving their column names and types. All readings are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelwash import ColumnNames, run_typed_cleaning
from panelwash.cli import main
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.studies import write_study

COLUMN_NAMES = ColumnNames("sensor.no", "step", "kind", "reading")
SCHEMA = "`sensor.no` int, step long, kind string, reading double"


@pytest.mark.parametrize(
    "time",
    [
        "step",
        "step + 4611686018427387904",
        "cast(step / 4 AS decimal(5, 2))",
        "timestamp_seconds(1730608200 + 900 * step)",
        "named_struct('week', step div 7, 'day', step % 7)",
    ],
    ids=["long", "beyond_doubles", "decimal", "timestamp_in_a_repeated_hour", "struct"],
)
def test_series_use_native_ordering_of_time_column(either_spark, tmp_path, time):
    def create_series(values_by_step: dict[int, float | None]):
        rows = [
            (1, step, "pulse", value)
            for step, value in reversed(values_by_step.items())
        ]
        return create_small_table(either_spark, rows, SCHEMA).withColumn(
            "step", F.expr(time)
        )

    values = {step: float(step) for step in range(1, 61)}
    result = run_typed_cleaning(
        create_series(values | {1: None, 10: math.nan, 30: 900.0}),
        COLUMN_NAMES,
        str(tmp_path),
    )
    expected = create_series(values | {1: 2.0, 10: 9.0, 30: 29.0}).withColumnRenamed(
        "reading", "value_numeric"
    )
    assert result.rows.dtypes == expected.dtypes
    assert result.rows.orderBy("step").collect() == expected.orderBy("step").collect()


def test_merges_duplicates_drops_invalid_keys_and_warns_on_unfilled_gaps(
    spark, tmp_path, caplog
):
    rows = [(1, 1, "mood", value) for value in (40.0, 40.0, 70.0, math.inf)] + [
        (2, 1, "mood", -math.inf)
    ]
    rows += [
        (None, 1, "mood", 1.0),
        (1, None, "mood", 1.0),
        (1, 1, "NA", 1.0),
        (1, 1, None, 1.0),
    ]
    df = create_small_table(spark, rows, SCHEMA).withColumns(
        {"id": F.lit("other"), "value_numeric": F.lit(0)}
    )
    result = run_typed_cleaning(df, COLUMN_NAMES, str(tmp_path))
    assert sorted(map(tuple, result.rows.collect())) == [
        (1, 1, "mood", 50.0),
        (2, 1, "mood", None),
    ]
    assert (
        result.n_rows,
        result.n_duplicates,
        result.n_outliers,
        result.n_missing,
    ) == (2, 3, 0, 1)
    assert "1 value(s) are still missing" in caplog.text
    assert (
        run_typed_cleaning(
            df.where("kind = 'none'"), COLUMN_NAMES, str(tmp_path)
        ).rows.count()
        == 0
    )


def test_string_values_are_parsed_strictly(spark, tmp_path):
    rows = [(1, 1, "pulse", " 7 "), (1, 2, "pulse", "1d")]
    df = create_small_table(
        spark, rows, "id int, time int, variable string, value string"
    )
    result = run_typed_cleaning(df, ColumnNames(), str(tmp_path))
    assert_rows(result.rows, [(1, 1, "pulse", 7.0), (1, 2, "pulse", 7.0)])


@pytest.mark.parametrize(
    ("time", "message"),
    [("when", "lacks the column"), ("kind", "three different columns")],
)
def test_rejects_invalid_column_names(spark, tmp_path, time, message):
    with pytest.raises(ValueError, match=message):
        run_typed_cleaning(
            create_small_table(spark, [], SCHEMA),
            COLUMN_NAMES._replace(time=time),
            str(tmp_path),
        )


def test_cli_cleans_typed_table(spark, tmp_path):
    write_study(
        tmp_path,
        events=[(2, 1, "mood", 20.0), (9, 1, "mood", -5.0), (10, 1, "mood", 40.0)],
    )
    path_args = [
        "--input",
        str(tmp_path / "events.parquet"),
        "--output",
        str(tmp_path / "out"),
    ]
    column_args = ["--columns", "user_id", "event_id", "event_type", "value"]
    main(
        [
            "clean-typed",
            *path_args,
            *column_args,
            "--method",
            "linear",
            "--range",
            "mood",
            "0",
            "100",
        ]
    )
    actual = spark.read.parquet(str(tmp_path / "out" / "cleaned_typed"))
    assert_rows(
        actual, [(1, 2, "mood", 20.0), (1, 9, "mood", 30.0), (1, 10, "mood", 40.0)]
    )
