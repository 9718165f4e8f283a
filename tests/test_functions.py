"""Tests for column expressions. The malformed strings are synthetic."""

from __future__ import annotations

from bisect import bisect_right
from datetime import date, datetime

from pyspark.sql import functions as F

from panelwash.functions.cells import MISSING_TOKENS, is_one_of, is_present, to_number
from panelwash.functions.search import with_binary_search_index
from panelwash.functions.stats import hashed_normal
from panelwash.functions.times import (
    parse_duration_seconds,
    seconds_between,
    parse_date,
    parse_timestamp,
    parse_timestamp_to_second,
)
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows


def assert_expression_results(spark, expression, expected: dict) -> None:
    df = create_small_table(spark, [(text,) for text in expected], "text string")
    assert_rows(df.select("text", expression), expected.items(), tolerance=0)


def test_only_finite_decimal_numbers_parse(spark):
    numbers = {
        " 7 ": 7.0,
        "1e3": 1000.0,
        "+5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "-2\t": -2.0,
        "\r\n1E-2\f": 0.01,
    }
    invalid = [
        "",
        ".",
        "1e",
        "NaN",
        "True",
        "1,5",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "inf",
        "1e999",
    ]
    invalid += ["٣", "6\xa0", "1 2", None, "1" * 100_000 + "x"]
    assert_expression_results(
        spark, to_number(F.col("text")), numbers | dict.fromkeys(invalid)
    )


def test_missing_tokens_match_exactly(spark):
    expected = dict.fromkeys([*MISSING_TOKENS, None], False) | dict.fromkeys(
        ["na", " NA", "none", " "], True
    )
    assert_expression_results(spark, is_present("text"), expected)


def test_is_one_of_matches_strings_literally(spark):
    values = ["it's", "back\\", "${spark.app.name}"]
    assert_expression_results(
        spark,
        is_one_of("text", values),
        dict.fromkeys(values, True) | {"panelwash": False},
    )
    assert_expression_results(
        spark, is_one_of("text", ["a.b"]), {"a.b": True, "axb": False, "A.b": False}
    )
    assert_expression_results(spark, is_one_of("text", []), {"a": False})


def test_timestamp_parsing_ignores_time_zone_and_rejects_invalid_input(spark):
    dst_gap_time = "2024-03-10 02:30:59.999999"
    invalid = [
        "2024-02-30 10:00:00",
        "2024-03-10",
        "2024-3-10 1:00:00",
        "2024-03-10 24:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid = dict.fromkeys([*invalid, "2024-03-10 10:00:00\n", "2024-03-10T10:00:00"])
    text = F.col("text")
    assert_expression_results(
        spark,
        parse_timestamp(text),
        {dst_gap_time: datetime(2024, 3, 10, 2, 30, 59, 999999)} | invalid,
    )
    assert_expression_results(
        spark,
        parse_timestamp_to_second(text),
        {dst_gap_time: datetime(2024, 3, 10, 2, 30, 59)} | invalid,
    )
    assert_expression_results(
        spark, parse_date(text), {dst_gap_time: date(2024, 3, 10)} | invalid
    )
    since_midnight = seconds_between(
        parse_timestamp(F.lit("2024-03-10 00:00:00")), parse_timestamp(text)
    )
    assert_expression_results(spark, since_midnight, {"2024-03-10 04:00:00.5": 14400.5})


def test_clock_times_parse_as_durations(spark):
    seconds = {
        "08:00:00": 28800.0,
        "9:05:00": 32700.0,
        "23:59:59.5": 86399.5,
        "25:00:00": 90000.0,
    }
    invalid = [
        "2014-02-26 13:00:00",
        "00:00.0",
        "1 days",
        "9:60:00",
        "100:00:00",
        " 9:05:00",
    ]
    assert_expression_results(
        spark, parse_duration_seconds(F.col("text")), seconds | dict.fromkeys(invalid)
    )


def test_deep_binary_search_matches_bisect_and_works_as_join_key(spark):
    boundaries = range(3, 3_000_001, 3)
    df = spark.range(-5, 3_100_000, 99_991)
    indexed_df = with_binary_search_index(
        df,
        "reached",
        len(boundaries),
        lambda index: (index <= len(boundaries)) & (3 * index <= F.col("id")),
    )
    joined_df = indexed_df.join(
        indexed_df.select("reached").distinct(), "reached"
    ).select("id", "reached")
    assert_rows(
        joined_df, [(row.id, bisect_right(boundaries, row.id)) for row in df.collect()]
    )


def test_hashed_normal_samples_are_standard_normal(spark):
    sample = hashed_normal(F.col("id"))
    mean, std, kurtosis = (
        spark.range(50_000)
        .agg(F.avg(sample), F.stddev(sample), F.kurtosis(sample))
        .first()
    )
    assert abs(mean) < 0.02 and abs(std - 1) < 0.02 and abs(kurtosis) < 0.1
