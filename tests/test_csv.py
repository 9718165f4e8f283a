"""Tests for reading raw exports and writing CSV. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from itertools import product
from pathlib import Path

import pytest

from panelwash import ColumnNames, merge_duplicates, read_readings, write_readings
from panelwash.operators.duplicates import duplicate_report
from panelwash.schema import MERGED_SCHEMA
from panelwash.skew.cuts import GROUP_ROWS_SETTING
from panelwash.sources.csv_exports import CsvExports
from panelwash.sources.csv_output import read_saved_csv
from panelwash.sources.csv_records import WHOLE_FILE_BYTES
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.csv_files import parse_export
from tests.plans import get_physical_plan
from tests.studies import EDGE_CASE_TEXTS

HEADER = "id,time,variable,value\n"

EXPORTS = [
    "",
    "\ufeff",
    "\n\r\n\n",
    HEADER,
    HEADER.rstrip(),
    "id,time,variable,Reading\nA,1,mood,5\nA,2\n",
    " id,time,variable,value\nA,1,mood,5\n",
    '\ufeff\r\nid,time,variable,value\r\nA,1,mood,5\r\n\r\nA,2,note,"one\r\n\r\ntwo"\r\nA,3,mood,"NA"',
    '"","value","ti""me","time","variable","id","id"\n"1"," 7 ",x,1,mood,A,B\n',
    '"two\nlines",id,time,variable,value\n0,A,1,mood,back\\\n1,A,2,mood,"back\\"\n',
    HEADER
    + 'A,1\nA,2,mood,5,extra\nA,3,mood,5,\n""\n \n,,,\n'
    + HEADER
    + "A,4,mood,6\n",
    HEADER
    + 'A,1,note,5" screen\nA,2,mood,7\nA,3,note,said "ok"\nA,4,note,"""\n,""\n"\n',
    HEADER + 'A,1,note,"' + 'A,2,mood,""9""\n' * 40 + '"\nA,3,mood,8\n',
    HEADER + 'A,1,note,"\n"\n' * 30,
    "\n" * 300 + HEADER + "A,1,mood,5\n",
]


def generate_random_export(rng: random.Random, n_records: int) -> str:
    """Generate CSV content with varying field counts and quoted commas, quotes and line breaks."""

    def generate_field() -> str:
        text = "".join(
            rng.choices(
                ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "NA"], k=rng.randrange(5)
            )
        )
        return (
            text
            if rng.random() < 0.7 and not set(text) & set(',"\n')
            else '"' + text.replace('"', '""') + '"'
        )

    records = [
        ",".join(generate_field() for _ in range(rng.choice([0, 2, 4, 4, 4, 5])))
        for _ in range(n_records)
    ]
    return HEADER + "".join(record + rng.choice(["\n", "\r\n"]) for record in records)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 30], ids=["whole files", "split files"]
)
def test_parsed_exports_match_reference_parser(
    spark, tmp_path, set_conf, whole_file_bytes
):
    if whole_file_bytes < WHOLE_FILE_BYTES:
        set_conf("spark.sql.files.maxPartitionBytes", 90)
        set_conf(GROUP_ROWS_SETTING, 24)
    rng = random.Random(7)
    contents = dict(
        enumerate(
            [
                *EXPORTS,
                generate_random_export(rng, 20),
                generate_random_export(rng, 400),
            ],
            start=-2,
        )
    )
    folder = write_files(
        tmp_path, {f"{file_id}.csv": content for file_id, content in contents.items()}
    )
    exports = CsvExports.read(spark, folder, whole_file_bytes=whole_file_bytes)
    set_conf("spark.sql.files.maxPartitionBytes", "128m")

    expected = [parse_export(file_id, content) for file_id, content in contents.items()]
    assert_rows(
        exports.accepted().drop("file"),
        [row for parsed in expected for row in parsed.accepted],
    )
    assert_rows(
        exports.file_report().drop("file"), [parsed.report for parsed in expected]
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole files", "split files"]
)
def test_large_multiline_quoted_field_is_read_intact(spark, tmp_path, whole_file_bytes):
    note = 'a "b",\rc\n' * 30_000
    escaped = note.replace('"', '""')
    folder = write_files(
        tmp_path, {"site [1] {a}.csv": f'{HEADER}A,1,note,"{escaped}"\nA,2,note,x\ry\n'}
    )
    accepted_df = CsvExports.read(
        spark, folder, whole_file_bytes=whole_file_bytes
    ).accepted()
    assert_rows(
        accepted_df.select("file_id", "record_no", "value"),
        [(None, 1, note), (None, 2, "x\ry")],
    )


def test_last_line_parses_identically_in_whole_and_split_files(spark, tmp_path):
    endings = {
        "x\r": "x\r",
        "x\r\n": "x",
        '"open': '"open',
        '"open\n': '"open\n',
        "é": "é",
    }
    contents = [
        f"{bom}{HEADER}A,1,note,{ending}"
        for bom in ("", "\ufeff")
        for ending in endings
    ]
    folder = write_files(
        tmp_path,
        {f"{file_id}.csv": content for file_id, content in enumerate(contents)},
    )
    for whole_file_bytes in (WHOLE_FILE_BYTES, 0):
        accepted_df = CsvExports.read(
            spark, folder, whole_file_bytes=whole_file_bytes
        ).accepted()
        assert_rows(
            accepted_df.select("file_id", "value"), enumerate([*endings.values()] * 2)
        )


def test_file_names_are_not_embedded_in_the_plan(spark, tmp_path):
    exports = CsvExports.read(
        spark, write_files(tmp_path, {"1.csv": "", "2.csv": HEADER})
    )
    assert "LocalTableScan" not in get_physical_plan(exports.file_report())


def test_compressed_exports_are_read(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(f"{HEADER}A,1,mood,5\n".encode()))
    assert_rows(
        read_readings(spark, str(tmp_path)).drop("src_order"), [("A", "1", "mood", "5")]
    )


@pytest.mark.parametrize(
    ("pattern", "whole_file_bytes"),
    [("", WHOLE_FILE_BYTES), ("/*", 0)],
    ids=["folder of whole files", "glob, split"],
)
def test_duplicate_file_names_are_distinguished_and_ordered_by_folder(
    spark, tmp_path, pattern, whole_file_bytes
):
    sites = {
        "a+b 100%": "first",
        "north/2024": "second",
        "site=south": "third",
        "west": None,
    }
    for site, value in sites.items():
        (tmp_path / site).mkdir(parents=True)
        write_files(
            tmp_path / site,
            {"data.csv": f"{HEADER}A,1,note,{value}\n" if value else ""},
        )
    exports = CsvExports.read(
        spark, f"{tmp_path}{pattern}", whole_file_bytes=whole_file_bytes
    )
    statuses = [
        (f"{site}/data.csv", "ok" if value else "empty")
        for site, value in sites.items()
    ]
    assert_rows(exports.file_report().select("file", "status"), statuses)
    assert [row.value for row in exports.readings().orderBy("src_order").collect()] == [
        "first",
        "second",
        "third",
    ]


@pytest.mark.parametrize(
    ("time_type", "expected"),
    [
        ("bigint", ["7", "7", "7", "0", "-1000", "9007199254740993", None]),
        (
            "double",
            [
                "7.0",
                "7.0",
                "7.0",
                "0.0",
                "-1000.0",
                "9.007199254740992E15",
                None,
                "7.5",
                "1.0E30",
            ],
        ),
    ],
)
def test_numeric_times_are_normalised_and_invalid_times_rejected(
    spark, tmp_path, time_type, expected
):
    times = [
        "7",
        "7.0",
        " +07 ",
        "-0",
        "-1e3",
        "9007199254740993",
        "NA",
        "7.5",
        "1e30",
        "noon",
        "1e999",
    ]
    write_files(
        tmp_path, {"1.csv": HEADER + "".join(f"A,{time},mood,5\n" for time in times)}
    )
    exports = CsvExports.read(spark, str(tmp_path / "1.csv"), time_type=time_type)
    assert_rows(exports.accepted().select("record_no", "time"), enumerate(expected, 1))
    rejected = [
        ("1.csv", "bad_time", f"A,{time},mood,5") for time in times[len(expected) :]
    ]
    assert_rows(exports.rejects().select("file", "reason", "record"), rejected)
    assert (exports.counts.n_accepted, exports.counts.n_rejected["bad_time"]) == (
        len(expected),
        len(rejected),
    )


def test_rejected_records_include_raw_text_and_reason(spark, tmp_path):
    contents = {
        "1.csv": "",
        "2.csv": "id,time\nA,1\n",
        "3.csv": HEADER + "A,1,mood,5,6\nNA,2,mood,5\nA,3,mood,5\n",
    }
    exports = CsvExports.read(spark, write_files(tmp_path, contents))
    rejected = [
        (1, None, "empty_file", None),
        (2, 0, "bad_header", "id,time"),
        (2, 1, "bad_header", "A,1"),
        (3, 1, "too_many_fields", "A,1,mood,5,6"),
    ]
    assert_rows(exports.rejects().drop("file"), rejected)
    rejected.append((3, 2, "missing_key", "NA,2,mood,5"))
    assert_rows(exports.rejects(include_missing_keys=True).drop("file"), rejected)


def test_index_column_is_ignored_and_deduplication_follows_file_order(spark, tmp_path):
    first_csv = ",id,time,variable,value\n0,D,08:00:00,battery,\n1,D,08:00:00,battery,oops\n2,D,08:00:00,battery,6\n"
    second_csv = "value,id,time,variable\n8,D,08:00:00,battery\n5,D,8:00:00,battery\n"
    second_csv += "5,,09:00:00,battery\nNA,D,10:00:00,battery"
    readings_df = read_readings(
        spark, write_files(tmp_path, {"9.csv": first_csv, "10.csv": second_csv})
    )
    assert_rows(
        merge_duplicates(readings_df).drop("id", "variable"),
        [("08:00:00", 7.0, "oops"), ("10:00:00", None, None), ("8:00:00", 5.0, "5")],
    )
    assert_rows(duplicate_report(readings_df), [(7, 3, 4, 1)])


def test_custom_columns_are_mapped_and_missing_columns_reported(spark, tmp_path):
    folder = write_files(tmp_path, {"export.csv": "who,time,what,value\nA,1,mood,5\n"})
    renamed_df = read_readings(spark, folder, ColumnNames(id="who", variable="what"))
    assert_rows(renamed_df.drop("src_order"), [("A", "1", "mood", "5")])
    with pytest.raises(ValueError, match="export.csv lacks the column.* id,variable"):
        read_readings(spark, folder)


def test_csv_output_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = [
        (text, str(index), text, 10.0**index / 3, text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows.append(("A", "gap", "mood", None, None))
    path = str(tmp_path / "out")
    write_readings(
        create_small_table(spark, [("stale", "1", "mood", 1.0, "1")], MERGED_SCHEMA),
        path,
    )
    write_readings(create_small_table(spark, rows, MERGED_SCHEMA).coalesce(1), path)
    assert_rows(read_saved_csv(spark, path), rows, tolerance=0)

    (part_file,) = Path(path).glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["id", "time", "variable", "value_numeric", "value"]
    assert [record[4] for record in records] == [*EDGE_CASE_TEXTS, ""]
    assert part_file.read_bytes().endswith(b"\nA,gap,mood,,\n")


def test_special_character_combinations_round_trip(spark, tmp_path):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\0", "#", "a"]
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(text, str(index), text, None, text) for index, text in enumerate(texts)]
    path = str(tmp_path / "out")
    write_readings(create_small_table(spark, rows, MERGED_SCHEMA), path)
    assert_rows(read_saved_csv(spark, path), rows)
    assert_rows(
        read_readings(spark, path).drop("src_order"),
        [(*row[:3], row[4]) for row in rows],
    )
