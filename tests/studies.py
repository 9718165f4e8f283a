"""Test data builders. All readings, including the corrupted text, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelwash.schema import RAW_COLUMNS, RAW_SCHEMA
from panelwash.sources.tables import create_small_table

RawRow = tuple[str | None, str | None, str | None, str | None]

_RAW_FIELDS = [(name, pa.string()) for name in RAW_COLUMNS]
_READINGS_SCHEMA = pa.schema([("src_order", pa.int64()), *_RAW_FIELDS])
_LATE_READINGS_SCHEMA = pa.schema(
    [("src_order", pa.int64()), ("batch_no", pa.int32()), *_RAW_FIELDS]
)
_RULES_SCHEMA = pa.schema(
    {
        "variable": "string",
        "lo": "double",
        "hi": "double",
        "iqr_k": "double",
        "fill_method": "string",
    }
)
_EVENTS_SCHEMA = pa.schema(
    {"event_id": "int64", "user_id": "int64", "event_type": "string", "value": "double"}
)

EDGE_CASE_TEXTS = (
    " padded ",
    "\t",
    "a,b",
    'said "ok"',
    '"',
    '""',
    "back\\",
    'a\\"b',
    "line\nbreak",
    "cr\rinside",
    "crlf\r\n",
    "#hash",
    "\ufeffmark",
    "nul\0",
    "🙂",
    "\uffff",
    'long, "text"\n' * 2_000,
)
_DIRTY_VALUES = (None, "", "NA", "n/a", "err", "inf", "1e999", "1d", "７", "6\xa0")
_EDGE_CASE_NUMBERS = (" 7 ", "+5", ".5", "5.", "-0", "3\t")
_EDGE_CASE_VALUES = (_DIRTY_VALUES + _EDGE_CASE_NUMBERS) * 3 + EDGE_CASE_TEXTS
_EDGE_CASE_TIMES = (
    None,
    "NA",
    "2024-02-30 10:00:00",
    "2024-03-09",
    "2024-03-09T10:00:00Z",
    "2024-03-09 24:00:00",
    "09:00:00",
    "2024-03-09 10:00:00 ",
    "2024-03-09 10:00:00\n",
    "2024-03-09 10:00:00.1234567",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59.999999",
    "9999-12-31 23:59:59.5",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
)
_EDGE_CASE_IDS = (None, "", "NULL", "hot ", "HOT", "é", "🙂", "\uffff", "a,\n'b\"")
_EDGE_CASE_VARIABLES = (
    None,
    "nan",
    "Mood",
    " mood",
    "moo",
    "möod",
    "appCat_game",
    "cal",
    "sm",
    "note",
    "température",
)


def readings(spark: SparkSession, rows: Iterable[RawRow]) -> DataFrame:
    """Raw readings from ``(id, time, variable, value)`` rows in order of arrival."""
    return create_small_table(
        spark, [(src_order, *row) for src_order, row in enumerate(rows)], RAW_SCHEMA
    )


def make_series_rows(
    values_by_series: Mapping[tuple[str, str], Sequence[object]],
) -> list[RawRow]:
    """Build hourly readings from the values given for each ``(id, variable)`` series."""
    start = datetime(2024, 3, 1)
    return [
        (
            entity_id,
            str(start + timedelta(hours=hour)),
            variable,
            None if value is None else str(value),
        )
        for (entity_id, variable), values in values_by_series.items()
        for hour, value in enumerate(values)
    ]


def write_readings_file(path: Path, rows: Iterable[tuple]) -> None:
    """Write ``(src_order, id, time, variable, value)`` rows as one Parquet file."""
    _write_parquet(path, rows, _READINGS_SCHEMA)


def write_study(
    study_dir: Path,
    rows: Sequence[RawRow] = (),
    late=(),
    clock_rows: Sequence[RawRow] = (),
    rules=(),
    events=(),
) -> str:
    """Write a study's tables. Readings are written in reverse, since results must not depend on physical row order."""
    for table_name, table_rows in (("readings", rows), ("clock_readings", clock_rows)):
        indexed_rows = [(3 * index - 50, *row) for index, row in enumerate(table_rows)]
        write_readings_file(study_dir / f"{table_name}.parquet", reversed(indexed_rows))
    _write_parquet(study_dir / "late_readings.parquet", late, _LATE_READINGS_SCHEMA)
    _write_parquet(study_dir / "variable_rules.parquet", rules, _RULES_SCHEMA)
    _write_parquet(study_dir / "events.parquet", events, _EVENTS_SCHEMA)
    return str(study_dir)


def write_dirty_study(study_dir: Path, seed: int = 1) -> str:
    """Write a study of about 2,000 dirty readings spanning a daylight saving time transition."""
    rng = random.Random(seed)
    rows = generate_dirty_rows(rng, ["hot"] * 8 + ["a", "b", "c", "d"], occasions=260)
    rows += [("hot", "2024-03-09 12:00:00", "screen", str(i % 7)) for i in range(150)]
    rows += make_series_rows(
        {
            ("blank", "mood"): [None, "err"] * 30,
            ("flat", "activity"): [0.1] * 60 + [0.9],
        }
    )
    rows += make_series_rows(
        {("edges", "screen"): [None] * 25 + [2] + [None] * 30 + [8, 3] + [None] * 20}
    )
    rng.shuffle(rows)

    resent_rows = [
        (*row[:3], rng.choice(["4", "900", None]))
        for row in rng.sample(rows, 40)
        if row[0] != "d"
    ]
    late_arrivals = (
        generate_dirty_rows(rng, ["hot", "a", "newcomer"], occasions=25)
        + resent_rows
        + resent_rows[:10]
    )
    late_rows = [
        (src_order, rng.choice([-1, 2, 7]), *row)
        for src_order, row in enumerate(late_arrivals)
    ]
    clock_times = [
        "9:05:00",
        "09:05:00",
        "10:00:00",
        "23:59:59.5",
        "25:00:00",
        "0:00:00.000001",
    ]
    clock_times += [f"{hour}:{minute}:00" for hour in range(24) for minute in (10, 40)]
    invalid_times = [
        "34:56.7",
        "10:60:00",
        " 9:00:00",
        "100:00:00",
        "2024-03-09 10:00:00",
        None,
    ]
    clock_rows = [
        (row[0], rng.choice(clock_times + invalid_times * (row[0] == "hot")), *row[2:])
        for row in rows
    ]
    rules = [
        ("mood", 1.0, 10.0, 1.5, "ffill"),
        ("activity", 0.0, math.nan, 3.0, "linear"),
        ("screen", math.nan, 200.0, math.nan, "spline"),
        ("battery", None, None, 0.0, "linear"),
        ("steps", 0.0, None, 1.5, None),
    ]
    return write_study(
        study_dir,
        rows,
        late_rows + late_rows[::5],
        clock_rows,
        rules,
        generate_dirty_events(rng),
    )


def generate_dirty_events(rng: random.Random) -> list[tuple]:
    """Generate typed events with duplicate and unevenly spaced IDs, invalid keys, outliers and non-finite values."""
    user_ids = [7] * 12 + [-1, 2**62, None]
    event_types = ["view"] * 10 + ["mood", "View", "NA", "", None]
    edge_case_values = [None, math.nan, math.inf, -math.inf, -0.0, 5_000.0]
    return [
        (rng.randint(-20, 250), rng.choice(user_ids), rng.choice(event_types), value)
        for value in [rng.gauss(50, 10) for _ in range(400)] + edge_case_values * 20
    ]


def generate_dirty_rows(
    rng: random.Random, entity_ids: Sequence[str], occasions: int
) -> list[RawRow]:
    """Generate readings of correlated variables at random times, with gaps, outliers, duplicates and invalid keys."""
    rows = []
    for _ in range(occasions):
        entity_id = rng.choice(entity_ids)
        latent_mood = rng.gauss(0, 1)
        time = str(
            datetime(2024, 3, 5) + timedelta(minutes=30 * rng.randrange(12 * 48))
        )
        time = (
            rng.choice(_EDGE_CASE_TIMES)
            if rng.random() < 0.15
            else time + rng.choice(["", ".000", ".25"])
        )
        values = {
            "mood": round(6.5 + 1.5 * latent_mood),
            "circumplex.valence": round(latent_mood + rng.gauss(0, 0.5)),
            "circumplex.arousal": rng.randint(-2, 2),
            "activity": round(rng.random() ** 2, 3),
            "screen": round(rng.lognormvariate(3, 1.2), 2),
            rng.choice(["call", "sms"]): 1,
            rng.choice(["appCat.game", "appCat.social", "battery"]): rng.randint(1, 99),
        }
        for variable, value in values.items():
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                raw_value = str(value * rng.choice([1] * 25 + [-3, 40]))
                raw_value = (
                    rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.2 else raw_value
                )
                raw_id = (
                    rng.choice(_EDGE_CASE_IDS) if rng.random() < 0.03 else entity_id
                )
                raw_variable = (
                    rng.choice(_EDGE_CASE_VARIABLES)
                    if rng.random() < 0.03
                    else variable
                )
                rows.append((raw_id, time, raw_variable, raw_value))
    return rows


def _write_parquet(path: Path, rows: Iterable[tuple], schema: pa.Schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
