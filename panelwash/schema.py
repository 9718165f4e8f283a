"""Schemas and column definitions shared by all operators.

Raw readings have the string columns ``id``, ``time``, ``variable`` and ``value``, plus ``src_order``, a
column of any sortable type that records the source order. Merged readings have one row per key and the parsed
``value_numeric``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

SERIES_KEY = ("id", "variable")
READING_KEY = ("id", "time", "variable")
RAW_COLUMNS = (*READING_KEY, "value")
MERGED_COLUMNS = (*READING_KEY, "value_numeric", "value")

RAW_SCHEMA = "src_order bigint, id string, time string, variable string, value string"
MERGED_SCHEMA = (
    "id string, time string, variable string, value_numeric double, value string"
)

_NUMERIC_TYPE_KEY = "numeric_type"


class ColumnNames(NamedTuple):
    """Source column names for the four fields of a reading."""

    id: str = "id"
    time: str = "time"
    variable: str = "variable"
    value: str = "value"


DEFAULT_NAMES = ColumnNames()


def require_columns(df: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any ``required_columns`` that are missing from ``df``."""
    actual_columns = df.columns
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"input lacks the column(s) {', '.join(missing_columns)}; it has {', '.join(actual_columns)}"
        )


def require_raw_columns(readings: DataFrame) -> None:
    """Raise a ``ValueError`` if ``readings`` is missing any column of the raw schema."""
    require_columns(readings, (*RAW_COLUMNS, "src_order"))


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def as_readings(
    df: DataFrame, column_names: ColumnNames = DEFAULT_NAMES, order: str = "src_order"
) -> DataFrame:
    """Rename and cast source columns to the raw readings schema, dropping all other columns.

    A numeric time column is also cast to string, but its type is kept in column metadata to preserve numeric ordering.
    """
    require_columns(df, (*column_names, order))
    string_columns = [
        F.col(quote_identifier(source)).cast("string").alias(name)
        for name, source in zip(RAW_COLUMNS, column_names)
    ]
    readings = df.select(
        F.col(quote_identifier(order)).alias("src_order"), *string_columns
    )
    if isinstance(time_type := df.schema[column_names.time].dataType, NumericType):
        return with_numeric_time_type(readings, time_type.simpleString())
    return readings


def with_numeric_time_type(readings: DataFrame, time_type: str | None) -> DataFrame:
    """Record ``time_type``, if given, in the ``time`` column's metadata so that series sort numerically."""
    return (
        readings
        if time_type is None
        else readings.withMetadata("time", {_NUMERIC_TYPE_KEY: time_type})
    )


def get_numeric_time_type(readings: DataFrame) -> str | None:
    """Return the source type of ``time`` in raw or merged readings, or ``None`` if it was not numeric."""
    return readings.schema["time"].metadata.get(_NUMERIC_TYPE_KEY)
