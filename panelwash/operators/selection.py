"""Value parsing and row filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import (
    has_full_key,
    is_one_of,
    null_if_missing,
    to_number,
)
from panelwash.study import VARIABLE_CATALOGUE


def coerce_numeric(readings: DataFrame) -> DataFrame:
    """Add ``value_numeric`` (null if unparseable) and null out missing-value tokens in ``value``. Keeps all rows."""
    return readings.withColumns(
        {"value_numeric": to_number(F.col("value")), "value": null_if_missing("value")}
    )


def parse_keyed_readings(readings: DataFrame) -> DataFrame:
    """Filter raw readings to those with a complete key and parse their values."""
    return coerce_numeric(readings.where(has_full_key()))


def filter_variables(
    readings: DataFrame, variables: Sequence[str] = VARIABLE_CATALOGUE
) -> DataFrame:
    """Filter readings to the given variables by exact match."""
    return readings.where(is_one_of("variable", variables))


def observed_values(merged_df: DataFrame, *variables: str) -> DataFrame:
    """Filter merged readings to the given variables, dropping rows with a null ``value_numeric``."""
    return filter_variables(merged_df, variables).where(
        F.col("value_numeric").isNotNull()
    )


def get_first_entity(readings: DataFrame) -> str | None:
    """Return the smallest id among readings with a complete key, or ``None`` if there are none."""
    first_row = readings.where(has_full_key()).select("id").orderBy("id").first()
    return None if first_row is None else first_row.id


def entity_slice(readings: DataFrame, entity_id: str | None = None) -> DataFrame:
    """Filter raw or merged readings to one participant, by default the first in sort order.

    The id is passed as a literal to allow predicate pushdown. Where possible, call this before merging.
    """
    return readings.where(
        F.col("id")
        == F.lit(get_first_entity(readings) if entity_id is None else entity_id)
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps its own top ``n``, avoiding a global sort."""
    return df.orderBy(*order_by).limit(n)
