"""Data quality checks that detect issues in raw readings before cleaning masks them."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import (
    has_full_key,
    is_one_of,
    is_out_of_range,
    is_present,
    to_number,
)
from panelwash.schema import RAW_COLUMNS
from panelwash.sources.scratch import checkpoint
from panelwash.study import VARIABLE_CATALOGUE, VALID_RANGES, Ranges


def with_validation_errors(
    readings: DataFrame,
    catalogue: Sequence[str] = VARIABLE_CATALOGUE,
    ranges: Ranges = VALID_RANGES,
) -> DataFrame:
    """Add a ``problems`` array (empty for valid readings) and a ``rejected`` flag (true if the key is incomplete)."""
    variable = F.col("variable")
    value = F.col("value")
    numeric_value = to_number(value)
    is_known_variable = is_one_of("variable", catalogue)
    checks = {f"missing_{name}": ~is_present(name) for name in RAW_COLUMNS} | {
        "not_a_number": is_known_variable
        & is_present("value")
        & numeric_value.isNull(),
        "unknown_variable": is_present("variable") & ~is_known_variable,
        "out_of_range": is_out_of_range(variable, numeric_value, ranges),
    }
    error_codes = F.array(
        *[
            F.when(failed, error_code).otherwise("")
            for error_code, failed in checks.items()
        ]
    )
    return readings.withColumns(
        {"problems": F.array_remove(error_codes, ""), "rejected": ~has_full_key()}
    )


def explode_validation_errors(validated_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_validation_errors` into one row per reading and error."""
    return validated_df.select(
        "src_order", F.explode("problems").alias("problem"), "rejected"
    )


def unknown_variables(
    readings: DataFrame,
    catalogue: Sequence[str] = VARIABLE_CATALOGUE,
    max_edits: int = 2,
) -> DataFrame:
    """Return variables that are not in the catalogue, each with the closest catalogue name as a suggestion.

    These variables are not checked for outliers. A suggestion must be within a Levenshtein distance of
    ``max_edits``, ignoring surrounding spaces and ASCII case.
    """

    def score_candidate(name: Column) -> Column:
        edit_distance = F.levenshtein(
            _normalize_text(F.col("variable")), _normalize_text(name)
        )
        return F.struct(edit_distance.alias("distance"), name.alias("suggestion"))

    closest_match = F.array_min(F.transform(F.lit(list(catalogue)), score_candidate))
    return (
        readings.where(has_full_key() & ~is_one_of("variable", catalogue))
        .groupBy("variable")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
        .withColumn("nearest", closest_match)
        .withColumn(
            "nearest", F.when(F.col("nearest.distance") <= max_edits, F.col("nearest"))
        )
        .select("variable", "n_rows", "n_ids", "nearest.suggestion", "nearest.distance")
    )


def misspelled_ids(readings: DataFrame) -> DataFrame:
    """Return ids that differ from a more frequent id only in ASCII case or surrounding spaces.

    Keys are matched exactly, so each variant splits a participant's data into additional short series. Frequency
    ties are broken by choosing the smallest id as the ``suggestion``.
    """
    id_counts = checkpoint(
        readings.where(has_full_key()).groupBy("id").agg(F.count("*").alias("n_rows"))
    )
    id_counts = id_counts.withColumn("folded", _normalize_text(F.col("id")))
    canonical_ids = id_counts.groupBy("folded").agg(
        F.min_by("id", F.struct(-F.col("n_rows"), "id")).alias("suggestion"),
        F.max("n_rows").alias("n_rows_suggested"),
    )
    return (
        id_counts.join(canonical_ids, "folded")
        .where(F.col("id") != F.col("suggestion"))
        .drop("folded")
    )


def _normalize_text(text: Column) -> Column:
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
