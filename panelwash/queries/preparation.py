"""Queries that parse, validate, deduplicate and filter readings."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from panelwash.operators import duplicates, selection, sequence, series, validation
from panelwash.plans import ingest
from panelwash.queries import inputs
from panelwash.queries.inputs import IN_CATALOGUE, STAGES
from panelwash.schema import SERIES_KEY
from panelwash.sources import csv_output
from panelwash.sources.scratch import new_scratch_path
from panelwash.study import VARIABLE_CATALOGUE


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value alongside its parsed numeric value, which is null if parsing fails."""
    return selection.coerce_numeric(inputs.load_raw(spark, data_dir)).select(
        "src_order", "value", "value_numeric"
    )


COERCE_NUMERIC_SQL = f"{STAGES} SELECT src_order, value, value_numeric FROM parsed"


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, time and variable, keeping the mean numeric value and the first non-null raw value."""
    return inputs.load_merged(spark, data_dir)


MERGE_DUPLICATES_SQL = (
    f"{STAGES} SELECT id, time, variable, value_numeric, value FROM merged"
)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows deduplication removes."""
    return duplicates.duplicate_report(inputs.load_raw(spark, data_dir))


DUPLICATE_REPORT_SQL = f"""{STAGES}
SELECT (SELECT count(*) FROM parsed) AS rows_in, (SELECT count(*) FROM merged) AS rows_out,
       (SELECT count(*) FROM parsed) - (SELECT count(*) FROM merged) AS rows_removed,
       (SELECT count(*) FROM parsed) - (SELECT count(*) FROM keyed) AS null_key_rows"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting numeric values."""
    return duplicates.duplicate_conflicts(inputs.load_raw(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = f"""{STAGES}
SELECT id, time, variable, count(*) AS n_rows, count(value_numeric) AS n_numbers,
       min(value_numeric) AS min, max(value_numeric) AS max, avg(value_numeric) AS mean
FROM keyed GROUP BY ALL HAVING count(DISTINCT value_numeric) > 1"""


def merge_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge timestamped readings on their timestamp truncated to the second, instead of the raw time string."""
    return duplicates.merge_by_instant(inputs.load_raw(spark, data_dir))


MERGE_BY_INSTANT_SQL = f"""{STAGES}
SELECT id, variable, time[:19]::TIMESTAMP AS ts, count(*) AS n_rows, count(DISTINCT time) AS n_labels,
       avg(value_numeric) AS value_numeric, arg_min(value, src_order) AS value
FROM keyed WHERE instant IS NOT NULL GROUP BY ALL"""


def filter_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the merged readings to the catalogue variables."""
    return selection.filter_variables(
        inputs.load_merged(spark, data_dir), VARIABLE_CATALOGUE
    )


FILTER_VARIABLES_SQL = f"{MERGE_DUPLICATES_SQL} WHERE {IN_CATALOGUE}"


def observed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged mood readings with a non-null numeric value."""
    return selection.observed_values(inputs.load_merged(spark, data_dir), "mood")


OBSERVED_VALUES_SQL = (
    f"{MERGE_DUPLICATES_SQL} WHERE variable = 'mood' AND value_numeric IS NOT NULL"
)


def entity_slice(
    spark: SparkSession, data_dir: str, entity: str | None = None
) -> DataFrame:
    """Return the merged readings of one participant, defaulting to the smallest id."""
    return duplicates.merge_duplicates(
        selection.entity_slice(inputs.load_raw(spark, data_dir), entity)
    )


ENTITY_SLICE_SQL = f"{MERGE_DUPLICATES_SQL} WHERE id = (SELECT min(id) FROM merged)"


def record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each merged reading a zero-based index within its participant, ordered by time and variable."""
    return sequence.merge_and_index_readings(inputs.load_raw(spark, data_dir)).drop(
        "value"
    )


RECORD_INDEX_SQL = (
    f"{STAGES} SELECT id, time, variable, value_numeric, record_index FROM numbered"
)


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged readings sorted by id, variable and time."""
    return series.merge_and_sort(inputs.load_raw(spark, data_dir))


SORT_SERIES_SQL = f"{MERGE_DUPLICATES_SQL} ORDER BY id, variable, time"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five merged readings, sorted by id, variable and time."""
    return selection.preview(inputs.load_merged(spark, data_dir), [*SERIES_KEY, "time"])


PREVIEW_SQL = f"{SORT_SERIES_SQL} LIMIT 5"


def write_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed raw readings to CSV and read them back."""
    parsed = selection.coerce_numeric(inputs.load_raw(spark, data_dir))
    path = new_scratch_path(spark, "readings")
    csv_output.write_readings(parsed, path)
    return csv_output.read_saved_csv(spark, path, parsed.schema)


WRITE_READINGS_SQL = f"""{STAGES}
SELECT src_order, nullif(readings.id, '') AS id, nullif(readings.time, '') AS time,
       nullif(readings.variable, '') AS variable, parsed.value, value_numeric
FROM readings JOIN parsed USING (src_order)"""


def unknown_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variable names that are not in the catalogue and suggest a close match by edit distance."""
    return validation.unknown_variables(inputs.load_raw(spark, data_dir))


# DuckDB computes edit distance over bytes, so first replace each non-ASCII character with a placeholder
# that appears in no catalogue name.
UNKNOWN_VARIABLES_SQL = rf"""{STAGES}, strangers AS (
    SELECT variable, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
           translate(regexp_replace(trim(variable, ' '), '[^\x00-\x7f]', '?', 'g'),
                     '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS folded
    FROM keyed WHERE NOT {IN_CATALOGUE} GROUP BY variable
), matched AS (
    SELECT *, list_min([{{'edits': levenshtein(folded, lower(known)), 'known': known}}
                        FOR known IN {list(VARIABLE_CATALOGUE)}]) AS best
    FROM strangers
)
SELECT variable, n_rows, n_ids, if(best.edits <= 2, best.known, NULL) AS suggestion,
       if(best.edits <= 2, best.edits, NULL)::INTEGER AS distance
FROM matched"""


def misspelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that differ from another id only by case or surrounding spaces, and suggest the most common spelling."""
    return validation.misspelled_ids(inputs.load_raw(spark, data_dir))


MISSPELLED_IDS_SQL = f"""{STAGES}
SELECT id, n_rows, first_value(id) OVER alike AS suggestion, first_value(n_rows) OVER alike AS n_rows_suggested
FROM (SELECT id, count(*) AS n_rows FROM keyed GROUP BY id)
WINDOW alike AS (PARTITION BY translate(trim(id, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')
                 ORDER BY n_rows DESC, id)
QUALIFY id <> suggestion"""


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw readings into accepted and rejected rows, and return every validation issue per reading."""
    return ingest.validate_readings(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "validation")
    )


VALIDATE_READINGS_SQL = f"""{STAGES}
SELECT * FROM (
    SELECT src_order,
           unnest([if(id IS NULL, 'missing_id', NULL), if(time IS NULL, 'missing_time', NULL),
                   if(variable IS NULL, 'missing_variable', NULL), if(value IS NULL, 'missing_value', NULL),
                   if({IN_CATALOGUE} AND value IS NOT NULL AND value_numeric IS NULL, 'not_a_number', NULL),
                   if(NOT {IN_CATALOGUE}, 'unknown_variable', NULL),
                   if(variable = 'mood' AND value_numeric NOT BETWEEN 1 AND 10, 'out_of_range', NULL)]) AS problem,
           id IS NULL OR time IS NULL OR variable IS NULL AS rejected
    FROM parsed
) WHERE problem IS NOT NULL"""


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and index the raw readings and return the stored table."""
    return ingest.ingest_readings(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "ingest")
    )


INGEST_READINGS_SQL = f"{STAGES} SELECT id, time, variable, value_numeric, value, record_index FROM numbered"


def export_sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted series to CSV and read them back with each record's position in sequential read order."""
    path = ingest.export_sorted_series(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "export")
    )
    return csv_output.read_saved_csv_in_order(spark, path)


EXPORT_SORTED_SERIES_SQL = f"""{STAGES}
SELECT row_number() OVER (ORDER BY id, variable, time) - 1 AS position, id, time, variable, value_numeric, value
FROM merged"""
