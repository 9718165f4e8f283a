"""Queries that profile a dataset before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwash.operators import distribution, profile, sequence
from panelwash.operators.duplicates import merge_duplicates
from panelwash.plans.profiling import run_profile
from panelwash.queries import inputs
from panelwash.queries.inputs import (
    CLOCK_STAGES_SQL,
    IN_CATALOGUE,
    IS_KEY_VARIABLE,
    STAGES,
)
from panelwash.sources.scratch import new_scratch_path
from panelwash.sources.tables import load_table
from panelwash.study import KEY_VARIABLES


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table's shape, and each column's data type and non-null count."""
    return profile.table_profile(inputs.load_merged(spark, data_dir))


TABLE_PROFILE_SQL = f"""{STAGES}
SELECT unnest(['id', 'time', 'variable', 'value_numeric', 'value']) AS column_name,
       unnest(['string', 'string', 'string', 'double', 'string']) AS dtype,
       unnest([count(id), count(time), count(variable), count(value_numeric), count(value)]) AS n_non_null,
       count(*) AS n_rows, 5 AS n_columns
FROM merged"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct participants and variables, with exact distinct counts."""
    return profile.distinct_keys(inputs.load_raw(spark, data_dir))


DISTINCT_KEYS_SQL = f"""{STAGES}
SELECT *, count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM (SELECT 'id' AS column_name, id AS key_value FROM keyed UNION SELECT 'variable', variable FROM keyed)"""


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merged readings whose numeric value is null."""
    return profile.missing_count(inputs.load_merged(spark, data_dir))


MISSING_COUNT_SQL = f"{STAGES} SELECT count(*) AS n_rows, count(*) - count(value_numeric) AS n_missing FROM merged"


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max time of day in the time-only export, overall and per participant."""
    return profile.time_range(load_table(spark, data_dir, "clock_readings"))


TIME_RANGE_SQL = f"""{CLOCK_STAGES_SQL}
SELECT coalesce(id, '') AS id, if(count(clock) = count(*), min(clock), NULL) AS min_seconds,
       if(count(clock) = count(*), max(clock), NULL) AS max_seconds, count(*) - count(clock) AS n_unparsed
FROM merged GROUP BY GROUPING SETS ((merged.id), ())"""


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate values and missing counts by variable and hour of day for the time-only export."""
    return profile.time_of_day_profile(
        merge_duplicates(load_table(spark, data_dir, "clock_readings"))
    )


TIME_OF_DAY_PROFILE_SQL = f"""{CLOCK_STAGES_SQL}
SELECT variable, (floor(clock / 3600) % 24)::INTEGER AS hour, count(*) AS n_rows,
       count(*) - count(value_numeric) AS n_missing, count(DISTINCT id) AS n_ids,
       avg(value_numeric) AS mean, median(value_numeric) AS median
FROM merged WHERE {IN_CATALOGUE} AND clock IS NOT NULL GROUP BY ALL"""


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each catalogue variable."""
    return distribution.describe_variables(inputs.load_merged(spark, data_dir))


_DESCRIBED = f"""{STAGES}, described AS (
    SELECT variable, count(value_numeric) AS n, avg(value_numeric) AS mean, stddev_samp(value_numeric) AS std,
           min(value_numeric) AS min, quantile_cont(value_numeric, 0.25) AS p25, median(value_numeric) AS p50,
           quantile_cont(value_numeric, 0.75) AS p75, max(value_numeric) AS max
    FROM merged WHERE {IN_CATALOGUE} GROUP BY variable
)"""
DESCRIBE_VARIABLES_SQL = f"{_DESCRIBED} SELECT * FROM described"


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each key variable."""
    return distribution.histogram(inputs.load_merged(spark, data_dir))


_BINNED = f"""{_DESCRIBED}, layouts AS (
    SELECT *, max - min AS span, least(greatest(2 * (p75 - p25) * pow(n, -1 / 3), span / (2 * sqrt(n))),
                                       span / (log2(greatest(n, 1)) + 1)) AS aim,
           if(span = 0, 1, ceil(span / aim))::INTEGER AS k, if(span = 0, 1, span / k) AS width,
           if(span = 0, min - 0.5, min) AS low, if(span = 0, max + 0.5, max) AS high
    FROM described WHERE {IS_KEY_VARIABLE} AND n > 0
), bins AS (
    SELECT variable, bin::INTEGER AS bin, bin = k - 1 AS is_last, low + bin * width AS lo,
           if(is_last, high, low + (bin + 1) * width) AS hi
    FROM (SELECT *, unnest(range(k)) AS bin FROM layouts)
), binned AS (
    SELECT bins.variable, bin, lo, hi, count(value_numeric) AS n
    FROM bins LEFT JOIN merged
      ON merged.variable = bins.variable AND value_numeric >= lo AND (value_numeric < hi OR is_last)
    GROUP BY ALL
)"""
HISTOGRAM_SQL = f"{_BINNED} SELECT * FROM binned"


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact kernel density estimate for each key variable."""
    return distribution.kde(inputs.load_merged(spark, data_dir))


KDE_SQL = f"""{_BINNED}, grid AS (
    SELECT variable, n, width, std * pow(n, -1 / 5) AS h, grid_index::INTEGER AS grid_index,
           min + grid_index * (span / 199) AS x
    FROM (SELECT *, unnest(range(200)) AS grid_index FROM layouts WHERE span > 0)
), curves AS (
    SELECT variable, grid_index, x, n * width AS area,
           sum(exp(-pow((x - value_numeric) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS height
    FROM grid JOIN merged USING (variable) GROUP BY variable, grid_index, x, n, width, h
)
SELECT variable, grid_index, x, if(height < 1e-100, 0, height) AS density, density * area AS scaled_count FROM curves"""


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which key variables have a non-null value, per participant and record."""
    return sequence.presence_matrix(
        sequence.merge_and_index_readings(inputs.load_raw(spark, data_dir)),
        sorted(KEY_VARIABLES),
    )


PRESENCE_MATRIX_SQL = f"""{STAGES}
SELECT id, record_index, (variable = 'activity' AND value_numeric IS NOT NULL)::INTEGER AS activity,
       (variable = 'mood' AND value_numeric IS NOT NULL)::INTEGER AS mood,
       (variable = 'screen' AND value_numeric IS NOT NULL)::INTEGER AS screen
FROM numbered WHERE {IS_KEY_VARIABLE}"""


def presence_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the presence matrix."""
    return sequence.presence_preview(
        inputs.load_raw(spark, data_dir), sorted(KEY_VARIABLES)
    )


PRESENCE_PREVIEW_SQL = f"{PRESENCE_MATRIX_SQL} ORDER BY id, record_index LIMIT 5"


def presence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and number of present values of each participant's presence matrix."""
    return sequence.presence_summary(inputs.load_merged(spark, data_dir))


PRESENCE_SUMMARY_SQL = f"""{STAGES}
SELECT id, count(*) AS n_rows, 3 AS n_columns, count(value_numeric) AS n_present, n_present = 0 AS all_absent
FROM merged WHERE {IS_KEY_VARIABLE} GROUP BY id"""


def value_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's mood and activity values by record index."""
    return sequence.value_sequence(
        sequence.merge_and_index_readings(inputs.load_raw(spark, data_dir))
    )


VALUE_SEQUENCE_SQL = f"""{STAGES}
SELECT id, variable, record_index, value_numeric
FROM numbered WHERE variable IN ('mood', 'activity') AND value_numeric IS NOT NULL"""


def downsample_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each mood and activity sequence to at most 50 points for plotting."""
    return sequence.downsample_sequences(
        sequence.merge_into_records(inputs.load_raw(spark, data_dir))
    )


DOWNSAMPLE_SEQUENCES_SQL = f"""
SELECT id, variable, bucket::INTEGER AS bucket, count(*) AS n_points, min(record_index) AS first_index,
       max(record_index) AS last_index, min(value_numeric) AS min, avg(value_numeric) AS mean, max(value_numeric) AS max
FROM (
    SELECT *, 50 * (row_number() OVER (PARTITION BY id, variable ORDER BY record_index) - 1)
              // count(*) OVER (PARTITION BY id, variable) AS bucket
    FROM ({VALUE_SEQUENCE_SQL})
) GROUP BY ALL"""


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profile, write all its reports and return the summary metrics."""
    return run_profile(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "profile")
    )


PROFILE_READINGS_SQL = f"""{_BINNED}
SELECT 'table' AS section, 'all' AS item, unnest(['n_rows', 'n_ids', 'n_variables', 'n_missing']) AS metric,
       unnest([count(*), count(DISTINCT id), count(DISTINCT variable),
               count(*) - count(value_numeric)])::DOUBLE AS amount
FROM merged
UNION ALL
SELECT 'variable', variable, unnest(['n', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([n, mean, std, min, p25, p50, p75, max])
FROM described
UNION ALL
SELECT 'histogram', variable, unnest(['n_bins', 'largest_bin']), unnest([count(*), max(n)])
FROM binned GROUP BY variable
UNION ALL
SELECT 'example', id, unnest(['n_rows', 'n_present', 'n_points']),
       unnest([count(*) FILTER ({IS_KEY_VARIABLE}), count(value_numeric) FILTER ({IS_KEY_VARIABLE}),
               count(value_numeric) FILTER (variable IN ('mood', 'activity'))])
FROM merged WHERE id = (SELECT min(id) FROM merged) GROUP BY id"""
