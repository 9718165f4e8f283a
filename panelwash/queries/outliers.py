"""Queries that detect outliers and other sensor faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwash.operators import outliers, peeling, robust, runs
from panelwash.queries import inputs
from panelwash.queries.inputs import IN_CATALOGUE, STAGES
from panelwash.schema import READING_KEY, MERGED_COLUMNS
from panelwash.study import VARIABLE_CATALOGUE, CONTACT_VARIABLES, KEY_VARIABLES


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for each catalogue series."""
    return outliers.compute_iqr_fences(
        inputs.load_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


IQR_FENCES_SQL = f"""{STAGES}
SELECT id, variable, q1, q3, if(q3 - q1 <= 1e-9, 0, spread) AS iqr,
       q1 - 1.5 * spread AS lower, q3 + 1.5 * spread AS upper
FROM quartiles WHERE {IN_CATALOGUE}"""


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merged readings, flagging those outside their series' IQR fences."""
    return outliers.flag_iqr_outliers(inputs.load_series(spark, data_dir)).select(
        *READING_KEY, "value_numeric", "is_iqr_outlier"
    )


FLAG_IQR_OUTLIERS_SQL = (
    f"{STAGES} SELECT id, time, variable, value_numeric, is_iqr_outlier FROM flagged"
)


def flag_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merged readings, flagging those outside their variable's valid range."""
    return outliers.flag_range_violations(inputs.load_merged(spark, data_dir)).drop(
        "value"
    )


FLAG_RANGE_VIOLATIONS_SQL = f"{STAGES} SELECT id, time, variable, value_numeric, is_range_violation FROM flagged"


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merged readings with a flag for each outlier rule and a combined flag."""
    flagged = outliers.flag_outliers(inputs.load_series(spark, data_dir))
    return flagged.select(
        *READING_KEY,
        "value_numeric",
        "is_iqr_outlier",
        "is_range_violation",
        "is_outlier",
    )


FLAG_OUTLIERS_SQL = f"""{STAGES}
SELECT id, time, variable, value_numeric, is_iqr_outlier, is_range_violation, is_outlier FROM flagged"""


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning would mask as outliers."""
    return outliers.outlier_count(inputs.load_series(spark, data_dir))


OUTLIER_COUNT_SQL = (
    f"{STAGES} SELECT count(*) AS n_outliers FROM flagged WHERE is_outlier"
)


def mask_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged readings with outliers set to null and no imputation applied."""
    return inputs.load_masked_series(spark, data_dir).select(*MERGED_COLUMNS)


MASK_OUTLIERS_SQL = (
    f"{STAGES} SELECT id, time, variable, value_numeric, value FROM masked"
)


def fence_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variable's outliers under a range of IQR multipliers."""
    return outliers.fence_sensitivity(
        inputs.load_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


FENCE_SENSITIVITY_SQL = f"""{STAGES}, tested AS (
    SELECT *, value_numeric < q1 - k * spread - 1e-9 AS low, value_numeric > q3 + k * spread + 1e-9 AS high
    FROM (SELECT *, unnest([1, 1.5, 2, 3])::DOUBLE AS k FROM merged JOIN quartiles USING (id, variable))
    WHERE {IN_CATALOGUE}
)
SELECT variable, k, count(value_numeric) AS n_values, count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high,
       count(DISTINCT id) FILTER (low OR high) AS n_series
FROM tested GROUP BY ALL"""


def rolling_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside the IQR fences of a centred rolling window over their series."""
    return outliers.rolling_iqr_outliers(
        inputs.load_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


ROLLING_IQR_OUTLIERS_SQL = f"""{STAGES}
SELECT id, time, variable, value_numeric,
       quantile_cont(value_numeric, 0.25) OVER w AS q1, quantile_cont(value_numeric, 0.75) OVER w AS q3
FROM merged WHERE {IN_CATALOGUE} AND value_numeric IS NOT NULL
WINDOW w AS (PARTITION BY id, variable ORDER BY time ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
QUALIFY count(*) OVER w >= 9 AND q3 - q1 > 1e-9
    AND value_numeric NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"""


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant values, which indicate stuck sensors or repeated answers.

    Calls and messages are excluded because their value is always 1.
    """
    non_contact_variables = [
        name for name in VARIABLE_CATALOGUE if name not in CONTACT_VARIABLES
    ]
    return runs.stuck_value_runs(
        inputs.load_series(spark, data_dir, non_contact_variables)
    )


STUCK_VALUE_RUNS_SQL = f"""{STAGES}, steps AS (
    SELECT *, abs(value_numeric - lag(value_numeric) OVER (PARTITION BY id, variable ORDER BY time)) AS step
    FROM merged WHERE {IN_CATALOGUE} AND variable NOT IN ('call', 'sms') AND value_numeric IS NOT NULL
)
SELECT id, variable, min(time) AS first_time, max(time) AS last_time, count(*) AS n_values,
       arg_min(value_numeric, time) AS value_numeric
FROM (SELECT *, count(*) FILTER (step > 1e-9) OVER (PARTITION BY id, variable ORDER BY time) AS run FROM steps)
GROUP BY id, variable, run HAVING count(*) >= 5"""


def mask_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value removed by iterative outlier removal, with the iteration that removed it."""
    return peeling.outliers_until_stable(
        inputs.load_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


def robust_series_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a robust level for each key-variable series, downweighting outliers instead of removing them."""
    return robust.robust_series_levels(
        inputs.load_series(spark, data_dir, KEY_VARIABLES)
    )
