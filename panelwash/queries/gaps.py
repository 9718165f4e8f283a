"""Queries that detect gaps, impute missing values and evaluate the imputation methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwash.operators import fill, fill_quality, runs, smoothing
from panelwash.plans.cleaning import clean
from panelwash.plans.sampling import sample_filled_series
from panelwash.queries import inputs
from panelwash.queries.inputs import (
    IN_CATALOGUE,
    IS_KEY_VARIABLE,
    STAGES,
    build_fills_sql,
)
from panelwash.schema import READING_KEY, MERGED_COLUMNS
from panelwash.study import VARIABLE_CATALOGUE, KEY_VARIABLES, SEQUENCE_VARIABLES


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value after outlier masking alongside its linearly interpolated value."""
    return fill.interpolate_linear(inputs.load_masked_series(spark, data_dir)).select(
        *READING_KEY, "value_numeric", "value_imputed_linear"
    )


INTERPOLATE_LINEAR_SQL = f"{STAGES} SELECT id, time, variable, value_numeric, value_imputed_linear FROM candidates"


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value after outlier masking alongside its forward- then backward-filled value."""
    filled = fill.fill_forward_backward(inputs.load_masked_series(spark, data_dir))
    return filled.select(*READING_KEY, "value_numeric", "value_imputed_ffill")


FILL_FORWARD_BACKWARD_SQL = f"{STAGES} SELECT id, time, variable, value_numeric, value_imputed_ffill FROM candidates"


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear and forward-fill imputations for every reading."""
    filled = fill.with_fill_candidates(inputs.load_masked_series(spark, data_dir))
    return filled.select(
        *READING_KEY, "value_numeric", "value_imputed_linear", "value_imputed_ffill"
    )


FILL_CANDIDATES_SQL = f"""{STAGES}
SELECT id, time, variable, value_numeric, value_imputed_linear, value_imputed_ffill FROM candidates"""


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the merged readings without masking outliers."""
    return fill.impute(inputs.load_series(spark, data_dir)).select(*MERGED_COLUMNS)


IMPUTE_SQL = f"""{STAGES}
SELECT id, time, variable, value_imputed_ffill AS value_numeric, value FROM ({build_fills_sql("merged")})"""


def compare_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values after outlier masking and after each fill method."""
    return fill_quality.compare_imputations(inputs.load_masked_series(spark, data_dir))


COMPARE_IMPUTATIONS_SQL = f"""{STAGES}
SELECT count(*) - count(value_numeric) AS missing_before, count(*) - count(value_imputed_linear) AS missing_linear,
       count(*) - count(value_imputed_ffill) AS missing_ffill
FROM candidates"""


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of consecutive missing values after outlier masking."""
    return runs.gap_runs(inputs.load_masked_series(spark, data_dir))


GAP_RUNS_SQL = f"""{STAGES}
SELECT id, variable, min(time) AS first_time, max(time) AS last_time, count(*) AS n_rows,
       if(a IS NULL, if(b IS NULL, 'whole', 'leading'), if(b IS NULL, 'trailing', 'interior')) AS kind,
       a AS value_before, b AS value_after
FROM candidates WHERE value_numeric IS NULL GROUP BY id, variable, i, a, b"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to three rows and leave longer gaps null."""
    return fill.fill_short_gaps(inputs.load_masked_series(spark, data_dir)).select(
        *READING_KEY, "value_numeric", "gap_length"
    )


_MEASURED = f"""{STAGES}, measured AS (
    SELECT *, count(*) FILTER (value_numeric IS NULL) OVER (PARTITION BY id, variable, i, value_numeric) AS gap_length
    FROM candidates
)"""
FILL_SHORT_GAPS_SQL = f"""{_MEASURED}
SELECT id, time, variable, if(gap_length <= 3, value_imputed_ffill, NULL) AS value_numeric, gap_length FROM measured"""


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each series."""
    return runs.series_quality(inputs.load_series(spark, data_dir))


SERIES_QUALITY_SQL = f"""{_MEASURED}
SELECT id, variable, sum(n_raw)::BIGINT AS n_raw, count(*) AS n_rows,
       count(*) FILTER (value_numeric IS NULL AND NOT is_outlier) AS n_missing,
       count(*) FILTER (is_outlier) AS n_outliers,
       max(gap_length) AS longest_gap, count(value_numeric) / count(*) AS usable_share
FROM measured GROUP BY id, variable"""


def fill_with_variable_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the nulls that remain after cleaning with the median of their variable."""
    return fill.fill_with_variable_median(
        clean(inputs.load_raw(spark, data_dir)).drop("value")
    )


FILL_WITH_VARIABLE_MEDIAN_SQL = f"""{STAGES}
SELECT id, time, variable, coalesce(own, middle) AS value_numeric, own IS NULL AND middle IS NOT NULL AS from_median
FROM (SELECT *, value_numeric AS own, median(value_numeric) OVER (PARTITION BY variable) AS middle FROM cleaned)"""


def interpolate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in timestamped readings using time-weighted linear interpolation."""
    return fill.interpolate_by_time(inputs.load_masked_series(spark, data_dir)).select(
        *READING_KEY, "value_numeric"
    )


INTERPOLATE_BY_TIME_SQL = f"""{STAGES}, anchored AS (
    SELECT *, epoch_us(instant) AS t,
           CASE WHEN t IS NOT NULL AND value_numeric IS NOT NULL THEN {{'t': t, 'v': value_numeric}} END AS anchor
    FROM masked
), flanked AS (
    SELECT *, lag(anchor IGNORE NULLS) OVER w AS a, lead(anchor IGNORE NULLS) OVER w AS b
    FROM anchored WINDOW w AS (PARTITION BY id, variable ORDER BY time)
)
SELECT id, time, variable,
       CASE WHEN value_numeric IS NOT NULL OR t IS NULL THEN value_numeric
            WHEN b.t > a.t THEN a.v + (b.v - a.v) * (t - a.t) / (b.t - a.t)
            ELSE coalesce(a.v, b.v) END AS value_numeric
FROM flanked"""


def smooth_and_fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed level for every row of each mood and activity series."""
    return smoothing.smooth_and_fill(
        inputs.load_masked_series(spark, data_dir, SEQUENCE_VARIABLES)
    )


def imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fill method's error on held-out values, per catalogue variable."""
    return fill_quality.imputation_holdout_error(
        inputs.load_masked_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


_HOLDOUT_ERROR_OF_ALL_VARIABLES = f"""{STAGES}, hidden AS (
    SELECT *, avg(value_numeric) OVER (
        PARTITION BY id, variable ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS rest
    FROM candidates WHERE value_numeric IS NOT NULL AND coalesce(a, b) IS NOT NULL
), misses AS (
    SELECT variable, unnest(['ffill', 'linear', 'series_mean']) AS method,
           unnest([coalesce(a, b), coalesce(a + (b - a) * (p - i) / (j - i), a, b), rest]) - value_numeric AS miss
    FROM hidden
)
SELECT variable, method, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM misses GROUP BY ALL"""

IMPUTATION_HOLDOUT_ERROR_SQL = (
    f"SELECT * FROM ({_HOLDOUT_ERROR_OF_ALL_VARIABLES}) WHERE {IN_CATALOGUE}"
)


def choose_fill_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best fill method for each variable and report the holdout errors used to choose it."""
    return fill_quality.choose_fill_methods(inputs.load_masked_series(spark, data_dir))


CHOOSE_FILL_METHODS_SQL = f"""
SELECT variable, n, max(mae) FILTER (method = 'ffill') AS mae_ffill, max(mae) FILTER (method = 'linear') AS mae_linear,
       max(mae) FILTER (method = 'series_mean') AS mae_series_mean,
       if(mae_linear < mae_ffill - 1e-9, 'linear', 'ffill') AS fill_method,
       least(mae_ffill, mae_linear) < mae_series_mean - 1e-9 AS beats_series_mean
FROM ({_HOLDOUT_ERROR_OF_ALL_VARIABLES}) GROUP BY variable, n"""


def fill_error_by_gap_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fill method's mean absolute error at the midpoint of gaps of 1 to 15 rows, per variable."""
    return fill_quality.fill_error_by_gap_length(
        inputs.load_masked_series(spark, data_dir)
    )


FILL_ERROR_BY_GAP_LENGTH_SQL = f"""{STAGES}, known AS (
    SELECT id, variable, p, value_numeric AS v FROM candidates WHERE v IS NOT NULL
), middles AS (
    SELECT *, p - reach AS opens, p + reach AS closes FROM (SELECT *, unnest([1, 2, 3, 5, 8]) AS reach FROM known)
)
SELECT variable, 2 * reach - 1 AS gap_length, count(*) AS n,
       avg(abs(a - v)) AS mae_ffill, avg(abs((a + b) / 2 - v)) AS mae_linear
FROM middles
JOIN (SELECT id, variable, p AS opens, v AS a FROM known) USING (id, variable, opens)
JOIN (SELECT id, variable, p AS closes, v AS b FROM known) USING (id, variable, closes)
GROUP BY ALL"""


def imputation_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift caused by each fill method, per catalogue variable."""
    return fill_quality.imputation_distribution_shift(
        inputs.load_masked_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


IMPUTATION_DISTRIBUTION_SHIFT_SQL = f"""{STAGES}, completed AS (
    SELECT variable, value_numeric AS observed, unnest(['ffill', 'linear']) AS method,
           unnest([value_imputed_ffill, value_imputed_linear]) AS x
    FROM candidates WHERE {IN_CATALOGUE} AND value_imputed_ffill IS NOT NULL
), strips AS (
    SELECT *, abs(count(observed) OVER upto / count(observed) OVER every - count(*) OVER upto / count(*) OVER every)
              * (coalesce(lead(x) OVER upto, x) - x) AS area
    FROM completed WINDOW every AS (PARTITION BY variable, method), upto AS (PARTITION BY variable, method ORDER BY x)
)
SELECT variable, method, count(observed) AS n_observed, count(*) - count(observed) AS n_filled,
       avg(observed) AS mean_observed, avg(x) AS mean_completed, stddev_samp(observed) AS std_observed,
       stddev_samp(x) AS std_completed, sum(area) AS distance
FROM strips GROUP BY ALL"""


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each key variable at lags 1 to 10."""
    return fill_quality.series_autocorrelation(
        inputs.load_masked_series(spark, data_dir, KEY_VARIABLES)
    )


SERIES_AUTOCORRELATION_SQL = f"""{STAGES}, deviations AS (
    SELECT id, variable, p, value_numeric - avg(value_numeric) OVER (PARTITION BY id, variable) AS d
    FROM candidates WHERE {IS_KEY_VARIABLE} AND value_numeric IS NOT NULL
)
SELECT here.variable, lag::INTEGER AS lag, count(there.d) AS n_pairs,
       if(sum(here.d * here.d) > 1e-9, sum(here.d * there.d) / sum(here.d * here.d), NULL) AS autocorrelation
FROM (SELECT *, unnest(range(1, 11)) AS lag FROM deviations) AS here
LEFT JOIN deviations AS there ON there.id = here.id AND there.variable = here.variable AND there.p = here.p + lag
GROUP BY ALL"""


def sample_series_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 series with gaps per key variable and return all their rows with both imputations for manual review."""
    return sample_filled_series(inputs.load_raw(spark, data_dir))
