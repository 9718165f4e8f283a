"""Pipeline stages shared by the queries, as Spark loaders and as SQL common table expressions (CTEs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwash.functions.cells import MISSING_TOKENS, sql_list
from panelwash.operators.duplicates import merge_duplicates
from panelwash.operators.outliers import mask_outliers
from panelwash.operators.series import merge_into_series
from panelwash.skew import OrderedGroups
from panelwash.sources.tables import load_readings
from panelwash.study import VARIABLE_CATALOGUE, KEY_VARIABLES


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study's raw readings."""
    return load_readings(spark, data_dir)


def load_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings and merge duplicates into one row per key."""
    return merge_duplicates(load_raw(spark, data_dir))


def load_series(
    spark: SparkSession, data_dir: str, variables: Sequence[str] | None = None
) -> OrderedGroups:
    """Load the merged readings grouped into series, optionally filtered to ``variables``."""
    return merge_into_series(load_raw(spark, data_dir), variables)


def load_masked_series(
    spark: SparkSession, data_dir: str, variables: Sequence[str] | None = None
) -> OrderedGroups:
    """Load the series with outliers set to null."""
    return mask_outliers(load_series(spark, data_dir, variables))


IN_CATALOGUE = f"variable IN {sql_list(VARIABLE_CATALOGUE)}"
IS_KEY_VARIABLE = f"variable IN {sql_list(KEY_VARIABLES)}"

_MISSING_TOKENS_SQL = sql_list(MISSING_TOKENS)
_NUMBER_PATTERN = (
    r"^[\s\v]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$"
)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{1,6})?"
_CLOCK_TIME_PATTERN = r"\d{1,2}:[0-5]\d:[0-5]\d([.]\d{1,6})?"


def build_stages_sql(source: str = "readings", order: str = "time") -> str:
    """Build a ``WITH`` clause with a CTE for each cleaning stage of ``source``, sorting each series by ``order``."""
    return f"""
WITH RECURSIVE cells AS (
    SELECT src_order,
           CASE WHEN id NOT IN {_MISSING_TOKENS_SQL} THEN id END AS id,
           CASE WHEN time NOT IN {_MISSING_TOKENS_SQL} THEN time END AS time,
           CASE WHEN variable NOT IN {_MISSING_TOKENS_SQL} THEN variable END AS variable,
           CASE WHEN value NOT IN {_MISSING_TOKENS_SQL} THEN value END AS value,
           try_cast(regexp_extract(value, '{_NUMBER_PATTERN}', 1) AS DOUBLE) AS spelled
    FROM {source}
), parsed AS (
    SELECT * EXCLUDE (spelled),
           CASE WHEN isfinite(spelled) THEN spelled END AS value_numeric,
           CASE WHEN regexp_full_match(time, '{_TIMESTAMP_PATTERN}') AND time >= '0001'
                THEN try_cast(time AS TIMESTAMP) END AS instant,
           CASE WHEN regexp_full_match(time, '{_CLOCK_TIME_PATTERN}') THEN epoch(try_cast(time AS INTERVAL)) END AS clock
    FROM cells
), keyed AS (
    SELECT * FROM parsed WHERE id IS NOT NULL AND time IS NOT NULL AND variable IS NOT NULL
), merged AS (
    SELECT id, time, variable, instant, clock, avg(value_numeric) AS value_numeric,
           first(value ORDER BY src_order) FILTER (value IS NOT NULL) AS value,
           count(*) AS n_raw, count(value_numeric) AS n_numbers,
           min(src_order) AS first_order, max(src_order) AS last_order
    FROM keyed GROUP BY id, time, variable, instant, clock
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY time, variable) - 1 AS record_index FROM merged
), quartiles AS (
    SELECT id, variable, quantile_cont(value_numeric, 0.25) AS q1, quantile_cont(value_numeric, 0.75) AS q3,
           CASE WHEN q3 - q1 > 1e-9 THEN q3 - q1 END AS spread
    FROM merged GROUP BY id, variable
), flagged AS (
    SELECT merged.*,
           coalesce({IN_CATALOGUE} AND value_numeric NOT BETWEEN q1 - 1.5 * spread - 1e-9 AND q3 + 1.5 * spread + 1e-9,
                    false) AS is_iqr_outlier,
           coalesce(variable = 'mood' AND value_numeric NOT BETWEEN 1 AND 10, false) AS is_range_violation,
           is_iqr_outlier OR is_range_violation AS is_outlier
    FROM merged JOIN quartiles USING (id, variable)
), masked AS (
    SELECT * REPLACE (CASE WHEN NOT is_outlier THEN value_numeric END AS value_numeric) FROM flagged
), daily AS (
    SELECT id, variable, instant::DATE AS day, avg(value_numeric) AS mean
    FROM masked WHERE instant IS NOT NULL AND value_numeric IS NOT NULL GROUP BY ALL
), candidates AS ({build_fills_sql("masked", order)}
), cleaned AS (
    SELECT * REPLACE (value_imputed_ffill AS value_numeric) FROM candidates
)"""


def build_fills_sql(source: str, order: str = "time") -> str:
    """Build a query that adds the linear and forward-fill imputations to ``source``.

    It also adds each row's position ``p`` and the previous and next non-null values ``a`` and ``b``, with their
    positions ``i`` and ``j``.
    """
    return f"""
    SELECT *, coalesce(value_numeric, a + (b - a) * (p - i) / (j - i), a, b) AS value_imputed_linear,
              coalesce(value_numeric, a, b) AS value_imputed_ffill
    FROM (
        SELECT *, lag(value_numeric IGNORE NULLS) OVER w AS a, lead(value_numeric IGNORE NULLS) OVER w AS b,
               lag(if(value_numeric IS NULL, NULL, p) IGNORE NULLS) OVER w AS i,
               lead(if(value_numeric IS NULL, NULL, p) IGNORE NULLS) OVER w AS j
        FROM (SELECT *, row_number() OVER (PARTITION BY id, variable ORDER BY {order}) - 1 AS p FROM {source})
        WINDOW w AS (PARTITION BY id, variable ORDER BY p)
    )"""


STAGES = build_stages_sql()
CLOCK_STAGES_SQL = build_stages_sql("clock_readings", order="clock NULLS LAST, time")
