"""Time-series queries for resampling, gap detection and relationships between variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwash.functions.cells import sql_list
from panelwash.operators import correlation, timeline, usage
from panelwash.operators.fill import impute
from panelwash.queries import inputs
from panelwash.queries.inputs import IN_CATALOGUE, IS_KEY_VARIABLE, STAGES
from panelwash.study import APP_VARIABLES, VARIABLE_CATALOGUE, LEVEL_VARIABLES


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the cleaned readings to one row per participant and day, with one column per catalogue variable."""
    return timeline.daily_panel(
        impute(inputs.load_masked_series(spark, data_dir, VARIABLE_CATALOGUE))
    )


_PANEL_CELLS = ",\n       ".join(
    f"{'avg' if name in LEVEL_VARIABLES else 'sum'}(value_numeric) FILTER (variable = '{name}')"
    f' AS "{timeline.column_name(name)}"'
    for name in VARIABLE_CATALOGUE
)
DAILY_PANEL_SQL = f"""{STAGES}
SELECT id, instant::DATE AS day,
       {_PANEL_CELLS}
FROM cleaned WHERE {IN_CATALOGUE} AND instant IS NOT NULL AND value_numeric IS NOT NULL GROUP BY ALL"""


def hourly_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample activity to all 24 hours of each recorded day, forward-filling for up to three hours."""
    return timeline.hourly_grid(
        inputs.load_masked_series(spark, data_dir, ["activity"])
    )


HOURLY_ACTIVITY_GRID_SQL = f"""{STAGES}, hourly AS (
    SELECT id, instant::DATE + to_hours(hour(instant)) AS start, count(*) AS n, avg(value_numeric) AS mean
    FROM masked WHERE variable = 'activity' AND instant IS NOT NULL AND value_numeric IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT *, day + to_hours(hour) AS start
    FROM (SELECT *, unnest(range(24))::INTEGER AS hour FROM (SELECT DISTINCT id, start::DATE AS day FROM hourly))
)
SELECT grid.id, day, hour, if(hourly.start = grid.start, n, 0) AS n,
       if(hourly.start + INTERVAL 3 HOURS >= grid.start, mean, NULL) AS activity
FROM grid ASOF LEFT JOIN hourly ON hourly.id = grid.id AND hourly.start <= grid.start"""


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 24 hours between consecutive non-null values of a key variable."""
    return timeline.silent_periods(inputs.load_raw(spark, data_dir))


SILENT_PERIODS_SQL = f"""{STAGES}
SELECT *, (epoch_us(next_seen) - epoch_us(last_seen)) / 3.6e9 AS hours FROM (
    SELECT id, variable, lag(instant) OVER (PARTITION BY id, variable ORDER BY instant) AS last_seen,
           instant AS next_seen
    FROM merged WHERE {IS_KEY_VARIABLE} AND instant IS NOT NULL AND value_numeric IS NOT NULL
) WHERE next_seen > last_seen + INTERVAL 24 HOURS"""


def variable_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between catalogue variables across participant-days."""
    return correlation.variable_correlations(
        inputs.load_masked_series(spark, data_dir, VARIABLE_CATALOGUE)
    )


VARIABLE_CORRELATIONS_SQL = f"""{STAGES}, listed AS (SELECT * FROM daily WHERE {IN_CATALOGUE})
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
       CASE WHEN count(*) >= 3 AND max(a.mean) - min(a.mean) > 1e-9 AND max(b.mean) - min(b.mean) > 1e-9
            THEN corr(a.mean, b.mean) END AS correlation
FROM listed AS a JOIN listed AS b ON a.id = b.id AND a.day = b.day AND a.variable < b.variable GROUP BY ALL"""


def usage_before_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate phone usage and activity over the three hours before each mood rating."""
    return usage.usage_before_mood(
        inputs.load_masked_series(spark, data_dir, usage.USAGE_VARIABLES)
    )


USAGE_BEFORE_MOOD_SQL = f"""{STAGES}, usable AS (
    SELECT id, time, variable, instant, value_numeric AS v FROM masked WHERE instant IS NOT NULL AND v IS NOT NULL
)
SELECT rating.id, rating.time, rating.v AS mood, count(*) FILTER (use.variable = 'screen') AS n_screen,
       coalesce(sum(use.v) FILTER (use.variable = 'screen'), 0) AS screen_seconds,
       coalesce(sum(use.v) FILTER (use.variable IN {sql_list(APP_VARIABLES)}), 0) AS app_seconds,
       count(*) FILTER (use.variable IN ('call', 'sms')) AS n_contacts,
       avg(use.v) FILTER (use.variable = 'activity') AS mean_activity
FROM (SELECT * FROM usable WHERE variable = 'mood') AS rating LEFT JOIN usable AS use
  ON use.id = rating.id AND use.instant >= rating.instant - INTERVAL 3 HOURS AND use.instant < rating.instant
GROUP BY ALL"""
