"""Queries that run an end-to-end cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwash.functions.cells import MISSING_TOKENS, sql_list
from panelwash.functions.times import clock_order
from panelwash.operators import drift, profile
from panelwash.plans import change_log, cleaning, deliveries, typed
from panelwash.queries import inputs
from panelwash.queries.inputs import (
    CLOCK_STAGES_SQL,
    STAGES,
    build_fills_sql,
    build_stages_sql,
)
from panelwash.schema import ColumnNames
from panelwash.sources.scratch import new_scratch_path
from panelwash.sources.tables import load_table


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings for use in the current session, without saving them."""
    return cleaning.clean(inputs.load_raw(spark, data_dir))


CLEAN_SQL = f"{STAGES} SELECT id, time, variable, value_numeric, value FROM cleaned"


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any values are still missing after cleaning."""
    return profile.completeness_check(clean(spark, data_dir))


COMPLETENESS_CHECK_SQL = f"""{STAGES}
SELECT count(*) - count(value_numeric) AS n_missing, n_missing = 0 AS is_complete FROM cleaned"""


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates, mask outliers, forward- then backward-fill, write to CSV and read the result back."""
    return cleaning.run_cleaning(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "cleaning")
    ).rows


CLEAN_READINGS_SQL = CLEAN_SQL


def clean_readings_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job with linear interpolation by row position and return the saved output."""
    return cleaning.run_cleaning(
        inputs.load_raw(spark, data_dir),
        new_scratch_path(spark, "cleaning"),
        method="linear",
    ).rows


CLEAN_READINGS_LINEAR_SQL = f"""{STAGES}
SELECT id, time, variable, value_imputed_linear AS value_numeric, value FROM candidates"""


def clean_with_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its saved change log of dropped rows and merged, masked or filled keys."""
    return change_log.run_logged_cleaning(
        inputs.load_raw(spark, data_dir), new_scratch_path(spark, "cleaning")
    ).changes


CLEAN_WITH_CHANGE_LOG_SQL = f"""{STAGES}
SELECT src_order, 'dropped' AS action, id, time, variable, value_numeric AS old_value, NULL::DOUBLE AS new_value,
       1::BIGINT AS n_removed
FROM parsed WHERE id IS NULL OR time IS NULL OR variable IS NULL
UNION ALL SELECT first_order, 'merged', id, time, variable, NULL, value_numeric, n_raw - 1 FROM merged WHERE n_raw > 1
UNION ALL SELECT first_order, 'blanked', id, time, variable, value_numeric, NULL, 0 FROM flagged WHERE is_outlier
UNION ALL SELECT first_order, 'filled', id, time, variable, NULL, value_imputed_ffill, 0
FROM candidates WHERE value_numeric IS NULL AND value_imputed_ffill IS NOT NULL"""


def clean_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ``events`` values per user and event type, ordered by ``event_id``, and return the saved output."""
    column_names = ColumnNames(
        id="user_id", time="event_id", variable="event_type", value="value"
    )
    return typed.run_typed_cleaning(
        load_table(spark, data_dir, "events"),
        column_names,
        new_scratch_path(spark, "cleaning"),
    ).rows


CLEAN_TYPED_TABLE_SQL = f"""
WITH merged AS (
    SELECT user_id AS id, event_id AS time, event_type AS variable, avg(value) FILTER (isfinite(value)) AS mean
    FROM events WHERE user_id IS NOT NULL AND event_id IS NOT NULL AND event_type NOT IN {sql_list(MISSING_TOKENS)}
    GROUP BY ALL
), quartiles AS (
    SELECT id, variable, quantile_cont(mean, 0.25) AS q1, quantile_cont(mean, 0.75) AS q3,
           CASE WHEN q3 - q1 > 1e-9 THEN 1.5 * (q3 - q1) END AS reach
    FROM merged GROUP BY id, variable
), masked AS (
    SELECT id, time, variable, if(mean < q1 - reach - 1e-9 OR mean > q3 + reach + 1e-9, NULL, mean) AS value_numeric
    FROM merged JOIN quartiles USING (id, variable)
)
SELECT id AS user_id, time AS event_id, variable AS event_type, value_imputed_ffill AS value_numeric
FROM ({build_fills_sql("masked")})"""


def clean_clock_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export that has no dates, filling gaps in clock-time order, and return the saved output."""
    readings = load_table(spark, data_dir, "clock_readings")
    return cleaning.run_cleaning(
        readings, new_scratch_path(spark, "cleaning"), time_order=clock_order
    ).rows


CLEAN_CLOCK_READINGS_SQL = (
    f"{CLOCK_STAGES_SQL} SELECT id, time, variable, value_numeric, value FROM cleaned"
)


def clean_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings using the study's per-variable rules and return the saved output."""
    rules = load_table(spark, data_dir, "variable_rules")
    return cleaning.run_rule_cleaning(
        inputs.load_raw(spark, data_dir), rules, new_scratch_path(spark, "cleaning")
    )


CLEAN_BY_RULE_TABLE_SQL = f"""{STAGES}, judged AS (
    SELECT id, time, variable, fill_method, value_numeric AS v, if(isnan(iqr_k), NULL, iqr_k) * spread AS reach,
           CASE WHEN v IS NULL THEN 'gap'
                WHEN (v < lo AND NOT isnan(lo)) OR v > hi THEN 'outlier'
                WHEN v < q1 - reach - 1e-9 OR v > q3 + reach + 1e-9 THEN 'outlier'
                ELSE 'kept' END AS status
    FROM merged JOIN quartiles USING (id, variable) LEFT JOIN variable_rules USING (variable)
), blanked AS (
    SELECT *, if(status = 'kept', v, NULL) AS value_numeric FROM judged
)
SELECT id, time, variable,
       CASE fill_method WHEN 'ffill' THEN value_imputed_ffill WHEN 'linear' THEN value_imputed_linear
                        ELSE value_numeric END AS value_numeric,
       status
FROM ({build_fills_sql("blanked")})"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each late batch's drift from the main export per variable, by numeric share and distribution."""
    return drift.delivery_drift(
        inputs.load_raw(spark, data_dir), load_table(spark, data_dir, "late_readings")
    )


DELIVERY_DRIFT_SQL = f"""
WITH history AS ({STAGES} SELECT variable, value_numeric FROM keyed
), delivered AS ({build_stages_sql("(SELECT DISTINCT * FROM late_readings)")}
    SELECT batch_no, variable, value_numeric
    FROM keyed JOIN (SELECT DISTINCT src_order, batch_no FROM late_readings) USING (src_order)
), counts AS (
    SELECT batch_no, variable, value_numeric AS x, count(*) FILTER (late) AS own, count(*) FILTER (NOT late) AS other
    FROM (SELECT *, true AS late FROM delivered UNION ALL BY NAME
          SELECT *, false AS late
          FROM history JOIN (SELECT DISTINCT batch_no, variable FROM delivered) USING (variable))
    GROUP BY ALL
), gaps AS (
    SELECT batch_no, variable, x, abs(sum(own) OVER upward / nullif(sum(own) OVER whole, 0)
                                      - sum(other) OVER upward / nullif(sum(other) OVER whole, 0)) AS gap
    FROM counts WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY batch_no, variable), upward AS (PARTITION BY batch_no, variable ORDER BY x)
)
SELECT batch_no, variable, sum(own)::BIGINT AS n_rows, sum(other)::BIGINT AS n_history,
       sum(if(x IS NULL, 0, own)) / n_rows AS number_share,
       sum(if(x IS NULL, 0, other)) / nullif(n_history, 0) AS history_number_share, max(gap) AS distance
FROM counts LEFT JOIN gaps USING (batch_no, variable, x) GROUP BY batch_no, variable"""


def upsert_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the late-arriving readings batch by batch and return the stored merged table."""
    late_readings = load_table(spark, data_dir, "late_readings")
    return deliveries.upsert_deliveries(
        inputs.load_raw(spark, data_dir),
        late_readings,
        new_scratch_path(spark, "merged"),
    )


DELIVERED_STAGES = build_stages_sql("""(
    SELECT {'late': false, 'batch': 0, 'place': src_order} AS src_order, id, time, variable, value FROM readings
    UNION SELECT {'late': true, 'batch': batch_no, 'place': src_order}, id, time, variable, value FROM late_readings
)""")
UPSERT_LATE_READINGS_SQL = f"""{DELIVERED_STAGES}
SELECT id, time, variable, value_numeric, value, n_numbers, if(last_order.late, last_order.batch, NULL) AS last_batch
FROM merged"""


def reclean_after_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series affected by late batches from the updated cleaned table, with their previous values."""
    late_readings = load_table(spark, data_dir, "late_readings")
    return deliveries.reclean_after_deliveries(
        inputs.load_raw(spark, data_dir),
        late_readings,
        new_scratch_path(spark, "cleaned"),
    )


RECLEAN_AFTER_LATE_READINGS_SQL = f"""
SELECT id, time, variable, redone.value_numeric, earlier.value_numeric AS old_value_numeric,
       earlier.id IS NULL AS is_new
FROM ({DELIVERED_STAGES}
      SELECT * FROM cleaned QUALIFY bool_or(last_order.late) OVER (PARTITION BY id, variable)) AS redone
LEFT JOIN ({CLEAN_SQL}) AS earlier USING (id, time, variable)"""
