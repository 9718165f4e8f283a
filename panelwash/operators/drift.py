"""Drift detection for late deliveries: find changed units, scales or missing rates before merging into the main export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.operators.selection import parse_keyed_readings
from panelwash.schema import RAW_COLUMNS, require_columns
from panelwash.skew import OrderedGroups, sum_before
from panelwash.skew.joins import MaterializedTable, skew_aware_join, store

_DELIVERY_KEY = ("batch_no", "variable")
_VALUE_KEY = ("variable", "value_numeric")


def delivery_drift(readings: DataFrame, late_readings: DataFrame) -> DataFrame:
    """Return drift metrics per delivery and variable, relative to the variable's *history* (its rows in ``readings``).

    ``n_rows`` and ``n_history`` count the rows with a complete key on each side, after deduplicating redelivered
    late rows. ``number_share`` and ``history_number_share`` are the fractions of those rows with a numeric value.
    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic of those values, or null if either side has none.

    Each table is scanned once and aggregated to counts per distinct value. The history is never replicated per delivery.
    """
    require_columns(readings, RAW_COLUMNS)
    require_columns(late_readings, ("batch_no", "src_order", *RAW_COLUMNS))
    deduplicated_df = (
        parse_keyed_readings(late_readings)
        .select("src_order", "batch_no", *_VALUE_KEY)
        .distinct()
    )
    delivery_counts = store(
        deduplicated_df.groupBy("batch_no", *_VALUE_KEY).count()
    ).rows
    history_counts = store(_count_history_values(readings, delivery_counts)).rows

    delivery_sizes = _aggregate_group_sizes(
        delivery_counts, _DELIVERY_KEY, "n_rows", "n_numbers"
    )
    history_sizes = store(
        _aggregate_group_sizes(
            history_counts, ["variable"], "n_history", "n_history_numbers"
        )
    )
    sizes = store(skew_aware_join(delivery_sizes, history_sizes, "variable"))
    return sizes.rows.join(
        _compute_ks_distances(delivery_counts, history_counts, sizes),
        list(_DELIVERY_KEY),
        "left",
    ).select(
        *_DELIVERY_KEY,
        "n_rows",
        "n_history",
        F.try_divide("n_numbers", "n_rows").alias("number_share"),
        F.try_divide("n_history_numbers", "n_history").alias("history_number_share"),
        "distance",
    )


def _count_history_values(readings: DataFrame, delivery_counts: DataFrame) -> DataFrame:
    """Return the historical ``count`` of each value on either side, with ``is_delivered`` set if a delivery contains it."""
    history_df = parse_keyed_readings(readings).select(
        *_VALUE_KEY, F.lit(False).alias("is_delivered")
    )
    combined_df = history_df.unionByName(
        delivery_counts.select(*_VALUE_KEY, F.lit(True).alias("is_delivered"))
    )
    n_history = F.count_if(~F.col("is_delivered"))
    return combined_df.groupBy(*_VALUE_KEY).agg(
        n_history.alias("count"), F.max("is_delivered").alias("is_delivered")
    )


def _aggregate_group_sizes(
    counts: DataFrame,
    keys: Sequence[str],
    row_count_alias: str,
    numeric_count_alias: str,
) -> DataFrame:
    numeric_count = F.when(F.isnotnull("value_numeric"), F.col("count")).otherwise(0)
    return counts.groupBy(*keys).agg(
        F.sum("count").alias(row_count_alias),
        F.sum(numeric_count).alias(numeric_count_alias),
    )


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> OrderedGroups:
    """Add the exclusive (``below``) and inclusive (``at_most``) cumulative count of each distinct value in its group."""
    ordered_counts = OrderedGroups.of(
        counts.where(F.isnotnull("value_numeric")), keys, ["value_numeric"]
    )
    return ordered_counts.scan(below=sum_before(F.col("count"))).with_columns(
        at_most=F.col("below") + F.col("count")
    )


def _compute_ks_distances(
    delivery_counts: DataFrame, history: DataFrame, sizes: MaterializedTable
) -> DataFrame:
    """Compute the maximum difference between the two empirical CDFs for each delivery and variable with numeric values.

    Between consecutive delivered values only the historical CDF increases, so the maximum occurs at or just below
    a delivered value. Historical ranks are therefore only needed at those values.
    """
    ranks = F.struct("below", "at_most")
    history_ranks = (
        _with_cumulative_counts(history, ["variable"])
        .where(F.col("is_delivered"))
        .select(*_VALUE_KEY, ranks.alias("history"))
    )
    delivery_ranks = store(
        _with_cumulative_counts(delivery_counts, _DELIVERY_KEY).select(
            "batch_no", *_VALUE_KEY, ranks.alias("own")
        )
    ).rows
    joined_df = skew_aware_join(
        skew_aware_join(delivery_ranks, store(history_ranks), _VALUE_KEY),
        sizes,
        _DELIVERY_KEY,
    )

    def cdf_difference(rank_field: str) -> Column:
        return F.abs(
            F.try_divide(f"own.{rank_field}", "n_numbers")
            - F.try_divide(f"history.{rank_field}", "n_history_numbers")
        )

    return joined_df.groupBy(*_DELIVERY_KEY).agg(
        F.max(F.greatest(cdf_difference("below"), cdf_difference("at_most"))).alias(
            "distance"
        )
    )
