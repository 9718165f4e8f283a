"""Iterative outlier removal, repeated until convergence to detect outliers hidden by more extreme ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.cells import is_one_of
from panelwash.functions.stats import (
    QUARTILES,
    TOLERANCE,
    tukey_fences,
    interpolate,
    is_outside_fences,
    value_at,
)
from panelwash.operators.outliers import flag_outliers, value_unless_outlier
from panelwash.schema import READING_KEY, SERIES_KEY
from panelwash.skew import OrderedGroups, sum_before
from panelwash.skew.joins import skew_aware_join, store
from panelwash.sources.scratch import discarding_intermediates, materialize
from panelwash.sources.tables import create_small_table
from panelwash.study import DEFAULT_POLICY, OutlierPolicy

_PASSES_TYPE = "array<struct<lower: double, upper: double>>"


def outliers_until_stable(
    series: OrderedGroups, policy: OutlierPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Remove outliers and recompute the fences until convergence, with no limit on the number of passes.

    The result has one row per removed value; ``round`` is the 1-based pass that removed it.
    """
    flagged = flag_outliers(series.in_bounded_pieces(), policy).where(
        F.col("value_numeric").isNotNull()
    )
    flagged = flagged.with_columns(
        left=F.when(is_one_of("variable", policy.fenced), value_unless_outlier())
    )
    passes_df = _iterate_fences_local(flagged.whole, policy.k)
    if flagged.has_oversized_groups:
        oversized_df = skew_aware_join(
            flagged.chunked,
            store(_iterate_fences_distributed(flagged, policy.k)),
            SERIES_KEY,
            "left",
        )
        passes_df = passes_df.unionByName(oversized_df.select(*passes_df.columns))

    value = F.col("value_numeric")
    first_violation = F.array_position(
        F.transform(
            "passes",
            lambda fences: is_outside_fences(value, fences["lower"], fences["upper"]),
        ),
        True,
    )
    removal_round = (
        F.when(F.col("is_outlier"), 1)
        .when(first_violation > 0, first_violation + 1)
        .cast("int")
    )
    return passes_df.select(*READING_KEY, value, removal_round.alias("round")).where(
        F.col("round").isNotNull()
    )


def _iterate_fences_local(df: DataFrame, k: float) -> DataFrame:
    """Add ``passes``, the fences from the second pass onwards, to the rows of series that fit in a single task.

    The values remaining after any pass are a contiguous slice of the sorted array, from index ``first`` to ``last``.
    """
    values = F.col("left")

    def build_state(
        first: Column, last: Column, passes: Column, converged: Column
    ) -> Column:
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            passes.alias("passes"),
            converged.alias("stable"),
        )

    def run_pass(state: Column, _: Column) -> Column:
        first, last = state["first"], state["last"]
        lower, upper = tukey_fences(
            *(
                value_at(values, first + (last - first) * probability)
                for probability in QUARTILES.values()
            ),
            k,
        )

        def apply_fences(fences: Column) -> Column:
            n_low = F.size(
                F.filter(values, lambda value: value < fences["lower"] - TOLERANCE)
            )
            n_high = F.size(
                F.filter(values, lambda value: value > fences["upper"] + TOLERANCE)
            )
            new_first = F.greatest(first, n_low)
            new_last = F.least(last, F.size(values) - 1 - n_high)
            converged = new_last - new_first == last - first
            return build_state(
                new_first, new_last, F.array_append(state["passes"], fences), converged
            )

        # Wrap the fences in a one-element array so they are evaluated once instead of once per value.
        next_state = F.transform(
            F.array(F.struct(lower.alias("lower"), upper.alias("upper"))), apply_fences
        )[0]
        return F.when(state["stable"], state).otherwise(next_state)

    # Every pass but the last removes at least one value, so one iteration per value guarantees convergence.
    initial_state = build_state(
        F.lit(0), F.size(values) - 1, F.array().cast(_PASSES_TYPE), F.lit(False)
    )
    return (
        df.groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list("left")).alias("left"),
            F.collect_list(F.struct("time", "value_numeric", "is_outlier")).alias(
                "rows"
            ),
        )
        .select(
            *SERIES_KEY,
            "rows",
            F.aggregate(
                values, initial_state, run_pass, lambda state: state["passes"]
            ).alias("passes"),
        )
        .select(*SERIES_KEY, F.inline("rows"), "passes")
    )


@discarding_intermediates()
def _iterate_fences_distributed(flagged: OrderedGroups, k: float) -> DataFrame:
    """Compute ``passes`` for each oversized series.

    Values are ranked once. Those remaining after any pass form a contiguous rank range, so each pass only looks up
    the quartiles and counts the values within the fences. This takes two aggregations and does not shuffle the values.
    One row per oversized series is collected to the driver after each pass.
    """
    spark = flagged.whole.sparkSession
    value, min_rank, first, last = map(F.col, ("left", "below", "first", "last"))
    max_rank = min_rank + F.col("count") - 1
    value_counts = (
        flagged.where(value.isNotNull())
        .count_values("left")
        .scan(below=sum_before(F.col("count")))
    )
    ranked_df = materialize(value_counts.chunked)

    def quantile(probability: float) -> Column:
        rank = first + (last - first) * probability
        low, high = (
            F.min(F.when(max_rank >= round_func(rank), value))
            for round_func in (F.floor, F.ceil)
        )
        return interpolate(low, high, rank - F.floor(rank))

    passes_by_series: dict[tuple[str, str], list[dict[str, float]]] = {}
    active_ranges = (
        ranked_df.groupBy(*SERIES_KEY).agg(F.min(min_rank), F.max(max_rank)).collect()
    )
    while active_ranges:
        ranges_df = create_small_table(
            spark,
            active_ranges,
            "id string, variable string, first bigint, last bigint",
        )
        lower, upper = tukey_fences(*map(quantile, QUARTILES.values()), k)
        fences_df = (
            ranked_df.join(F.broadcast(ranges_df), list(SERIES_KEY))
            .groupBy(*ranges_df.columns)
            .agg(lower.alias("lower"), upper.alias("upper"))
        )
        narrowed_ranges = (
            ranked_df.join(F.broadcast(fences_df), list(SERIES_KEY))
            .where(
                min_rank.between(first, last)
                & ~is_outside_fences(value, F.col("lower"), F.col("upper"))
            )
            .groupBy(*fences_df.columns)
            .agg(F.min(min_rank).alias("new_first"), F.max(max_rank).alias("new_last"))
            .where((F.col("new_first") > first) | (F.col("new_last") < last))
            .collect()
        )
        for row in narrowed_ranges:
            passes_by_series.setdefault((row.id, row.variable), []).append(
                {"lower": row.lower, "upper": row.upper}
            )
        active_ranges = [
            (row.id, row.variable, row.new_first, row.new_last)
            for row in narrowed_ranges
        ]
    rows = [(*key, passes) for key, passes in passes_by_series.items()]
    return create_small_table(
        spark, rows, f"id string, variable string, passes {_PASSES_TYPE}"
    )
