"""Exact per-group quantiles, including for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.functions.stats import interpolate
from panelwash.skew.cuts import (
    CHUNK_COLUMN,
    MAX_GROUP_ROWS,
    MIN_GROUP_ROWS,
    SplitPoints,
    find_split_points,
    get_group_row_limit,
)
from panelwash.skew.joins import skew_aware_join, store
from panelwash.skew.tasks import (
    fits_one_task,
    max_hashed_group_rows,
    repartition_by_keys,
)

# A single numeric value is much cheaper than a full reading, so a task can handle more before splitting pays off.
_VALUES_PER_READING = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
    n_values: int | None = None,
) -> DataFrame:
    """Return one row per group with a non-null value, containing ``keys`` and a column per name in ``probabilities``.

    Quantiles are interpolated at position ``(n - 1) * p``. Spark's ``percentile`` buffers a group's values in memory,
    so it is only used for groups of up to about ``MAX_GROUP_ROWS``. ``df`` is scanned several times and should be
    cheap to read. Passing ``n_values``, the number of non-null values, saves one scan.
    """
    values_df = df.select(*keys, value.alias("_value")).where(
        F.col("_value").isNotNull()
    )
    n_values = values_df.count() if n_values is None else n_values
    min_rows = _VALUES_PER_READING * MIN_GROUP_ROWS
    max_rows = _VALUES_PER_READING * max_hashed_group_rows()
    limit = get_group_row_limit(df.sparkSession, n_values, min_rows, max_rows)
    split_points = find_split_points(
        values_df, keys, ["_value"], min_rows, n_values, max_rows
    )
    if split_points is None:
        return _quantiles_by_aggregation(
            values_df, keys, probabilities, limit, n_values
        )
    unsplit_quantiles_df = _quantiles_by_aggregation(
        split_points.uncut(values_df),
        keys,
        probabilities,
        limit,
        n_values - split_points.n_rows,
    )
    return unsplit_quantiles_df.unionByName(
        _quantiles_by_selection(values_df, split_points, probabilities)
    )


def with_window_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
    limit: int,
) -> DataFrame:
    """Add each group's exact quantiles to its rows. Groups are expected to have at most about ``limit`` rows.

    If groups may not fit in memory, use a sort instead of ``percentile``, since a sort can spill to disk.
    """
    group_window = Window.partitionBy(*keys)
    if limit <= MAX_GROUP_ROWS:
        quantile_array = F.percentile(value, list(probabilities.values())).over(
            group_window
        )
        return _unpack_quantiles(
            df.withColumn("_quantiles", quantile_array), probabilities
        )

    def compute_quantile(probability: float) -> Column:
        position = F.col("_last_rank") * probability
        lower, upper = (
            F.when(F.col("_value_rank") == round_fn(position), value)
            for round_fn in (F.floor, F.ceil)
        )
        return interpolate(
            F.min(lower).over(group_window),
            F.min(upper).over(group_window),
            position - F.floor(position),
        )

    rank_columns = {
        "_value_rank": F.row_number().over(group_window.orderBy(value.asc_nulls_last()))
        - 1,
        "_last_rank": F.count(value).over(group_window) - 1,
    }
    quantile_columns = {
        name: compute_quantile(probability)
        for name, probability in probabilities.items()
    }
    return (
        df.withColumns(rank_columns).withColumns(quantile_columns).drop(*rank_columns)
    )


def _unpack_quantiles(df: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """Replace the ``_quantiles`` array with one named column per probability."""
    quantile_columns = {
        name: F.col("_quantiles")[index] for index, name in enumerate(probabilities)
    }
    return df.withColumns(quantile_columns).drop("_quantiles")


def _quantiles_by_aggregation(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    limit: int,
    n_values: int,
) -> DataFrame:
    """Aggregate quantiles, repartitioning large inputs first because a partial percentile buffers every distinct value."""
    if not fits_one_task(n_values):
        values_df = repartition_by_keys(values_df, keys, n_values)
    if limit > MAX_GROUP_ROWS:
        return (
            with_window_quantiles(
                values_df, keys, F.col("_value"), probabilities, limit
            )
            .drop("_value")
            .distinct()
        )
    aggregated_df = values_df.groupBy(*keys).agg(
        F.percentile("_value", list(probabilities.values())).alias("_quantiles")
    )
    return _unpack_quantiles(aggregated_df, probabilities)


def _quantiles_by_selection(
    values_df: DataFrame, split_points: SplitPoints, probabilities: Mapping[str, float]
) -> DataFrame:
    """Count the values in each chunk, then shuffle and sort only the chunks that contain a target rank."""
    keys = split_points.keys
    positions = {
        name: (F.col("_n") - 1) * probability
        for name, probability in probabilities.items()
    }
    target_ranks = F.array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )

    chunked_df = split_points.cut(values_df)
    group_window = Window.partitionBy(*keys)
    rank_offset = F.col("_below")
    row_count = F.col("count")
    target_chunks_df = (
        chunked_df.groupBy(*keys, CHUNK_COLUMN)
        .count()
        .withColumns(
            {
                "_n": F.sum(row_count).over(group_window),
                "_below": F.sum(row_count).over(group_window.orderBy(CHUNK_COLUMN))
                - row_count,
            }
        )
        .where(
            F.exists(
                target_ranks,
                lambda rank: rank.between(rank_offset, rank_offset + row_count - 1),
            )
        )
        .groupBy(*keys, "_n")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(CHUNK_COLUMN, rank_offset))
            ).alias("_wanted")
        )
    )

    # Count duplicate values before sorting, so a value that dominates a group collapses to one row.
    ranked_df = (
        skew_aware_join(chunked_df, store(target_chunks_df), keys)
        .withColumn("_below", F.try_element_at("_wanted", F.col(CHUNK_COLUMN)))
        .where(rank_offset.isNotNull())
        .groupBy(*keys, "_n", "_below", "_value")
        .count()
        .withColumn(
            "_through",
            rank_offset
            + F.sum(row_count).over(
                Window.partitionBy(*keys, rank_offset).orderBy("_value")
            ),
        )
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col("_value")))

    quantile_columns = [
        interpolate(
            get_value_at_rank(F.floor(position)),
            get_value_at_rank(F.ceil(position)),
            position - F.floor(position),
        ).alias(name)
        for name, position in positions.items()
    ]
    return ranked_df.groupBy(*keys, "_n").agg(*quantile_columns).drop("_n")
