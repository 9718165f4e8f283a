"""Range partitioning that groups and sorts in a single shuffle, using bounds from a single sample.

Spark's range partitioner makes an extra pass over its input to choose bounds. The sample used to detect oversized
groups already captures the key distribution, so it is reused here to compute the partition bounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.functions.search import with_bucket_index
from panelwash.functions.stats import hashed_uniform
from panelwash.skew.cuts import (
    CHUNK_COLUMN,
    MAX_GROUP_ROWS,
    SAMPLES_AT_LIMIT,
    SplitPoints,
    get_group_row_limit,
    sample_groups,
)
from panelwash.skew.groups import OrderedGroups

PARTITION_COLUMN = "_part"

# Part file numbers have five digits; with more partitions, file name order would no longer match row order.
MAX_PARTITIONS = 100_000

# Each partition is sorted by one task, which would spill to disk if it far exceeded the group size limit.
MAX_PARTITION_ROWS = MAX_GROUP_ROWS

# Target number of sampled groups per partition for computing bounds, and a cap on those collected to the driver.
_SAMPLES_PER_PARTITION = 200
MAX_FETCHED_GROUPS = 1_000_000


@dataclass(frozen=True)
class RangeLayout:
    """A range partitioning plan, with split points (``cuts``) for groups larger than ``limit`` rows.

    ``starts`` holds the lower bound of every partition but the first. If there are split points, each bound ends with
    a chunk index, so an oversized group can span several partitions.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    limit: int
    cuts: SplitPoints | None = None
    starts: pa.StructArray | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], total_rows: int
    ) -> RangeLayout:
        """Build a layout from one sample of ``df``, which has about ``total_rows`` rows. Skip sampling if it fits one task.

        The layout is collected to the driver and stays fixed, so task retries are consistent. The choice of layout
        does not affect the resulting rows.
        """
        limit = get_group_row_limit(df.sparkSession, total_rows)
        if total_rows <= limit:
            return cls(tuple(keys), tuple(order), limit)
        n_partitions = _choose_partition_count(df.sparkSession, total_rows, limit)
        target_samples = min(_SAMPLES_PER_PARTITION * n_partitions, MAX_FETCHED_GROUPS)
        samples_at_limit = min(
            limit, max(SAMPLES_AT_LIMIT, target_samples * limit // total_rows)
        )

        # Groups with a sample count below the interval are collected probabilistically and weighted as a full interval.
        sampling_interval = F.lit(
            total_rows * samples_at_limit / limit / target_samples
        )
        should_collect = (F.size("_cuts") > 0) | (
            hashed_uniform(*map(F.col, keys)) * sampling_interval < F.col("_seen")
        )
        groups_df = sample_groups(df, keys, order, limit, samples_at_limit).where(
            should_collect
        )
        groups_df = groups_df.withColumn(
            "_seen", F.greatest("_seen", sampling_interval)
        )
        collected_groups = groups_df.toArrow().sort_by(
            [(key, "ascending") for key in keys]
        )
        split_points = SplitPoints.of(groups_df, collected_groups, keys, order, limit)
        bounds = _find_partition_bounds(
            collected_groups,
            [*keys] if split_points is None else [*keys, CHUNK_COLUMN],
            n_partitions,
        )
        return cls(tuple(keys), tuple(order), limit, split_points, bounds)

    def partition(self, df: DataFrame) -> DataFrame:
        """Add each row's partition ID as ``PARTITION_COLUMN`` and repartition by that ID."""
        if not self.starts:
            return df.withColumn(PARTITION_COLUMN, F.lit(0)).repartition(1)
        bucketed_df = with_bucket_index(
            df, PARTITION_COLUMN, F.struct(*self.starts.type.names), self.starts
        )
        return bucketed_df.repartitionById(len(self.starts) + 1, PARTITION_COLUMN)


def merge_in_order(
    df: DataFrame,
    layout: RangeLayout,
    *,
    merge: Callable[..., DataFrame],
    revise: Callable[[OrderedGroups], OrderedGroups] = lambda groups: groups,
    results: Sequence[str],
    final_order: Sequence[str] = (),
) -> DataFrame:
    """Merge rows that tie on the layout's keys and order, apply ``revise`` to each group, and sort globally.

    ``merge(df, by, *aggregates)`` must return one row per value of ``by``, including the extra aggregates. ``revise``
    must preserve all rows. The output contains the key, order and ``results`` columns. ``final_order`` overrides the
    sort order within each group after ``revise`` has run.

    Regular groups need only one shuffle. Oversized groups are processed first, chunk by chunk, and then pass through
    the same shuffle with null input values and precomputed results, only to be placed in sort order.
    """
    keys, order = layout.keys, layout.order

    def merge_and_sort(
        df: DataFrame, group_keys: tuple[str, ...], *extra_aggs: Column
    ) -> DataFrame:
        merged_df = merge(layout.partition(df), (*group_keys, *order), *extra_aggs)
        revised_groups = revise(
            OrderedGroups(group_keys, order, merged_df, limit=layout.limit)
        )
        return revised_groups.whole.sortWithinPartitions(
            *group_keys, *(final_order or order)
        )

    # The partition ID is constant within a task. Put it last, because sorting is fastest on the leading column.
    if layout.cuts is None:
        return merge_and_sort(df, (*keys, PARTITION_COLUMN)).select(
            *keys, *order, *results
        )

    oversized_df = revise(
        OrderedGroups.along(df, keys, order, layout.cuts, layout.limit, merge)
    ).chunked
    precomputed_df = oversized_df.select(
        *keys, CHUNK_COLUMN, *order, F.struct(*results).alias("_finished")
    )
    combined_df = (
        layout.cuts.uncut(df)
        .withColumn(CHUNK_COLUMN, F.lit(0))
        .unionByName(precomputed_df, allowMissingColumns=True)
    )
    sorted_df = merge_and_sort(
        combined_df,
        (*keys, CHUNK_COLUMN, PARTITION_COLUMN),
        F.first("_finished").alias("_finished"),
    )
    return sorted_df.withColumn(
        "_result", F.coalesce("_finished", F.struct(*results))
    ).select(*keys, *order, "_result.*")


def _choose_partition_count(spark: SparkSession, total_rows: int, limit: int) -> int:
    """Choose a partition count that uses every core, exceeding the session setting if needed to bound partition size."""
    parallelism = max(spark.sparkContext.defaultParallelism, total_rows // limit)
    base_count = min(int(spark.conf.get("spark.sql.shuffle.partitions")), parallelism)
    return min(
        max(base_count, math.ceil(total_rows / MAX_PARTITION_ROWS)), MAX_PARTITIONS
    )


def _find_partition_bounds(
    groups: pa.Table, fields: list[str], n_partitions: int
) -> pa.StructArray:
    """Return the ``fields`` of the groups or chunks that divide the sorted sample into partitions of similar weight."""
    n_chunks = pc.list_value_length(groups["_cuts"]).to_numpy() + 1
    group_indices = np.repeat(np.arange(groups.num_rows), n_chunks)
    weights = (groups["_seen"].to_numpy() / n_chunks)[group_indices]
    partition_ids = (np.cumsum(weights) - weights / 2) * n_partitions // weights.sum()
    start_indices = np.flatnonzero(np.diff(partition_ids)) + 1
    chunk_indices = pa.array(
        start_indices - np.searchsorted(group_indices, group_indices[start_indices]),
        pa.int32(),
    )
    bounds = groups.take(group_indices[start_indices]).append_column(
        CHUNK_COLUMN, chunk_indices
    )
    return pa.StructArray.from_arrays(
        [bounds[name].combine_chunks() for name in fields], fields
    )
