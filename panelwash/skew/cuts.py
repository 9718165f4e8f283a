"""Detect groups that are too large for one task and choose their split points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwash.functions.search import with_binary_search_index
from panelwash.skew.joins import MaterializedTable, skew_aware_join
from panelwash.skew.tasks import choose_task_count

CHUNK_COLUMN = "_chunk"

# Session config key that overrides the row count above which a group is split.
GROUP_ROWS_SETTING = "spark.panelwash.maxGroupRows"

# Below the minimum, splitting costs more than it saves. Above the maximum, a group causes memory pressure in a task.
MIN_GROUP_ROWS = 100_000
MAX_GROUP_ROWS = 1_000_000

# Chunk size scales with the input to cap the chunk count at roughly this value. That bounds any table with one row
# per chunk or per split group. Keys can be long, so the size of such a table is still checked before broadcasting.
MAX_CHUNKS = 1_000_000

# Expected number of sampled rows, and number of chunks, for a group at the row limit.
SAMPLES_AT_LIMIT = 64
_CHUNKS_AT_LIMIT = 8

_SPARE_PARTITIONS = 8


def get_group_row_limit(
    spark: SparkSession,
    total_rows: int,
    least: int = MIN_GROUP_ROWS,
    most: int = MAX_GROUP_ROWS,
) -> int:
    """Return the row count above which a group is split: by default, rows per core clamped to ``[least, most]``."""
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    limit = int(
        spark.conf.get(GROUP_ROWS_SETTING, None) or min(max(rows_per_core, least), most)
    )
    return max(limit, _CHUNKS_AT_LIMIT * total_rows // MAX_CHUNKS, 1)


def sort_key(order_by: Sequence[str]) -> Column:
    """Combine the ``order_by`` columns into a single sort key."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


@dataclass(frozen=True)
class SplitPoints:
    """Split points of a table's oversized groups: one row per group, with its keys and ascending ``_cuts``.

    ``has_ties`` is true if rows with equal keys and order values, which cannot be split, fill at least one chunk.
    """

    table: MaterializedTable
    keys: list[str]
    order: list[str]
    most_cuts: int
    n_chunks: int
    chunk_rows: int
    has_ties: bool

    @classmethod
    def of(
        cls,
        groups_df: DataFrame,
        collected_groups: pa.Table,
        keys: Sequence[str],
        order_by: Sequence[str],
        limit: int,
    ) -> SplitPoints | None:
        """Build from the collected output of :func:`sample_groups`, or return ``None`` if no group is oversized."""
        oversized = collected_groups.filter(
            pc.greater(pc.list_value_length(collected_groups["_cuts"]), 0)
        )
        if oversized.num_rows == 0:
            return None
        split_points_df = groups_df.sparkSession.createDataFrame(
            oversized, groups_df.schema
        ).select(*keys, "_cuts")
        split_counts = pc.list_value_length(oversized["_cuts"])
        return cls(
            table=MaterializedTable(
                split_points_df, oversized.num_rows, oversized.nbytes
            ),
            keys=list(keys),
            order=list(order_by),
            most_cuts=pc.max(split_counts).as_py(),
            n_chunks=pc.sum(split_counts).as_py() + oversized.num_rows,
            chunk_rows=max(limit // _CHUNKS_AT_LIMIT, 1),
            has_ties=pc.any(oversized["_tied"]).as_py(),
        )

    @property
    def n_rows(self) -> int:
        """Estimated total row count of the oversized groups."""
        return self.n_chunks * self.chunk_rows

    def uncut(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are not oversized."""
        return skew_aware_join(df, self.table, self.keys, "left_anti")

    def cut(self, df: DataFrame, keep_uncut: bool = False) -> DataFrame:
        """Return the rows of oversized groups with chunk IDs in sort order; ``keep_uncut`` keeps others as one chunk each."""
        return self._numbered(df, "left" if keep_uncut else "inner").drop("_cuts")

    def cut_around_ties(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the output of :meth:`cut` in two parts: rows at a split point or with a null sort key, and the rest.

        Ties frequent enough to fill a chunk fall in the first part, which has at most one distinct sort key per chunk.
        """
        chunked_df = self._numbered(df, "inner")
        chunk_id = F.col(CHUNK_COLUMN)
        is_chunk_start = sort_key(self.order).eqNullSafe(F.get("_cuts", chunk_id - 1))
        return chunked_df.where(is_chunk_start).drop("_cuts"), chunked_df.where(
            ~is_chunk_start
        ).drop("_cuts")

    def spread(self, chunked_df: DataFrame) -> DataFrame:
        """Repartition by chunk. Chunks are few and large, so extra partitions reduce skew from hash collisions."""
        spark = chunked_df.sparkSession
        base_partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        n_partitions = max(
            _SPARE_PARTITIONS * min(self.n_chunks, base_partitions),
            choose_task_count(spark, self.n_rows),
        )
        return chunked_df.repartition(n_partitions, *self.keys, CHUNK_COLUMN)

    def _numbered(self, df: DataFrame, how: str) -> DataFrame:
        key = sort_key(self.order)
        split_points = F.col("_cuts")
        joined_df = skew_aware_join(df, self.table, self.keys, how)
        return with_binary_search_index(
            joined_df,
            CHUNK_COLUMN,
            self.most_cuts,
            lambda index: F.try_element_at(split_points, index) <= key,
        )


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    least: int = MIN_GROUP_ROWS,
    total_rows: int | None = None,
    most: int = MAX_GROUP_ROWS,
) -> SplitPoints | None:
    """Choose split points for the oversized groups of ``df``, or return ``None`` if there are none.

    This eagerly counts and samples ``df``, so it should be cheap to read. The split points are collected once
    and then stay fixed, which keeps task retries consistent. They only affect load balancing, never the
    results. The sample size depends on ``MAX_CHUNKS``, not on the size of the input.
    """
    total_rows = df.count() if total_rows is None else total_rows
    limit = get_group_row_limit(df.sparkSession, total_rows, least, most)
    if total_rows <= limit:
        return None
    oversized_df = sample_groups(
        df, keys, order_by, limit, min(limit, SAMPLES_AT_LIMIT)
    ).where(F.size("_cuts") > 0)
    return SplitPoints.of(oversized_df, oversized_df.toArrow(), keys, order_by, limit)


def sample_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    samples_at_limit: int,
) -> DataFrame:
    """Sample about ``samples_at_limit`` of every ``limit`` rows and return one row per sampled group.

    Each row has the keys, sample count (``_seen``), split points if oversized (``_cuts``) and whether any tie (``_tied``).
    """
    stride = max(samples_at_limit // _CHUNKS_AT_LIMIT, 1)
    group_window = Window.partitionBy(*keys)
    is_split_point = F.expr(
        f"_seen > {samples_at_limit} AND _rank > 0 AND _rank % {stride} = 0"
    )
    split_points = F.sort_array(
        F.collect_set(F.when(is_split_point, sort_key(order_by)))
    )
    return (
        df.select(*keys, *order_by)
        .sample(samples_at_limit / limit, seed=0)
        .withColumns(
            {
                "_rank": F.row_number().over(group_window.orderBy(*order_by)) - 1,
                "_seen": F.count("*").over(group_window),
            }
        )
        .groupBy(*keys, "_seen")
        .agg(
            split_points.alias("_cuts"),
            (F.count_if(is_split_point) > F.size(split_points)).alias("_tied"),
        )
    )
