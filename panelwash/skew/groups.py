"""Window functions over ordered groups, some of which may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from panelwash.skew.cuts import (
    CHUNK_COLUMN,
    MAX_GROUP_ROWS,
    SplitPoints,
    find_split_points,
    get_group_row_limit,
    sort_key,
)
from panelwash.skew.joins import MaterializedTable, skew_aware_join, store
from panelwash.skew.quantiles import exact_quantiles, with_window_quantiles
from panelwash.skew.scans import RunningAggregate, sum_before
from panelwash.skew.tasks import (
    fits_one_task,
    max_hashed_group_rows,
    repartition_by_keys,
)
from panelwash.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]
MergeFn = Callable[[DataFrame, tuple[str, ...]], DataFrame]

_RANK_IN_CHUNK = "_rank_in_chunk"

# Spark uses hash aggregation for these types. Other buffer types fall back to sorting all the rows of a task.
_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    ``whole`` holds the regular groups, partitioned by key, so chained methods share one shuffle.
    ``chunked`` holds the oversized groups, if any, with a chunk ID. For those, each method eagerly
    computes a table with one row per chunk or group, checks its size and joins it back. Both parts
    give the same results as a native window. ``limit`` is the row count above which groups were split.

    ``n_rows`` and ``n_chunked`` are the estimated total and chunked row counts, and determine the number of tasks.
    ``is_spread`` is true if the chunks are already partitioned for a window. ``is_filtered`` is true if rows may have
    been filtered out since the chunks were ranked.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    chunked: DataFrame | None = None
    cuts: SplitPoints | None = None
    limit: int = 0
    n_rows: int = 0
    n_chunked: int = 0
    is_spread: bool = False
    is_filtered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        merge_fn: MergeFn | None = None,
    ) -> OrderedGroups:
        """Group ``df``, which is eagerly counted and sampled and so should be cheap to read.

        If rows can tie, ``merge_fn(df, group_by)`` must aggregate them to one row per value of the ``group_by`` columns.
        It runs after the grouping shuffle to avoid a second one. Only heavily duplicated rows are merged before the
        shuffle, so that they are combined map-side.
        """
        total_rows = df.count()
        max_group_rows = max_hashed_group_rows()
        split_points = find_split_points(
            df, keys, order_by, total_rows=total_rows, most=max_group_rows
        )
        limit = get_group_row_limit(df.sparkSession, total_rows, most=max_group_rows)
        return cls.along(df, keys, order_by, split_points, limit, merge_fn, total_rows)

    @classmethod
    def along(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        split_points: SplitPoints | None,
        limit: int,
        merge_fn: MergeFn | None = None,
        n_rows: int = 0,
    ) -> OrderedGroups:
        """Group ``df`` like :meth:`of`, using precomputed ``split_points`` for the groups above ``limit`` rows."""
        regular_df = df if split_points is None else split_points.uncut(df)
        groups = replace(
            cls.of_small_groups(regular_df, keys, order_by, n_rows), limit=limit
        )
        if merge_fn is not None:
            groups = replace(groups, whole=merge_fn(groups.whole, (*keys, *order_by)))
        if split_points is None:
            return groups

        if merge_fn is None:
            chunked = split_points.cut(df)
        else:
            # Merging leaves each chunk in one partition, so ranking now saves a shuffle in ``with_position`` and ``scan``.
            chunked = _merge_chunks(df, split_points, merge_fn).withColumn(
                _RANK_IN_CHUNK, _zero_based_row_number((*keys, CHUNK_COLUMN), order_by)
            )
        return replace(
            groups,
            chunked=materialize(chunked, n_rows=split_points.n_rows),
            cuts=split_points,
            n_chunked=split_points.n_rows,
        )

    @classmethod
    def of_small_groups(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int = 0,
    ) -> OrderedGroups:
        """Group about ``n_rows`` rows without counting or sampling them. Use only when no group can be oversized."""
        return cls(
            tuple(keys),
            tuple(order_by),
            repartition_by_keys(df, keys, n_rows),
            n_rows=n_rows,
        )

    @property
    def has_oversized_groups(self) -> bool:
        """Whether any group was split into chunks."""
        return self.chunked is not None

    @property
    def place(self) -> Column:
        """The ``order`` columns as a single sort key, for aggregates such as ``min_by``."""
        return sort_key(self.order)

    def in_bounded_pieces(self) -> OrderedGroups:
        """Ensure that every unsplit group and every chunk fits in one array, regardless of input size.

        For very large inputs, ``limit`` exceeds ``MAX_GROUP_ROWS``. Groups above that fixed size are then
        split again by row position.
        """
        if self.limit <= MAX_GROUP_ROWS:
            return self
        indexed_groups = self.with_position("_position")
        is_large = F.count("*").over(Window.partitionBy(*self.keys)) > MAX_GROUP_ROWS
        flagged_df = materialize(indexed_groups.whole.withColumn("_large", is_large))
        large_df = flagged_df.where("_large").drop("_large")
        if indexed_groups.chunked is not None:
            large_df = large_df.unionByName(
                indexed_groups.chunked.select(*large_df.columns)
            )
        chunked = large_df.withColumn(
            CHUNK_COLUMN, F.floor(F.col("_position") / MAX_GROUP_ROWS).cast("int")
        ).drop("_position")
        whole = repartition_by_keys(
            flagged_df.where("NOT _large").drop("_large", "_position"),
            self.keys,
            self.n_rows,
        )
        materialized_chunks = store(chunked)
        bounded_groups = replace(self, whole=whole, limit=MAX_GROUP_ROWS)
        return replace(
            bounded_groups,
            chunked=materialized_chunks.rows,
            n_chunked=materialized_chunks.n_rows,
            is_spread=False,
        )

    def in_order(self) -> OrderedGroups:
        """Pre-sort the regular groups so that totals, quantiles and subsequent windows share one sort.

        Otherwise totals and quantiles sort by the keys alone, and each task buffers its rows twice to re-sort them.
        """
        return replace(
            self, whole=self.whole.sortWithinPartitions(*self.keys, *self.order)
        )

    def transform(self, func: Transform) -> OrderedGroups:
        """Apply a row-wise transformation. It must preserve all rows and pass through any columns it does not use."""
        return self._on_both_parts(func)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``."""
        return replace(
            self._on_both_parts(lambda df: df.where(condition)), is_filtered=True
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> OrderedGroups:
        """Drop columns."""
        return self.transform(lambda df: df.drop(*names))

    def with_table(
        self, lookup_table: MaterializedTable, join_key: str
    ) -> OrderedGroups:
        """Left join ``lookup_table`` on ``join_key``, which must be one of the group keys. No group key may be null.

        A table that is too large to broadcast is joined to the distinct group keys first, to avoid reshuffling the rows.
        """
        if lookup_table.is_small:
            return self.transform(
                lambda df: skew_aware_join(df, lookup_table, join_key, "left")
            )

        def lookup_per_group(df: DataFrame) -> DataFrame:
            return skew_aware_join(
                materialize(df.select(*self.keys).distinct()),
                lookup_table,
                join_key,
                "left",
            )

        copartitioned_lookup = repartition_by_keys(
            lookup_per_group(self.whole), self.keys, self.n_rows
        )
        whole = self.whole.join(
            copartitioned_lookup.hint("merge"), list(self.keys), "left"
        )
        if self.chunked is None:
            return replace(self, whole=whole)
        return replace(
            self,
            whole=whole,
            chunked=_join_chunk_table(
                self.chunked, lookup_per_group(self.chunked), self.keys
            ),
        )

    def with_totals(self, **aggregates: Column) -> OrderedGroups:
        """Add group-level aggregates to every row. Each must be a single aggregate call with a bounded buffer."""
        group_window = Window.partitionBy(*self.keys)
        whole = self.whole.withColumns(
            {name: agg_expr.over(group_window) for name, agg_expr in aggregates.items()}
        )
        if self.chunked is None:
            return replace(self, whole=whole)
        totals = self.chunked.groupBy(*self.keys).agg(*_alias_columns(aggregates))
        return replace(
            self,
            whole=whole,
            chunked=_join_chunk_table(self.chunked, totals, self.keys),
        )

    def with_quantiles(self, value: Column, **probabilities: float) -> OrderedGroups:
        """Add exact group-level quantiles of ``value`` to every row."""
        whole = with_window_quantiles(
            self.whole, self.keys, value, probabilities, self.limit
        )
        if self.chunked is None:
            return replace(self, whole=whole)
        quantiles = exact_quantiles(self.chunked, self.keys, value, probabilities)
        return replace(
            self,
            whole=whole,
            chunked=_join_chunk_table(self.chunked, quantiles, self.keys),
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Add each row's zero-based position within its group as column ``name``."""
        whole = self.whole.withColumn(
            name, _zero_based_row_number(self.keys, self.order)
        )
        if self.chunked is None:
            return replace(self, whole=whole)

        chunk_keys = (*self.keys, CHUNK_COLUMN)
        chunk_sizes = self.chunked.groupBy(*chunk_keys).agg(F.count("*").alias(name))
        offsets = _apply_scans(
            chunk_sizes, {name: sum_before(F.col(name))}, self.keys, (CHUNK_COLUMN,)
        )
        is_ranked = _RANK_IN_CHUNK in self.chunked.columns and not self.is_filtered
        groups, rank = (
            (self, F.col(_RANK_IN_CHUNK))
            if is_ranked
            else (self._spread(), _zero_based_row_number(chunk_keys, self.order))
        )
        chunked = _join_chunk_table(groups.chunked, offsets, chunk_keys).withColumn(
            name, F.col(name) + rank
        )
        return replace(groups, whole=whole, chunked=chunked)

    def scan(self, **scans: RunningAggregate) -> OrderedGroups:
        """Add running aggregates, such as ``previous=last_before(value)``."""
        with_inputs = self.with_columns(
            **{name: scan.source for name, scan in scans.items()}
        )
        whole = _apply_scans(with_inputs.whole, scans, self.keys, self.order)
        if with_inputs.chunked is None:
            return replace(self, whole=whole)

        chunk_keys = (*self.keys, CHUNK_COLUMN)
        carry_df = _apply_scans(
            with_inputs._summarise_chunks(scans), scans, self.keys, (CHUNK_COLUMN,)
        )
        carry_df = carry_df.select(*chunk_keys, F.struct(*scans).alias("_carried"))
        combined_columns = {
            name: scan.combine(F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        repartitioned = with_inputs._spread()
        chunked = _join_chunk_table(
            _apply_scans(repartitioned.chunked, scans, chunk_keys, self.order),
            carry_df,
            chunk_keys,
        )
        return replace(
            repartitioned,
            whole=whole,
            chunked=chunked.withColumns(combined_columns).drop("_carried"),
        )

    def slide(
        self, max_offset: int, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedGroups:
        """Add sliding-window columns that read at most ``max_offset`` preceding and following rows.

        Oversized groups are split by position into overlapping blocks that include their neighbours' boundary rows.
        """
        whole = self.whole.withColumns(
            columns(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        if self.chunked is None:
            return replace(self, whole=whole)

        block_size = max(
            self.limit if self.cuts is None else self.cuts.chunk_rows, max_offset
        )
        lower_block, current_block, upper_block = (
            F.floor((F.col("_position") + offset) / block_size)
            for offset in (-max_offset, 0, max_offset)
        )
        block_ids = F.explode(
            F.array_distinct(F.array(lower_block, current_block, upper_block))
        )
        exploded_df = self.with_position("_position").chunked.withColumn(
            CHUNK_COLUMN, block_ids
        )
        repartitioned = replace(self, chunked=exploded_df, is_spread=False)._spread()
        chunked = (
            repartitioned.chunked.withColumns(
                columns(
                    Window.partitionBy(*self.keys, CHUNK_COLUMN).orderBy(*self.order)
                )
            )
            .where(F.col(CHUNK_COLUMN) == current_block)
            .drop("_position", _RANK_IN_CHUNK)
        )
        return replace(repartitioned, whole=whole, chunked=chunked)

    def count_values(self, name: str, keep: Sequence[str] = ()) -> OrderedGroups:
        """Return one row per group and distinct value of column ``name`` with its ``count``, ordered by that value.

        ``keep`` lists additional columns to retain, which must be constant within a group.
        """
        value_counts = self._on_both_parts(
            lambda df: df.groupBy(*self.keys, name, *keep).count()
        )
        if value_counts.chunked is None:
            return replace(value_counts, order=(name,))
        counts_df = materialize(value_counts.chunked)
        split_points = find_split_points(counts_df, self.keys, [name])
        chunked = (
            counts_df.withColumn(CHUNK_COLUMN, F.lit(0))
            if split_points is None
            else split_points.cut(counts_df, keep_uncut=True)
        )
        return replace(value_counts, order=(name,), chunked=chunked, is_spread=False)

    def aggregate(self, *group_by: Column | str, **aggregates: Column) -> DataFrame:
        """Aggregate by the group keys and ``group_by``. Regular groups need no additional shuffle."""
        return self.reduce(
            lambda df: df.groupBy(*self.keys, *group_by).agg(
                *_alias_columns(aggregates)
            )
        )

    def reduce(self, func: Transform) -> DataFrame:
        """Apply a function that treats groups independently, such as a grouped aggregation, and return a DataFrame."""
        whole = func(self.whole)
        return (
            whole
            if self.chunked is None
            else whole.unionByName(
                func(self.chunked.drop(CHUNK_COLUMN, _RANK_IN_CHUNK))
            )
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select columns from all groups and return a plain DataFrame."""
        return self.reduce(lambda df: df.select(*columns))

    def _summarise_chunks(self, scans: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return one row per chunk with its partial aggregate for each scan.

        A task may read millions of materialized rows. With fixed-width values and the rank as sort key, hash aggregation
        buffers only one row per chunk. Other types require a sort, so they are first repartitioned into bounded tasks.
        """
        order_key = (
            F.col(_RANK_IN_CHUNK)
            if _RANK_IN_CHUNK in self.chunked.columns
            else self.place
        )
        buffer_schema = self.chunked.select(order_key, *scans).schema
        groups = (
            self
            if all(
                isinstance(field.dataType, _FIXED_WIDTH_TYPES)
                for field in buffer_schema
            )
            else self._spread()
        )
        summaries = {
            name: scan.summary(name, order_key) for name, scan in scans.items()
        }
        return groups.chunked.groupBy(*self.keys, CHUNK_COLUMN).agg(
            *_alias_columns(summaries)
        )

    def _spread(self) -> OrderedGroups:
        """Repartition the chunks into tasks of bounded size, once per chain of window operations."""
        if self.is_spread or fits_one_task(self.n_chunked):
            return self
        return replace(
            self,
            chunked=repartition_by_keys(
                self.chunked, (*self.keys, CHUNK_COLUMN), self.n_chunked
            ),
            is_spread=True,
        )

    def _on_both_parts(self, func: Transform) -> OrderedGroups:
        return replace(
            self,
            whole=func(self.whole),
            chunked=None if self.chunked is None else func(self.chunked),
        )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _zero_based_row_number(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
        - 1
    )


def _merge_chunks(
    df: DataFrame, split_points: SplitPoints, merge_fn: MergeFn
) -> DataFrame:
    """Merge duplicate rows in the oversized groups, and partition the result by chunk into tasks of bounded size."""
    group_by = (*split_points.keys, CHUNK_COLUMN, *split_points.order)
    if not split_points.has_ties:
        return merge_fn(split_points.spread(split_points.cut(df)), group_by)
    boundary_df, interior_df = split_points.cut_around_ties(df)
    return split_points.spread(
        merge_fn(boundary_df, group_by).unionByName(
            merge_fn(split_points.spread(interior_df), group_by)
        )
    )


def _join_chunk_table(
    chunked_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a table with at most one row per chunk, materializing it so that chained steps do not recompute it."""
    return skew_aware_join(chunked_df, store(lookup_df), join_keys, "left")


def _apply_scans(
    df: DataFrame,
    scans: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Replace each scan's input column with its running aggregate."""

    def build_window(descending: bool) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc if descending else F.asc, order_by)
        )

    return df.withColumns(
        {
            name: scan.running(name, build_window(scan.descending))
            for name, scan in scans.items()
        }
    )
