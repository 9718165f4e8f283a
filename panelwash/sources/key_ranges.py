"""Per-file min/max key statistics, used to prune files when looking up a set of keys."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.search import with_bucket_index
from panelwash.skew.joins import estimate_total_bytes

# A scan evaluates its range predicates on every row it reads, so limit how many are pushed down.
MAX_PUSHED_RANGES = 32

# Maximum bounding boxes per key summary. If the file boundaries form more intervals than this, each gets one box.
MAX_SUMMARY_BOXES = 2**15

# Up to this size, computing the bounds of all files in a single task is faster than shuffling.
_SINGLE_TASK_MAX_BYTES = 2**20


class KeyBounds(NamedTuple):
    """A bounding box: the minimum and maximum of each key column over a set of rows."""

    low: tuple
    high: tuple

    @classmethod
    def around(cls, boxes: Iterable[KeyBounds]) -> KeyBounds:
        """Return the smallest bounding box that contains all of ``boxes``."""
        lows, highs = zip(*boxes)
        return cls(tuple(map(min, zip(*lows))), tuple(map(max, zip(*highs))))

    def overlaps(self, other: KeyBounds) -> bool:
        """Return whether the bounds overlap on all the leading key columns they share."""
        column_bounds = zip(self.low, self.high, other.low, other.high)
        return all(
            low <= other_high and other_low <= high
            for low, high, other_low, other_high in column_bounds
        )


def compute_file_key_bounds(
    df: DataFrame, key_cols: Sequence[str], n_bytes: int
) -> pa.Table:
    """Return the ``low`` and ``high`` key bounds per ``file`` of a source of size ``n_bytes``, reading only keys."""
    keys_df = df.select(F.col("_metadata.file_name").alias("file"), *key_cols).dropna()
    if n_bytes <= _SINGLE_TASK_MAX_BYTES:
        keys_df = keys_df.coalesce(1)
    return keys_df.groupBy("file").agg(*_min_max_key_exprs(key_cols)).toArrow()


def to_key_bounds(bounds_table: pa.Table) -> list[KeyBounds]:
    """Convert each row's ``low`` and ``high`` to a :class:`KeyBounds`."""
    min_max_pairs = zip(
        bounds_table["low"].to_pylist(), bounds_table["high"].to_pylist()
    )
    return [
        KeyBounds(tuple(low.values()), tuple(high.values()))
        for low, high in min_max_pairs
    ]


@dataclass(frozen=True)
class ScanRegion:
    """The key ranges covered by one scan. ``boxes`` are sorted and non-overlapping on the first key column."""

    boxes: list[KeyBounds]

    def may_be_in(self, file_bounds: KeyBounds) -> bool:
        """Return whether a file with these bounds may contain matching keys and must be scanned."""
        start = bisect_left(self.boxes, file_bounds.low[0], key=lambda box: box.high[0])
        stop = bisect_right(self.boxes, file_bounds.high[0], key=lambda box: box.low[0])
        return any(
            self.boxes[index].overlaps(file_bounds) for index in range(start, stop)
        )

    def nearby(self, first_key_col: Column) -> Column:
        """Build a predicate for Parquet page skipping that matches all keys in this region and none in other regions."""
        chunks = _chunk_bounds(
            self.boxes, math.ceil(len(self.boxes) / MAX_PUSHED_RANGES)
        )
        return reduce(
            or_,
            [
                first_key_col.between(chunk[0].low[0], chunk[-1].high[0])
                for chunk in chunks
            ],
            F.lit(False),
        )


@dataclass(frozen=True)
class KeySetSummary:
    """A summary of an arbitrarily large key set: its size and one or more ``regions`` that together cover it."""

    regions: list[ScanRegion]
    n_rows: int
    n_bytes: int

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        bounds_by_file: Mapping[str, KeyBounds],
        max_regions: int = 1,
    ) -> KeySetSummary:
        """Summarize the keys in one pass. The result size is bounded by ``MAX_SUMMARY_BOXES`` and the file count.

        Keys in each interval between file boundaries are hash-bucketed on their first column, and each bucket gets
        a bounding box. Sparse values therefore get one box each, so the data between them can be skipped. If there
        are more boxes than the regions can push down, the boxes within each interval are merged into one.
        """
        first_key_col = F.col(keys_df.columns[0])
        boundaries = pa.array(
            {bound[0] for box in bounds_by_file.values() for bound in box}
        )
        n_hash_buckets = max(MAX_SUMMARY_BOXES >> len(boundaries).bit_length(), 1)
        bucket_stats = (
            with_bucket_index(keys_df.dropna(), "_stretch", first_key_col, boundaries)
            .groupBy(
                "_stretch",
                F.pmod(F.xxhash64(first_key_col), F.lit(n_hash_buckets)).alias("_lane"),
            )
            .agg(
                *_min_max_key_exprs(keys_df.columns),
                F.count("*").alias("rows"),
                estimate_total_bytes(keys_df),
            )
            .toArrow()
        )
        bucket_bounds = sorted(
            zip(bucket_stats["_stretch"].to_pylist(), to_key_bounds(bucket_stats))
        )
        boxes = _merge_overlapping_bounds(box for _, box in bucket_bounds)
        if len(boxes) > max_regions * MAX_PUSHED_RANGES:
            boxes = [
                KeyBounds.around(box for _, box in group)
                for _, group in groupby(bucket_bounds, itemgetter(0))
            ]
        chunks = _chunk_bounds(
            boxes, max(math.ceil(len(boxes) / max_regions), MAX_PUSHED_RANGES)
        ) or [[]]
        return cls(
            [ScanRegion(chunk) for chunk in chunks],
            sum(bucket_stats["rows"].to_pylist()),
            sum(bucket_stats["bytes"].to_pylist()),
        )


def _merge_overlapping_bounds(sorted_boxes: Iterable[KeyBounds]) -> list[KeyBounds]:
    """Merge bounding boxes that overlap on the first key column."""
    merged: list[KeyBounds] = []
    for box in sorted_boxes:
        if merged and box.low[0] <= merged[-1].high[0]:
            merged[-1] = KeyBounds.around([merged[-1], box])
        else:
            merged.append(box)
    return merged


def _chunk_bounds(boxes: list[KeyBounds], length: int) -> list[list[KeyBounds]]:
    return [
        boxes[start : start + length] for start in range(0, len(boxes), max(length, 1))
    ]


def _min_max_key_exprs(key_cols: Sequence[str]) -> list[Column]:
    agg_funcs = {"low": F.min, "high": F.max}
    return [
        F.struct(*[agg_func(name).alias(name) for name in key_cols]).alias(bound)
        for bound, agg_func in agg_funcs.items()
    ]
