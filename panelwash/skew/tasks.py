"""Repartitioning helpers that keep task size bounded as the input grows.

By default, Spark shuffles into a fixed number of partitions and coalesces them based on their compressed size.
Readings take many times that space once sorted, so memory use per task would grow with the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 500_000


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest positive multiple of the core count that averages at most ``TASK_ROWS`` rows per task."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / (n_cores * TASK_ROWS)), 1)


def fits_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows fit in a single task, in which case any partitioning is safe."""
    return n_rows <= TASK_ROWS


def max_hashed_group_rows() -> int:
    """Return the row limit for a hash-partitioned group, whose rows add to a task's average load."""
    return TASK_ROWS // 2


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition ``df``, which has about ``n_rows`` rows, by ``keys`` into partitions of bounded size."""
    if fits_one_task(n_rows):
        return df.repartition(*keys)
    return df.repartition(choose_task_count(df.sparkSession, n_rows), *keys)
