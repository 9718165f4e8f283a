"""Pairwise correlations between the columns of a wide table with missing values."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.functions.stats import TOLERANCE
from panelwash.operators.timeline import column_name, daily_means
from panelwash.skew import OrderedGroups
from panelwash.study import VARIABLE_CATALOGUE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_COLUMNS = ("a", "b", "n")
_MOMENT_COLUMNS = (
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
    "aa",
    "bb",
    "ab",
)


def variable_correlations(
    series: OrderedGroups, variables: Sequence[str] = VARIABLE_CATALOGUE
) -> DataFrame:
    """Compute the Pearson correlation of daily means for each variable pair, over participant-days that have both.

    The correlation is null with fewer than three such days or if either variable is constant. Each partition is
    reduced to centred sums per column pair, which are pooled around the global means to avoid catastrophic cancellation.
    """
    names = sorted(variables)
    schema = ", ".join(
        [f"{name} bigint" for name in _PAIR_COLUMNS]
        + [f"{name} double" for name in _MOMENT_COLUMNS]
    )
    moments_df = (
        daily_means(series, names)
        .select(*map(column_name, names))
        .mapInArrow(_compute_partition_moments, schema)
    )

    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    for side in "ab":
        mean = F.col(f"mean_{side}")
        moments_df = moments_df.withColumn(
            f"shift_{side}",
            mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window),
        )

    def pool_comoment(first: str, second: str) -> Column:
        return F.sum(
            F.col(first + second)
            + n * F.col(f"shift_{first}") * F.col(f"shift_{second}")
        )

    def has_variance(side: str) -> Column:
        return F.max(f"max_{side}") - F.min(f"min_{side}") > TOLERANCE

    correlation = pool_comoment("a", "b") / (
        F.sqrt(pool_comoment("a", "a")) * F.sqrt(pool_comoment("b", "b"))
    )
    labels = [
        F.get(F.lit(names), F.col(side).cast("int")).alias(f"variable_{side}")
        for side in "ab"
    ]
    return moments_df.groupBy(*labels).agg(
        F.sum(n).alias("n"),
        F.when(
            (F.sum(n) >= 3) & has_variance("a") & has_variance("b"), correlation
        ).alias("correlation"),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the moments of each column pair over the partition's rows where both values are present."""
    moments: dict[tuple[int, int], tuple] = {}
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        observed_mask = ~np.isnan(values)
        for a, b in zip(*np.triu_indices(len(values), 1)):
            pair_values = values[[a, b]][:, observed_mask[a] & observed_mask[b]]
            if pair_values.size:
                moments[a, b] = _update_moments(moments.get((a, b)), pair_values)
    rows = [
        (*pair, n, *means, *mins, *maxs, *np.diag(scatter), scatter[0, 1])
        for pair, (n, means, mins, maxs, scatter) in moments.items()
    ]
    if rows:
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), names=[*_PAIR_COLUMNS, *_MOMENT_COLUMNS]
        )


def _update_moments(previous: tuple | None, values: np.ndarray) -> tuple:
    """Merge a batch of values into a column pair's running count, means, minima, maxima and scatter matrix."""
    n = values.shape[1]
    means = values.mean(axis=1)
    mins = values.min(axis=1)
    maxs = values.max(axis=1)
    centred = values - means[:, None]
    scatter = centred @ centred.T
    if previous is None:
        return n, means, mins, maxs, scatter
    prev_n, prev_means, prev_mins, prev_maxs, prev_scatter = previous
    delta = means - prev_means
    batch_weight = n / (n + prev_n)
    scatter += prev_scatter + np.outer(delta, delta) * prev_n * batch_weight
    bounds = np.minimum(mins, prev_mins), np.maximum(maxs, prev_maxs)
    return n + prev_n, prev_means + delta * batch_weight, *bounds, scatter
