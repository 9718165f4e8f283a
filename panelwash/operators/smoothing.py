"""First-order Whittaker smoothing of each series, which reduces noise and interpolates gaps.

The smoothed levels solve one tridiagonal system per series. A chunk of an oversized series depends on the rest
only through its two boundary levels (the levels just outside it), and that dependence is linear. Each chunk
therefore computes how its endpoints respond to those boundary levels, a reduced system over the chunks solves
for them, and each chunk is then solved independently.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.schema import READING_KEY, SERIES_KEY
from panelwash.skew import OrderedGroups, broadcast_if_small
from panelwash.skew.cuts import CHUNK_COLUMN
from panelwash.sources.scratch import checkpoint

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def smooth_and_fill(series: OrderedGroups, stiffness: float = 4.0) -> DataFrame:
    """Compute the smoothed ``level`` that minimises squared errors plus ``stiffness`` times squared first differences.

    Rows with a missing value also get a level. An all-null series has null levels.
    """
    if stiffness <= 0:
        raise ValueError(f"stiffness must be positive, not {stiffness}")
    series = series.in_bounded_pieces()
    null_boundary = F.lit(None).cast("double")
    segments = _pieces(series.whole, series.order).withColumns(
        {"left": null_boundary, "right": null_boundary}
    )
    if series.has_oversized_groups:
        chunks = checkpoint(_pieces(series.chunked, series.order, CHUNK_COLUMN))
        chunk_segments = chunks.join(
            broadcast_if_small(_compute_boundary_levels(chunks, stiffness)),
            [*SERIES_KEY, CHUNK_COLUMN],
            "left",
        )
        segments = segments.unionByName(chunk_segments.drop(CHUNK_COLUMN))

    levels = _smoothed_levels(
        F.col("rows.value_numeric"), F.col("left"), F.col("right"), stiffness
    )
    return (
        segments.withColumn("level", levels)
        .select(*SERIES_KEY, F.inline(F.arrays_zip("rows", "level")))
        .select(*SERIES_KEY, "rows.*", "level")
        .select(*READING_KEY, "value_numeric", "level")
    )


def _pieces(df: DataFrame, order_cols: tuple[str, ...], *extra_keys: str) -> DataFrame:
    """Collect each segment (a regular series or a chunk, both of bounded size) into a sorted ``rows`` array."""
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order_cols, "value_numeric")))
    return df.groupBy(*SERIES_KEY, *extra_keys).agg(
        sorted_rows.alias("rows"), F.count("value_numeric").alias("n_known")
    )


def _smoothed_levels(
    values: Column, left: Column, right: Column, stiffness: float
) -> Column:
    """Smooth a segment given its ``left`` and ``right`` boundary levels, which are null at the ends of a series."""

    @F.arrow_udf("array<double>")
    def solve(
        segments: pa.Array, left_levels: pa.Array, right_levels: pa.Array
    ) -> pa.Array:
        return smooth_segments(segments, left_levels, right_levels, stiffness)

    return solve(values, left, right)


def _compute_boundary_levels(chunks: DataFrame, stiffness: float) -> DataFrame:
    """Compute the ``left`` and ``right`` boundary levels of each chunk, skipping all-null series."""
    chunk = F.col(CHUNK_COLUMN)
    series_window = Window.partitionBy(*SERIES_KEY)
    chunk_flags = chunks.select(
        *SERIES_KEY,
        chunk,
        (chunk > F.min(chunk).over(series_window)).alias("has_left"),
        (chunk < F.max(chunk).over(series_window)).alias("has_right"),
        (F.sum("n_known").over(series_window) > 0).alias("solvable"),
    ).where("solvable")

    def solve_endpoints(values: Column, left: float, right: float) -> Column:
        levels = _smoothed_levels(
            values,
            F.when(F.col("has_left"), left),
            F.when(F.col("has_right"), right),
            stiffness,
        )
        return F.array(F.element_at(levels, 1), F.element_at(levels, -1))

    values = F.col("rows.value_numeric")
    zeros = F.transform(values, lambda value: value * 0)
    responses = chunks.join(
        broadcast_if_small(chunk_flags), [*SERIES_KEY, CHUNK_COLUMN]
    ).select(
        *SERIES_KEY,
        chunk,
        F.array(
            solve_endpoints(values, 0.0, 0.0),
            solve_endpoints(zeros, 1.0, 0.0),
            solve_endpoints(zeros, 0.0, 1.0),
        ).alias("responses"),
    )
    schema = (
        f"id string, variable string, {CHUNK_COLUMN} int, left double, right double"
    )
    return responses.groupBy(*SERIES_KEY).applyInArrow(_solve_chunk_boundaries, schema)


def _solve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Solve for the first and last level of every chunk of one series by forward elimination and back substitution.

    The forward pass expresses both endpoints of each chunk as ``base + gain * (first level of the next chunk)``.
    """
    chunks = chunks.sort_by(CHUNK_COLUMN)
    responses = np.array(chunks["responses"].to_pylist())
    base, gain = np.zeros((2, len(responses) + 1, 2))
    for i, (data_response, left_response, right_response) in enumerate(responses):
        pivot = 1 - left_response[0] * gain[i, 1]
        left_base = (base[i, 1] + gain[i, 1] * data_response[0]) / pivot
        left_gain = gain[i, 1] * right_response[0] / pivot
        base[i + 1], gain[i + 1] = (
            data_response + left_response * left_base,
            right_response + left_response * left_gain,
        )

    endpoints = base[1:]
    for i in reversed(range(len(endpoints) - 1)):
        endpoints[i] += gain[i + 1] * endpoints[i + 1, 0]
    left = pa.array([None, *endpoints[:-1, 1]], pa.float64())
    right = pa.array([*endpoints[1:, 0], None], pa.float64())
    return (
        chunks.drop_columns("responses")
        .append_column("left", left)
        .append_column("right", right)
    )


def smooth_segments(
    segments: pa.ListArray,
    left_levels: pa.Array,
    right_levels: pa.Array,
    stiffness: float,
) -> pa.ListArray:
    """Smooth a batch of non-empty segments as a single tridiagonal system with no coupling between segments."""
    values = segments.flatten().to_numpy(zero_copy_only=False)
    lengths = segments.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1

    weight = (~np.isnan(values)).astype(float)
    rhs = np.nan_to_num(values)
    for indices, boundary_levels in (
        (first_indices, left_levels),
        (last_indices, right_levels),
    ):
        level = boundary_levels.to_numpy(zero_copy_only=False)
        weight[indices] += stiffness * ~np.isnan(level)
        rhs[indices] += stiffness * np.nan_to_num(level)

    coupling = np.full(len(values), float(stiffness))
    coupling[last_indices] = 0
    is_singular = np.repeat(np.add.reduceat(weight, first_indices) == 0, lengths)
    levels = _solve_tridiagonal(weight + is_singular, coupling, rhs)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(levels, mask=is_singular)
    )


def _solve_tridiagonal(
    weight: np.ndarray, coupling: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``weight[i] x[i] + coupling[i-1] (x[i] - x[i-1]) + coupling[i] (x[i] - x[i+1]) = rhs[i]``.

    Cyclic reduction eliminates each odd row by distributing its weight and right-hand side to its two neighbours,
    halving the system in a few vectorised operations. Weights are only ever added, so long gaps lose no precision.
    """
    size = len(weight)
    if size == 1:
        return rhs / weight
    if size % 2:
        return _solve_tridiagonal(
            np.append(weight, 1.0), np.append(coupling, 0.0), np.append(rhs, 0.0)
        )[:-1]

    diagonal = weight[1::2] + coupling[0::2] + coupling[1::2]
    left_factor = coupling[0::2] / diagonal
    right_factor = coupling[1::2] / diagonal

    def eliminate_odd(vector: np.ndarray) -> np.ndarray:
        return (
            vector[0::2]
            + left_factor * vector[1::2]
            + np.append(0.0, (right_factor * vector[1::2])[:-1])
        )

    solution = np.empty(size)
    solution[0::2] = even = _solve_tridiagonal(
        eliminate_odd(weight), left_factor * coupling[1::2], eliminate_odd(rhs)
    )
    solution[1::2] = (
        rhs[1::2] / diagonal
        + left_factor * even
        + right_factor * np.append(even[1:], 0.0)
    )
    return solution
