"""Binary search that stays in generated code."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.functions.evaluation import evaluated_once

# Up to this many edges are spelled out in the plan, as one tree of comparisons.
MAX_INLINE_EDGES = 15


def with_binary_search_index(
    rows: DataFrame, name: str, n_edges: int, reaches: Callable[[Column], Column]
) -> DataFrame:
    """Add column ``name``: how many of up to ``n_edges`` ascending edges each row has reached.

    ``reaches(i)`` says whether a row is at or past edge ``i``, counted from 1; it must not hold for an edge that
    does not exist. Each step uses the one before several times, so inlining them would grow exponentially.
    """
    reached = F.lit(0)
    for bit in reversed(range(max(n_edges.bit_length(), 1))):
        further = reached + (1 << bit)
        rows = rows.withColumn(
            name, evaluated_once(F.when(reaches(further), further).otherwise(reached))
        )
        reached = F.col(name)
    return rows


def with_bucket_index(
    rows: DataFrame, name: str, key: Column, edges: pa.Array
) -> DataFrame:
    """Add column ``name``: how many of the ``edges`` are at most a row's ``key``.

    A few edges of text are compared as constants. Others travel as a one-row subquery, which starts no job and keeps
    them out of every plan text.
    """
    if not len(edges):
        return rows.withColumn(name, F.lit(0))
    if len(edges) <= MAX_INLINE_EDGES and _are_string_edges(edges):
        return rows.withColumn(
            name,
            _decision_tree(
                key, [_edge_literal(edge) for edge in edges.sort().to_pylist()]
            ),
        )
    listed = rows.sparkSession.createDataFrame(
        pa.table({"edges": pa.ListArray.from_arrays([0, len(edges)], edges)})
    )
    beside = rows.withColumns(
        {"_edges": listed.select(F.sort_array("edges")).scalar(), "_key": key}
    )
    found = with_binary_search_index(
        beside,
        name,
        len(edges),
        lambda edge: F.try_element_at("_edges", edge) <= F.col("_key"),
    )
    return found.drop("_edges", "_key")


def _are_string_edges(edges: pa.Array) -> bool:
    """Whether the edges are texts, or structs of texts, without a null."""
    fields = edges.flatten() if pa.types.is_struct(edges.type) else [edges]
    return all(
        pa.types.is_string(field.type) and not field.null_count for field in fields
    )


def _edge_literal(edge: str | dict[str, str]) -> Column:
    if isinstance(edge, dict):
        return F.struct(*[F.lit(text).alias(name) for name, text in edge.items()])
    return F.lit(edge)


def _decision_tree(key: Column, edges: list[Column], passed: int = 0) -> Column:
    if not edges:
        return F.lit(passed)
    middle = len(edges) // 2
    above = _decision_tree(key, edges[middle + 1 :], passed + middle + 1)
    return F.when(edges[middle] <= key, above).otherwise(
        _decision_tree(key, edges[:middle], passed)
    )
