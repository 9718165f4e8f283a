"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.skew.joins import MaterializedTable, skew_aware_join, store


def connected_components(
    edges_df: DataFrame, previous: MaterializedTable | None = None
) -> MaterializedTable:
    """Map each ``node`` to its ``component``, the smallest node reachable from it. Root nodes are omitted.

    ``edges_df`` has the non-null columns ``a`` and ``b``. If a ``previous`` result is given, the edges connect its
    components.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees. Every two iterations
    at least halve the number of connected nodes, so even long chains converge quickly. No task has to collect a
    node's adjacency list.
    """
    forests = [previous] if previous else []
    edges = _distinct_edges(edges_df)
    while edges.n_rows or not forests:
        parents_df = edges.rows.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("component")
        )
        forests.append(_compress_paths(store(parents_df)))
        edges = _distinct_edges(
            relabel(relabel(edges.rows, "a", forests[-1]), "b", forests[-1])
        )
    if len(forests) == 1:
        return forests[0]
    return _compress_paths(
        store(reduce(DataFrame.unionByName, [forest.rows for forest in forests]))
    )


def relabel(df: DataFrame, column: str, components: MaterializedTable) -> DataFrame:
    """Replace each node in ``column`` with its component label."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled_df = skew_aware_join(df, labels, column, "left")
    return labelled_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _distinct_edges(edges_df: DataFrame) -> MaterializedTable:
    canonical_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return store(canonical_df.where(F.col("a") < F.col("b")).distinct())


def _compress_paths(forest: MaterializedTable) -> MaterializedTable:
    """Apply pointer jumping until all parents are roots. Replacing parents with grandparents halves every path."""
    while True:
        non_root_nodes = forest.select(F.col("node").alias("component"))
        if not skew_aware_join(
            forest.rows, non_root_nodes, "component", "left_semi"
        ).count():
            return forest
        forest = store(relabel(forest.rows, "component", forest))
