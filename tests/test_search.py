"""Test bucket index assignment against Python's bisect module."""

from __future__ import annotations

from bisect import bisect_right
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelwash.functions.search import MAX_INLINE_EDGES, with_bucket_index
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.plans import get_physical_plan

TEXTS = ["\U0001f600", "b", "", "a\0", "\uffff", "a", "é", "it's ${x}\\"]


@pytest.mark.parametrize("n_edges", [1, 6, MAX_INLINE_EDGES, MAX_INLINE_EDGES + 1])
def test_inline_and_subquery_edges_bucket_composite_keys_identically(spark, n_edges):
    keys = list(product(TEXTS, repeat=2))
    edges = keys[::3][:n_edges]
    edge_array = pa.array(
        [{"id": entity, "variable": variable} for entity, variable in edges]
    )
    df = create_small_table(spark, keys, "id string, variable string")
    bucketed_df = with_bucket_index(
        df, "reached", F.struct("id", "variable"), edge_array
    )
    assert ("Subquery" in get_physical_plan(bucketed_df)) == (
        n_edges > MAX_INLINE_EDGES
    )
    assert_rows(bucketed_df, [(*key, bisect_right(sorted(edges), key)) for key in keys])


def test_null_key_maps_to_bucket_zero_and_duplicate_edge_counts_twice(spark):
    df = create_small_table(spark, [(None,), ("a",), ("b",), ("z",)], "key string")
    bucketed_df = with_bucket_index(
        df, "reached", F.col("key"), pa.array(["c", "b", "b"])
    )
    assert_rows(bucketed_df, [(None, 0), ("a", 0), ("b", 2), ("z", 3)])
