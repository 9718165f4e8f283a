"""Tests for batch slicing, row keys, sampling and connected components."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from panelwash.llm import batches, sampling
from panelwash.llm.components import connected_components
from panelwash.llm.row_keys import filter_by_keys, row_key
from panelwash.skew.joins import store
from panelwash.sources.tables import create_small_table
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, generate_text


def test_slices_cover_all_rows_without_splitting_any():
    sizes = np.array([3, 3, 20, 0, 5, 5, 1])
    assert [(chunk.start, chunk.stop) for chunk in batches.iter_slices(sizes, 10)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
    assert (
        max(
            chunk.stop - chunk.start
            for chunk in batches.iter_slices(np.zeros(10_000, int))
        )
        == batches.SLICE_ROWS
    )


def test_filter_by_keys_distinguishes_rows_with_same_id_and_preserves_columns(
    spark, without_broadcasts
):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, None), *[(2, "a")] * 9]
    )
    excluded_keys = store(
        docs_df.where(
            "(doc_id = 1 AND text = 'a') OR text IS NULL OR doc_id = 2"
        ).select(row_key("text"))
    )
    filtered_df = filter_by_keys(docs_df, row_key("text"), excluded_keys, "left_anti")
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "_salt"),
        [(1, "b", "extra"), (None, "a", "extra")],
    )


def test_stratified_sample_is_bounded_deterministic_and_includes_rare_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20), "rare" if doc_id < 3 else "common")
        for doc_id in range(600)
    ]
    labelled_df = create_small_table(
        spark, rows, "doc_id long, text string, label string"
    )

    def draw_sample(df, limits):
        texts, labels = sampling.collect_sample(
            sampling.stratified_sample(df, ["doc_id"], F.col("label"), limits), limits
        )
        return texts.to_pylist(), Counter(labels.to_pylist())

    texts, label_counts = draw_sample(labelled_df, sampling.SampleLimits(max_rows=60))
    assert label_counts["rare"] == 3 and 15 <= len(texts) <= 60
    capped_texts, _ = draw_sample(
        labelled_df.repartition(5), sampling.SampleLimits(max_rows=60, max_bytes=1000)
    )
    assert (
        capped_texts == texts[: len(capped_texts)]
        and 700 < len("".join(capped_texts).encode()) <= 1000
    )


def test_connected_components_of_long_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((9999, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
        (9999, 1000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1100), 9999)
    ]
    assert_rows(
        connected_components(create_small_table(spark, edges, "a long, b long")).rows,
        expected,
    )
