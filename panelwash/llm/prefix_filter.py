"""Split large candidate groups using exact length, prefix and positional filters (Xiao et al., 2008).

Pages generated from one template share MinHash bands without being near duplicates, and comparing all pairs is
quadratic. Instead, each set's shingles are ordered by ascending document frequency among the candidates. All other
shingles that two sets share come after the first shared one, so the number of shingles from that position onward
bounds their overlap, and therefore the size of any matching set. A page whose prefix contains only shingles unique
to it has no candidates at all. The filters produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwash.llm import batches, odd_sketches
from panelwash.llm.odd_sketches import SimilarityConfig
from panelwash.skew.joins import skew_aware_join, store


def assign_prefix_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` to buckets by its ``text``, so that every near-duplicate pair shares at least one bucket.

    Each output row has a ``node``, a ``bucket`` and the bucket's ``leader``, the node with the smallest shingle set.
    For pages from one template, every node remaining in a bucket is similar to its leader.
    """
    shingles = store(_explode_shingles(texts, similarity.shingle_words)).rows
    shared_shingles = skew_aware_join(
        shingles,
        store(shingles.groupBy("bucket").count().where(F.col("count") > 1)),
        "bucket",
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), F.desc("bucket"))
    )

    # Sets of sizes m and n are similar when (100 + percent) * overlap >= percent * (m + n).
    size = F.col("size")
    max_match_size = F.col("largest_partner")
    percent = similarity.percent
    prefixes = store(
        shared_shingles.withColumn("n_left", suffix_length.cast("long"))
        .where(100 * F.col("n_left") >= percent * size)
        .select(
            "bucket",
            "node",
            size,
            F.expr(f"n_left * {100 + percent} DIV {percent} - size AS largest_partner"),
        )
    ).rows
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.min(F.struct(size, "node")).alias("smallest"),
        F.max(max_match_size).alias("largest_wanted"),
        (F.some(max_match_size >= size) & (F.count("*") > 1)).alias("may_link"),
    )
    members = skew_aware_join(prefixes, store(bucket_stats.where("may_link")), "bucket")
    candidates = members.where(
        (max_match_size >= F.col("smallest.size")) & (size <= F.col("largest_wanted"))
    )
    return store(
        candidates.select("bucket", "node", F.col("smallest.node").alias("leader"))
    ).rows


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per ``node`` and distinct shingle hash (``bucket``), with the ``size`` of the node's set."""

    def explode_partition(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in task_batches:
            for row_slice in batches.iter_text_slices(batch["text"]):
                hashes, offsets = odd_sketches.shingle_sets(
                    batch["text"][row_slice], shingle_words
                )
                row_indices = batches.offsets_to_row_indices(offsets)
                columns = [
                    batch["node"][row_slice].take(row_indices),
                    hashes.view(np.int64),
                    np.diff(offsets)[row_indices],
                ]
                yield pa.record_batch(columns, ["node", "bucket", "size"])

    return texts.select("node", "text").mapInArrow(
        explode_partition, "node long, bucket long, size long"
    )
