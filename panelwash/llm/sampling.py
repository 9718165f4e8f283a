"""Deterministic, size-limited samples of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm.batches import sanitize_text
from panelwash.skew.joins import skew_aware_join, store


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample's document count and total text bytes. Documents are never truncated."""

    max_rows: int = 4000
    max_bytes: int = 16 * 2**20


def stratified_sample(
    df: DataFrame, key_cols: list[str], stratum: Column, limits: SampleLimits
) -> DataFrame:
    """Sample about ``limits.max_rows`` rows, split equally across strata, and add a pseudorandom ``rank``.

    Sampling is based on a hash of ``key_cols``, so it is independent of partitioning. A stratum smaller than its
    quota is included in full.
    """
    df = df.withColumn("stratum", stratum)
    stratum_sizes = store(df.groupBy("stratum").agg(F.count("*").alias("stratum_size")))
    uniform = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2**53
    ranked_df = skew_aware_join(df, stratum_sizes, "stratum").withColumn(
        "rank", uniform * F.col("stratum_size")
    )
    return ranked_df.where(F.col("rank") * stratum_sizes.n_rows < limits.max_rows).drop(
        "stratum", "stratum_size"
    )


def collect_sample(
    sampled_df: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, pa.Array]:
    """Deduplicate the sampled rows and collect their ``text`` and ``label`` in ``rank`` order, up to ``limits``."""
    candidates_df = sampled_df.select(
        "rank", "label", sanitize_text("text").alias("text")
    ).distinct()
    sized_df = candidates_df.withColumn("bytes", F.octet_length("text")).where(
        F.col("bytes") <= limits.max_bytes
    )
    ordered_df = store(sized_df).rows.orderBy("rank", "label")
    metadata = (
        ordered_df.select("rank", "label", "bytes").limit(limits.max_rows).toArrow()
    )
    n_selected = int(
        np.count_nonzero(
            np.cumsum(metadata["bytes"].to_numpy(), dtype=np.int64) <= limits.max_bytes
        )
    )
    max_rank = metadata["rank"][n_selected - 1].as_py() if n_selected else -1.0
    sample = ordered_df.where(F.col("rank") <= max_rank).limit(n_selected).toArrow()
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()
