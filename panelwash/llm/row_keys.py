"""Hash-based row keys for identifying documents and filtering them against results that omit the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.skew.joins import MaterializedTable, skew_aware_join


def row_key(*content_cols: str) -> Column:
    """Build a row key from hashes of ``doc_id`` and ``content_cols``, so that ids may be null or duplicated."""
    hash_inputs = [
        part for name in content_cols for part in (F.col(name).isNull(), F.col(name))
    ]
    return F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64(*hash_inputs).alias("content")
    ).alias("row_key")


def filter_by_keys(
    docs_df: DataFrame, key: Column, keys: MaterializedTable, how: str
) -> DataFrame:
    """Keep the rows of ``docs_df`` whose :func:`row_key` is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    keyed_df = docs_df.select(key, F.struct("*").alias("document"))
    return skew_aware_join(keyed_df, keys.select("row_key"), "row_key", how).select(
        "document.*"
    )
