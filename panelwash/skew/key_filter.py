"""A Bloom filter that prefilters a large table without a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.skew.joins import MaterializedTable, store

# Number of 64-bit words per block. Each key sets one bit in every word of its block.
_WORDS_PER_BLOCK = 4
_BIT_INDEX_WIDTH = 6

# The false positive rate is about 0.3% at the target load and about 9% at the maximum load.
_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 48

# Caps the broadcast size. Must be a power of two.
MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class BloomKeyFilter:
    """A blocked Bloom filter stored as a DataFrame. False positives are possible, but false negatives are not."""

    key: list[str]
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: MaterializedTable, only_for: DataFrame | None = None
    ) -> BloomKeyFilter:
        """Build a filter from ``keys``. The DataFrames to filter must have the same key columns and types.

        If ``only_for`` is given and the keys exceed the maximum filter capacity, they are first restricted to those
        present in that DataFrame. This shuffles one hash per key instead of full rows.
        """
        key_columns = keys.rows.columns
        n_keys = keys.n_rows
        key_hash = F.xxhash64(*key_columns).alias("hash")
        hashes_df = keys.rows.select(key_hash)
        if only_for is not None and n_keys > MAX_BLOCKS * _MAX_KEYS_PER_BLOCK:
            common_hashes = store(
                only_for.select(key_hash)
                .distinct()
                .join(hashes_df.distinct().hint("merge"), "hash")
            )
            hashes_df = common_hashes.rows
            n_keys = common_hashes.n_rows
        n_blocks = min(1 << (n_keys // _KEYS_PER_BLOCK).bit_length(), MAX_BLOCKS)
        word_aggs = [
            F.bit_or(_bit_mask(F.col("hash"), word_index)).alias(f"_word_{word_index}")
            for word_index in range(_WORDS_PER_BLOCK)
        ]
        blocks_df = hashes_df.groupBy(
            _block(F.col("hash"), n_blocks).alias("_block")
        ).agg(*word_aggs)
        return cls(key_columns, store(blocks_df).rows, n_blocks)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set, including false positives."""
        return self._join(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose key is definitely not in the key set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(*self.key)
        bit_checks = [
            F.col(f"_word_{word_index}").bitwiseAND(_bit_mask(key_hash, word_index))
            != 0
            for word_index in range(_WORDS_PER_BLOCK)
        ]
        return df.join(
            F.broadcast(self.blocks),
            [_block(key_hash, self.n_blocks) == F.col("_block"), *bit_checks],
            how,
        )


def _block(key_hash: Column, n_blocks: int) -> Column:
    return F.shiftright(key_hash, _WORDS_PER_BLOCK * _BIT_INDEX_WIDTH).bitwiseAND(
        n_blocks - 1
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = F.shiftright(key_hash, word_index * _BIT_INDEX_WIDTH).bitwiseAND(
        2**_BIT_INDEX_WIDTH - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
