"""Global ranking with a distributed least-significant-digit (LSD) radix sort.

The integer sort columns are packed into one composite key, using only as many bits as their ranges require. Each pass
is a stable counting sort on one digit of that key, from least to most significant:

1. Split the rows, in their current order, into fixed-size *blocks* and build a digit histogram for each block.
2. Compute prefix sums of the counts, by digit and then by block, to get each (digit, block) bucket's global offset.
3. Set each row's new position to its bucket's offset plus the number of preceding rows in the bucket.

A bucket is never larger than a block, so hot keys do not cause skew. The sort needs no sampling and collects no input
rows to the driver. Every pass is materialized, so losing an executor only reruns tasks from the current pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.skew.joins import MaterializedTable, skew_aware_join, store

DIGIT_BITS = 12
BLOCK_ROWS = 2**22

# One field of the composite key: an unsigned value and its bit width.
KeyField = tuple[Column, int]


def with_rank(rows: DataFrame, keys: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank column, in ascending order of the integer ``keys`` with nulls last.

    The sort is stable: rows with equal keys get consecutive ranks in input order.
    """
    key = F.array(*[column.cast("long") for column in keys]).alias("key")
    keyed_df = store(
        rows.select(
            key,
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("position"),
        )
    ).rows
    digits = _split_into_digits(_build_key_fields(keyed_df, len(keys)))
    digit_offsets = _compute_digit_offsets(keyed_df, digits)
    for index, digit in enumerate(digits):
        keyed_df = store(
            _counting_sort_pass(
                keyed_df.withColumns({"place": F.lit(index), "digit": digit}),
                digit_offsets,
            )
        ).rows
    return keyed_df.select(
        F.col("row").withField(name, F.col("position") + 1).alias("row")
    ).select("row.*")


def descending(key: Column | str) -> Column:
    """Reverse a key's sort order with bitwise NOT, which unlike negation cannot overflow."""
    return F.bitwise_not(key)


def _build_key_fields(keyed_df: DataFrame, n_keys: int) -> list[KeyField]:
    """Build the fields of the composite key, least significant first."""
    keys = [F.col("key")[index] for index in reversed(range(n_keys))]
    key_stats = [
        F.struct(
            F.zeroifnull(F.min(key)), F.zeroifnull(F.max(key)), F.some(key.isNull())
        )
        for key in keys
    ]
    fields = []
    for key, (min_value, max_value, has_nulls) in zip(
        keys, keyed_df.agg(*key_stats).first()
    ):
        n_bits = (max_value - min_value).bit_length()
        unsigned = key - min_value if n_bits < 64 else key.bitwiseXOR(-(2**63))
        fields += [
            (F.zeroifnull(unsigned), n_bits),
            (key.isNull().cast("long"), 1 if has_nulls else 0),
        ]
    return fields


def _split_into_digits(fields: list[KeyField]) -> list[Column]:
    """Split the composite key into the fewest equal-width digits, least significant first. A digit may span fields."""
    total_bits = max(sum(n_bits for _, n_bits in fields), 1)
    width = math.ceil(total_bits / math.ceil(total_bits / DIGIT_BITS))

    def extract_digit(low_bit: int) -> Column:
        parts, field_start = [F.lit(0).cast("long")], 0
        for value, n_bits in fields:
            if max(field_start, low_bit) < min(field_start + n_bits, low_bit + width):
                shift = F.shiftrightunsigned if field_start <= low_bit else F.shiftleft
                parts.append(shift(value, abs(low_bit - field_start)))
            field_start += n_bits
        return reduce(Column.bitwiseOR, parts).bitwiseAND(2**width - 1)

    return [extract_digit(low_bit) for low_bit in range(0, total_bits, width)]


def _compute_digit_offsets(
    keyed_df: DataFrame, digits: list[Column]
) -> MaterializedTable:
    """For each ``place`` and ``digit``, count the rows with a smaller digit in that place. Valid for every pass."""
    counts_df = (
        keyed_df.select(F.posexplode(F.array(*digits)).alias("place", "digit"))
        .groupBy("place", "digit")
        .count()
    )
    return store(
        counts_df.select(
            "place", "digit", _exclusive_prefix_sum("place", "digit").alias("start")
        )
    )


def _counting_sort_pass(
    keyed_df: DataFrame, digit_offsets: MaterializedTable
) -> DataFrame:
    """Update each row's ``position`` with a stable sort by ``digit``. The join and the window share one shuffle."""
    bucket_cols = ["digit", "block"]
    rows = keyed_df.withColumn("block", F.expr(f"position DIV {BLOCK_ROWS}"))
    counts_df = skew_aware_join(
        rows.groupBy("place", *bucket_cols).count(), digit_offsets, ["place", "digit"]
    )
    offsets_df = counts_df.select(
        *bucket_cols,
        (F.col("start") + _exclusive_prefix_sum("digit", "block")).alias("offset"),
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_cols).orderBy("position")) - 1
    )
    joined_df = rows.join(offsets_df.hint("merge"), bucket_cols)
    return joined_df.select(
        "key", "row", (F.col("offset") + index_in_bucket).alias("position")
    )


def _exclusive_prefix_sum(partition_col: str, order: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(partition_col).orderBy(order)
    ) - F.col("count")
