"""Materialized intermediate tables with size statistics, and joins that handle large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from panelwash.sources.scratch import checkpoint, materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 100_000

_SAMPLED_ROWS_PER_SALT = 100
_BYTES_PER_CELL = 16

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def select(self, *columns: Column | str) -> MaterializedTable:
        """Select or alias columns, keeping the original size estimate as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def store(rows: DataFrame) -> MaterializedTable:
    """Eagerly materialize ``rows`` in the shared checkpoint directory, collecting size statistics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, F.count("*").alias("rows"), estimate_total_bytes(rows)
    )
    with _shuffle_cleanup_enabled(rows.sparkSession):
        materialized_df = materialize(observed_df, compression="zstd")
    return MaterializedTable(
        materialized_df, observation.get["rows"], observation.get["bytes"]
    )


def distinct_if_large(keys: MaterializedTable) -> MaterializedTable:
    """Deduplicate semi or anti join keys. The extra pass only pays off if they are too large to broadcast."""
    return keys if keys.is_small else store(keys.rows.distinct())


def skew_aware_join(
    rows: DataFrame,
    table: MaterializedTable,
    key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with ``table`` on ``key``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    A small table is broadcast. Otherwise ``rows`` is sampled to detect hot keys, which are salted: their rows are
    distributed across several tasks, and the matching rows of ``table`` are replicated to each. The result is the
    same either way. ``rows`` may be scanned twice, so materialize it first if it is expensive to compute.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if table.is_small:
        return rows.join(F.broadcast(table.rows), join_keys, how)
    hot_keys = _find_hot_keys(rows, join_keys)
    if not hot_keys.n_rows:
        return rows.join(table.rows.hint("merge"), join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salt_counts_df = df.withColumn("_key_hash", F.xxhash64(*join_keys)).join(
            F.broadcast(hot_keys.rows), "_key_hash", "left"
        )
        return salt_counts_df.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_n_salts", F.lit(1))
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Hashing the partition ID spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    salted_df = add_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns), n_salts)
    )
    replicated_df = add_salt(table.rows, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its estimated size is at most ``limit`` bytes.

    Larger DataFrames get a sort-merge join hint. If the other side may have hot keys, use :func:`skew_aware_join`.
    """
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, estimate_total_bytes(rows)))
    return checkpointed_df.hint(
        "broadcast" if observation.get["bytes"] <= limit else "merge"
    )


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates a DataFrame's in-memory size in bytes."""
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return F.zeroifnull(F.sum(F.lit(row_bytes))).alias("bytes")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size in bytes. Return an ``int`` rather than a Column for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        return _BYTES_PER_CELL + F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(kind, StructType):
        return _BYTES_PER_CELL + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        if isinstance(
            element_bytes := _estimate_value_bytes(value[0], kind.elementType), int
        ):
            return _BYTES_PER_CELL + element_bytes * F.zeroifnull(
                F.array_size(value)
            ).cast("long")
        total_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return _BYTES_PER_CELL + F.zeroifnull(total_bytes)
    return _BYTES_PER_CELL


def _find_hot_keys(rows: DataFrame, join_keys: list[str]) -> MaterializedTable:
    """Sample ``rows`` and return the key hash and salt count for up to ``MAX_HOT_KEYS`` hot keys."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    sample_df = rows.select(F.xxhash64(*join_keys).alias("_key_hash")).sample(
        fraction, seed=0
    )
    salt_counts_df = sample_df.groupBy("_key_hash").agg(
        F.ceil(F.count("*") / (fraction * ROWS_PER_SALT)).alias("_n_salts")
    )
    return store(
        salt_counts_df.where(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, since a materialized table no longer needs its shuffle files.

    Only a caller that found the setting disabled resets it, so concurrent threads cannot leave it enabled.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
