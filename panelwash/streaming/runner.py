"""Structured Streaming helpers for reading file sources and processing micro-batches with ``foreachBatch``."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from panelwash.schema import RAW_SCHEMA
from panelwash.sources.batch_table import BatchTable
from panelwash.sources.files import FileSystems, join_path
from panelwash.sources.scratch import checkpoint, discarding_intermediates

_CHECKPOINT_SUBDIR = "_progress"


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader with a large ``maxFileAge``.

    By default, Spark skips files last modified more than a week before the newest file.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream raw readings from the Parquet files that arrive in ``landing_dir``.

    Each micro-batch consumes all available files, so a delivery may spread its readings across any number of files.
    """
    return create_file_stream_reader(spark, RAW_SCHEMA).parquet(landing_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    The checkpoint is stored under ``path``, so batch ids always correspond to the tables stored there.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", join_path(path, _CHECKPOINT_SUBDIR)
    )
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    return writer.foreachBatch(discarding_intermediates()(process_batch)).start()


def list_batch_files(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of every source file in a micro-batch, including zero-byte files, which produce no rows.

    Paths are read from the stream's checkpoint to avoid listing the landing directory again.
    """
    fs = FileSystems(spark)
    checkpoint_dir = join_path(path, _CHECKPOINT_SUBDIR)

    def read_log_offset(batch: int) -> int:
        return json.loads(
            fs.read_text(join_path(checkpoint_dir, "offsets", str(batch))).splitlines()[
                -1
            ]
        )["logOffset"]

    start = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    end = read_log_offset(batch_id)
    logs = [
        join_path(checkpoint_dir, "sources", "0", f"{n}{suffix}")
        for n in range(start, end + 1)
        for suffix in ("", ".compact")
    ]
    entries_df = spark.read.schema("path string, batchId long").json(
        [log for log in logs if fs.exists(log)]
    )
    return (
        entries_df.where(F.col("batchId").between(start, end)).select("path").distinct()
    )


def validate_batch_order(batch_df: DataFrame, table: BatchTable) -> dict[str, int]:
    """Check that a micro-batch arrives in ascending ``src_order`` and return its high-water mark as commit metadata.

    Raises ``ValueError`` unless all rows come after those applied to ``table``, as the results would be incorrect.
    """
    min_order, max_order = batch_df.agg(F.min("src_order"), F.max("src_order")).first()
    if min_order is None:
        return {}
    if min_order <= table.notes.get("last_order", min_order - 1):
        raise ValueError(
            f"readings must arrive by ascending src_order, but {min_order} came after {table.notes['last_order']}; "
            "land all files of a delivery together"
        )
    return {"last_order": max_order}


def union_with_state(batch_df: DataFrame, state_table: BatchTable) -> DataFrame:
    """Union a micro-batch with the state that earlier batches stored for the same keys.

    Using a union rather than a join avoids sending all rows of a hot key to a single task.
    """
    if not state_table.version:
        return batch_df
    return batch_df.unionByName(
        checkpoint(state_table.lookup(batch_df)), allowMissingColumns=True
    )
