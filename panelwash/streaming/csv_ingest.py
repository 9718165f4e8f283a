"""Incrementally ingest CSV exports from a landing folder into a table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelwash.operators.selection import parse_keyed_readings
from panelwash.schema import MERGED_COLUMNS, MERGED_SCHEMA
from panelwash.sources.batch_table import BatchTable
from panelwash.sources.csv_exports import CsvExports, resolve_file_names
from panelwash.sources.csv_records import read_file_blocks, read_file_contents
from panelwash.sources.files import (
    FileNameResolver,
    join_path,
    make_relative_name_resolver,
)
from panelwash.sources.scratch import checkpoint
from panelwash.sources.tables import create_small_table
from panelwash.streaming.runner import (
    create_file_stream_reader,
    list_batch_files,
    start_foreach_batch,
)

# Files are parsed independently, so micro-batch boundaries do not affect the results.
MAX_FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_csv_ingest(
    spark: SparkSession,
    folder: str,
    path: str,
    every: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append valid records with a full key to ``<path>/readings`` exactly once, and the rest to ``<path>/quarantine``.

    Files must be placed in ``folder`` or its subfolders atomically, for example by renaming.
    """
    resolve_name = make_relative_name_resolver(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table = BatchTable(batch_df.sparkSession, join_path(path, "readings"))
        quarantine_table = BatchTable(
            batch_df.sparkSession, join_path(path, "quarantine")
        )
        if quarantine_table.has_applied(batch_id):
            return
        batch_df = checkpoint(batch_df)
        files_df = resolve_file_names(
            list_batch_files(batch_df.sparkSession, path, batch_id), resolve_name
        )
        exports = CsvExports.parse(
            batch_df, _read_large_file_blocks(batch_df, resolve_name), files_df
        )
        valid_df = parse_keyed_readings(exports.accepted())
        readings_table.apply(
            valid_df.select("file", "file_id", "record_no", *MERGED_COLUMNS), batch_id
        )
        quarantine_table.apply(exports.rejects(include_missing_keys=True), batch_id)

    reader = create_file_stream_reader(spark, _FILE_SCHEMA).options(
        maxFilesPerTrigger=max_files, recursiveFileLookup=True
    )
    return start_foreach_batch(
        read_file_contents(reader.format("binaryFile").load(folder), resolve_name),
        path,
        process_batch,
        every,
    )


def _read_large_file_blocks(
    batch_df: DataFrame, resolve_name: FileNameResolver
) -> DataFrame | None:
    """Read the micro-batch's large or compressed files as blocks. At most ``max_files`` paths are collected."""
    large_files = batch_df.where("NOT is_whole").select("path").collect()
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in large_files
    ]
    return (
        read_file_blocks(batch_df.sparkSession, escaped_paths, resolve_name)
        if large_files
        else None
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Return all readings ingested so far."""
    table = BatchTable(spark, join_path(path, "readings"))
    if not table.version:
        return create_small_table(
            spark, [], f"file string, file_id bigint, record_no bigint, {MERGED_SCHEMA}"
        )
    return table.read()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Return all quarantined files and records with their rejection reasons."""
    return BatchTable(spark, join_path(path, "quarantine")).read()
