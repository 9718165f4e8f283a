"""Write and read CSV output that round-trips losslessly in Spark and other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwash.schema import MERGED_SCHEMA
from panelwash.skew.joins import skew_aware_join, store
from panelwash.sources.scratch import checkpoint

# RFC 4180 quoting. Spark's defaults would escape with backslashes, drop NUL characters next to quotes, trim
# whitespace and split multiline fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
MAX_RECORDS_PER_FILE = 5_000_000


def write_readings(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files that have a header, no index and empty fields for nulls."""
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).csv(path)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str = MERGED_SCHEMA
) -> DataFrame:
    """Read the output of :func:`write_readings`, failing on any malformed record."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)


def read_saved_csv_in_order(
    spark: SparkSession, path: str, schema: StructType | str = MERGED_SCHEMA
) -> DataFrame:
    """Like :func:`read_saved_csv`, but add each record's 0-based ``position``, with files ordered by name.

    A single task reads each file, so row IDs are consecutive within a file and only need a per-file offset.
    This avoids shuffling the records.
    """
    csv_df = read_saved_csv(spark, path, schema)
    source_cols = {
        "file": F.col("_metadata.file_name"),
        "serial": F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint(csv_df.withColumns(source_cols))
    file_stats_df = indexed_df.groupBy("file").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    start_position = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    joined_df = skew_aware_join(
        indexed_df,
        store(
            file_stats_df.select(
                "file", (start_position - F.col("first")).alias("offset")
            )
        ),
        "file",
    )
    return joined_df.select(
        (F.col("serial") + F.col("offset")).alias("position"), *csv_df.columns
    )
