"""Read and write Parquet tables, and create small DataFrames from local values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwash.schema import DEFAULT_NAMES, ColumnNames, as_readings
from panelwash.sources.files import join_path
from panelwash.sources.splits import read_in_splits


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The table stored as ``<folder>/readings.parquet``, in splits of bounded size."""
    return read_in_splits(spark, join_path(folder, "readings.parquet"))


def read_parquet_readings(
    spark: SparkSession, path: str, names: ColumnNames = DEFAULT_NAMES
) -> DataFrame:
    """Read raw readings from Parquet. A missing ``src_order`` column is derived from the file path and row index."""
    return as_readings(read_in_splits(spark, path, _read_with_src_order), names)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows. Using Arrow embeds them in the query plan, so the planner knows the size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _read_with_src_order(reader: DataFrameReader, path: str) -> DataFrame:
    df = reader.parquet(path)
    if "src_order" in df.columns:
        return df
    return df.withColumn(
        "src_order", F.struct("_metadata.file_path", "_metadata.row_index")
    )
