"""Read tables with a bounded number of rows per task, regardless of table size.

Spark splits files by size, and 128 MB of Parquet holds over ten million readings. A task that writes to a shuffle with
more than 200 partitions sorts all of its rows, which then take up ten times that size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from panelwash.session import with_session_settings
from panelwash.sources.files import FileSystems

SPLIT_ROWS = 2_000_000

# For tables up to this size, counting rows costs more than smaller splits can save.
SMALL_BYTES = 32 * 2**20

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_in_splits(
    spark: SparkSession,
    path: str,
    read_fn: Callable[
        [DataFrameReader, str], DataFrame
    ] = lambda reader, path: reader.parquet(path),
    n_rows: int | None = None,
) -> DataFrame:
    """Read ``path`` with ``read_fn``, in splits of at most roughly ``SPLIT_ROWS`` rows or one row group.

    Large tables are counted eagerly. Pass ``n_rows`` (an estimate is enough) to skip the count.
    """
    df = read_fn(spark.read, path)
    if n_rows is None:
        n_rows = (
            df.count() if FileSystems(spark).size_of_matches(path) > SMALL_BYTES else 0
        )
    n_splits = math.ceil(n_rows / SPLIT_ROWS)
    if n_splits <= int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    # A scan is split using the config of the session that created it. Starting the union from an empty DataFrame
    # keeps the caller's session for everything else.
    scan_session = with_session_settings(
        df, {_MIN_PARTITIONS_CONF: str(n_splits)}
    ).sparkSession
    return df.where("false").union(read_fn(scan_session.read, path))
