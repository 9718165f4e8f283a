"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from panelwash.sources.files import FileSystems, join_path
from panelwash.sources.splits import read_in_splits

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = FileSystems(spark).make_temporary_folder(
            Path(tempfile.gettempdir()).as_uri(), "panelwash"
        )
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Data written there is deleted when the application exits."""
    sc = spark.sparkContext
    if sc not in _scratch_roots:
        _scratch_roots[sc] = FileSystems(spark).make_temporary_folder(
            get_checkpoint_dir(spark), "panelwash"
        )
    return join_path(_scratch_roots[sc], f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for results that are small or re-read in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, compression: str | None = None, n_rows: int = 0
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Best for large results that later passes only partly read.

    Pass ``n_rows`` (an estimate is enough) to limit the number of rows per read task.
    """
    spark = df.sparkSession
    cleanup_stack = _cleanup_stack.get()
    if cleanup_stack is None:
        path = new_scratch_path(spark, "rows")
    else:
        path = join_path(
            cleanup_stack.enter_context(
                FileSystems(spark).temporary_folder(
                    get_checkpoint_dir(spark), "panelwash"
                )
            ),
            "rows",
        )
    df.write.parquet(path, compression=compression)
    return read_in_splits(
        spark,
        path,
        lambda reader, parquet_path: reader.schema(df.schema).parquet(parquet_path),
        n_rows,
    )


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete the data written by :func:`materialize` inside a ``with`` block or decorated function when it exits.

    Use this around work that writes its own output, so intermediates do not accumulate in a long-running application.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield
