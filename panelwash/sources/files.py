"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FileNameResolver = Callable[[Column], Column]

_PATHS_PER_TASK = 5_000
_SCHEME_AND_AUTHORITY_PATTERN = "^[^/]*(?://[^/]*)?"


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def make_relative_name_resolver(spark: SparkSession, source: str) -> FileNameResolver:
    """Return a function that maps a file URI to its path relative to ``source``, such as ``north/export.csv``.

    For a glob, paths start at the first segment with a wildcard. A single file resolves to its file name.
    """
    segments = filter(
        None,
        re.sub(
            _SCHEME_AND_AUTHORITY_PATTERN, "", FileSystems(spark).qualified(source)
        ).split("/"),
    )
    depth = len(
        list(
            takewhile(
                lambda segment: not re.search(r"(?<!\\)[*?\[{]", segment), segments
            )
        )
    )
    prefix_pattern = f"{_SCHEME_AND_AUTHORITY_PATTERN}(?:/[^/]+){{0,{depth}}}/"
    # Escape plus signs: url_decode treats them as spaces (form encoding), but they are literal in a URI path.
    return lambda uri: F.url_decode(
        F.replace(F.regexp_replace(uri, prefix_pattern, ""), F.lit("+"), F.lit("%2B"))
    )


def list_source_paths(source_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``path`` of every input file, including empty files that scans skip, and the file count.

    Spark's file listing is parallelized inside the JVM, so it is never copied to Python or embedded in a query plan.
    """
    spark = source_df.sparkSession
    jvm = spark.sparkContext._jvm
    scala_context = spark.sparkContext._jsc.sc()
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    paths_rdd = scala_context.parallelize(
        paths, 1 + paths.length() // _PATHS_PER_TASK, paths.elemTag()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path"), paths.length()


class FileSystems:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._jvm.org.apache.hadoop.fs

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def contains(self, folder: str, path: str) -> bool:
        """Return whether ``path`` is ``folder`` or one of its descendants."""
        return join_path(self.qualified(path), "").startswith(
            join_path(self.qualified(folder), "")
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        fs, hadoop_path = self._locate(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def size_of_matches(self, pattern: str) -> int:
        """Return the total size in bytes of all files and folders matching a path or glob."""
        fs, hadoop_path = self._locate(pattern)
        return sum(
            fs.getContentSummary(status.getPath()).getLength()
            for status in fs.globStatus(hadoop_path) or ()
        )

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(path).decode()

    def create(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, folder: str, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = join_path(folder, f"_draft-{uuid.uuid4().hex}")
        self.create(temp_path, text.encode())
        fs, temp_file = self._locate(temp_path)
        _, target_file = self._locate(join_path(folder, name))
        if fs.exists(target_file) or not fs.rename(temp_file, target_file):
            raise FileExistsError(
                f"{join_path(folder, name)} was written by another job"
            )

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
        path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Like :meth:`make_temporary_folder`, but delete the folder when the context exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
