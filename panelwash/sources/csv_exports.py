"""Parse raw CSV exports into readings, mapping columns by header name and recording why records are rejected."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelwash.functions.cells import canonical_number, has_full_key, null_if_missing
from panelwash.schema import (
    DEFAULT_NAMES,
    RAW_COLUMNS,
    ColumnNames,
    with_numeric_time_type,
)
from panelwash.sources import csv_records
from panelwash.sources.csv_records import (
    WHOLE_FILE_BYTES,
    split_fields,
    split_records,
    unquote,
)
from panelwash.sources.files import (
    FileNameResolver,
    list_source_paths,
    make_relative_name_resolver,
)
from panelwash.sources.scratch import materialize

# Records flagged ``missing_key`` are not rejected here; the merge step drops them later.
REJECTION_REASONS = ("bad_header", "too_many_fields", "bad_time")


@dataclass(frozen=True)
class ParseCounts:
    """Parse metrics: counts of headers, usable headers, accepted records and rejected records by reason."""

    n_headers: int
    n_usable_headers: int
    n_accepted: int
    n_rejected: dict[str, int]


@dataclass(frozen=True)
class CsvExports:
    """A parsed set of CSV files. ``records`` includes each header as record 0; ``files`` lists every file.

    ``file`` is the path relative to the source, so the same file name may appear in several folders. Files are
    ordered by folder and then by name, with numeric names sorted numerically (``9.csv`` before ``10.csv``). That
    number is the ``file_id``.
    """

    records: DataFrame
    files: DataFrame
    names: ColumnNames
    counts: ParseCounts
    time_type: str | None = None
    n_empty_files: int | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        names: ColumnNames = DEFAULT_NAMES,
        time_type: str | None = None,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> CsvExports:
        """Read and parse a single file, a folder (recursively) or a glob.

        Times are strings unless ``time_type`` is ``bigint`` or ``double``. In that case ``7`` equals ``7.0``, series
        are sorted numerically, and records whose time cannot be parsed as that type are rejected.
        """
        files_df = spark.read.format("binaryFile").load(
            source, recursiveFileLookup=True
        )
        resolve_name, (paths_df, n_files) = make_relative_name_resolver(
            spark, source
        ), list_source_paths(files_df)
        contents_df = csv_records.read_file_contents(
            files_df, resolve_name, whole_file_bytes
        )
        # Spark evaluates this from the sizes in its file listing and only launches a task if there is a large file.
        all_read_whole = contents_df.where("NOT is_whole").isEmpty()
        blocks_df = (
            None
            if all_read_whole
            else csv_records.read_file_blocks(
                spark, source, resolve_name, whole_file_bytes
            )
        )
        exports = cls.parse(
            contents_df,
            blocks_df,
            resolve_file_names(paths_df, resolve_name),
            names,
            time_type,
        )
        return replace(exports, n_empty_files=n_files - exports.counts.n_headers)

    @classmethod
    def parse(
        cls,
        contents_df: DataFrame,
        blocks_df: DataFrame | None,
        files_df: DataFrame,
        names: ColumnNames = DEFAULT_NAMES,
        time_type: str | None = None,
    ) -> CsvExports:
        """Parse the inputs of ``csv_records.split_records``, materializing and counting the records in one pass."""
        column_mapping = names._asdict().items()

        def parse_header(header: Column) -> Column:
            """Return the header's field count and the 1-based position of each column (0 if missing)."""
            header_names = F.transform(split_fields(header), unquote)
            positions = [
                F.array_position(header_names, source_name).cast("int").alias(name)
                for name, source_name in column_mapping
            ]
            return F.struct(F.size(header_names).alias("width"), *positions)

        header, fields = F.col("header"), F.col("fields")
        value_cols = [
            unquote(F.get(fields, header[name] - 1)).alias(name) for name in RAW_COLUMNS
        ]
        missing_cols = [
            F.when(header[name] == 0, source_name)
            for name, source_name in column_mapping
        ]
        time_col = (
            F.col("time")
            if time_type is None
            else canonical_number(F.col("time"), time_type)
        )
        records_df = (
            split_records(contents_df, blocks_df, parse_header)
            .withColumn("fields", split_fields(F.col("record")))
            .select(
                "file",
                "record_no",
                "record",
                F.concat_ws(",", *missing_cols).alias("absent_columns"),
                (F.size(fields) - header["width"]).alias("extra_fields"),
                *value_cols,
            )
            .withColumns({name: null_if_missing(name) for name in RAW_COLUMNS})
            .withColumns({"time": time_col, "has_time": F.isnotnull("time")})
            .withColumns({"file_id": _file_id(), "flaw": _parse_error()})
            .withColumn("record", F.when(F.isnotnull("flaw"), F.col("record")))
            .drop("has_time")
        )
        materialized_df, counts = _materialize_with_counts(records_df)
        return cls(materialized_df, files_df, names, counts, time_type)

    def accepted(self) -> DataFrame:
        """Return the records that map to the four raw columns. Short records are null-padded; keys may be null."""
        return self.records.where(_is_accepted()).select(
            "file", "file_id", "record_no", *RAW_COLUMNS
        )

    def readings(self) -> DataFrame:
        """Return the accepted records as raw readings, with a ``src_order`` that sorts by file and then by record."""
        file_path = F.col("file")
        file_name = F.substring_index("file", "/", -1)
        folder = F.left(file_path, F.length(file_path) - F.length(file_name))
        src_order = F.struct(
            folder.alias("folder"), "file_id", file_name.alias("name"), "record_no"
        ).alias("src_order")
        return with_numeric_time_type(
            self.accepted().select(src_order, *RAW_COLUMNS), self.time_type
        )

    def file_report(self) -> DataFrame:
        """Return one row per file with its ``status`` (``ok``, ``bad_header`` or ``empty``) and record counts."""
        absent_columns = F.col("absent_columns")
        extra_fields = F.col("extra_fields")
        conditions = {
            "n_records": F.col("record_no") > 0,
            "n_short": extra_fields < 0,
            "n_long": extra_fields > 0,
            "n_accepted": _is_accepted(),
            "n_null_key": _is_accepted() & ~has_full_key(),
        }
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        counts_df = self.records.groupBy("file", absent_columns).agg(*count_exprs)
        return self.files.join(counts_df, "file", "left").select(
            "file",
            _file_id().alias("file_id"),
            F.when(absent_columns.isNull(), "empty")
            .when(absent_columns != "", "bad_header")
            .otherwise("ok")
            .alias("status"),
            F.coalesce(absent_columns, F.lit(",".join(self.names))).alias(
                "absent_columns"
            ),
            *[F.coalesce(name, F.lit(0)).alias(name) for name in conditions],
        )

    def rejects(self, include_missing_keys: bool = False) -> DataFrame:
        """Return the rejected records with their ``reason`` and raw text.

        Includes every line of a file with a ``bad_header``, each record with ``too_many_fields`` or a ``bad_time``,
        one row with a null record per ``empty_file`` and, optionally, each record with a ``missing_key``.
        """
        reasons = (
            [*REJECTION_REASONS, "missing_key"]
            if include_missing_keys
            else [*REJECTION_REASONS]
        )
        rejected_df = self.records.where(F.col("flaw").isin(reasons))
        rejected_df = rejected_df.select(
            "file", "file_id", "record_no", F.col("flaw").alias("reason"), "record"
        )
        if self.n_empty_files == 0:
            return rejected_df
        empty_files_df = self.files.join(
            self.records.where(F.col("record_no") == 0), "file", "left_anti"
        )
        empty_files_df = empty_files_df.withColumns(
            {"file_id": _file_id(), "reason": F.lit("empty_file")}
        )
        return rejected_df.unionByName(empty_files_df, allowMissingColumns=True)

    def require_usable_file(self) -> None:
        """Raise ``ValueError`` if no file has all four columns, e.g. because the input or column names are wrong."""
        if self.counts.n_usable_headers:
            return
        headers_df = self.records.where(F.col("record_no") == 0).select(
            "absent_columns", "file"
        )
        best_match = headers_df.orderBy(F.length("absent_columns"), "file").first()
        if best_match is None:
            raise ValueError("the input holds no CSV file with a header")
        if best_match.absent_columns:
            raise ValueError(
                f"no input file is usable; {best_match.file} lacks the column(s) {best_match.absent_columns}"
            )


def read_readings(
    spark: SparkSession,
    source: str,
    names: ColumnNames = DEFAULT_NAMES,
    time_type: str | None = None,
) -> DataFrame:
    """Read raw readings from a CSV file or folder. Use :class:`CsvExports` to also inspect rejected records."""
    exports = CsvExports.read(spark, source, names, time_type)
    exports.require_usable_file()
    return exports.readings()


def resolve_file_names(
    paths_df: DataFrame, resolve_name: FileNameResolver
) -> DataFrame:
    """Resolve each ``path`` to its relative name, returned as the ``file`` column."""
    return paths_df.select(resolve_name(F.col("path")).alias("file"))


def _materialize_with_counts(records_df: DataFrame) -> tuple[DataFrame, ParseCounts]:
    is_header = F.col("record_no") == 0
    observation = Observation()
    conditions = {
        "n_headers": is_header,
        "n_usable_headers": is_header & (F.col("absent_columns") == ""),
        "n_accepted": _is_accepted(),
        **{
            reason: ~is_header & (F.col("flaw") == reason)
            for reason in REJECTION_REASONS
        },
    }
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    materialized_df = materialize(
        records_df.observe(observation, *count_exprs), compression="zstd"
    )
    metrics = dict(observation.get)
    n_rejected = {reason: metrics.pop(reason) for reason in REJECTION_REASONS}
    return materialized_df, ParseCounts(**metrics, n_rejected=n_rejected)


def _file_id() -> Column:
    # Check with a regex first: a failing try_cast throws and catches an exception, which is costly per record.
    stem = F.substring_index(F.substring_index("file", "/", -1), ".", 1)
    return F.when(stem.rlike(r"^-?\d+\z"), stem.try_cast("long"))


def _is_accepted() -> Column:
    return (F.col("record_no") > 0) & (
        F.isnull("flaw") | (F.col("flaw") == "missing_key")
    )


def _parse_error() -> Column:
    return (
        F.when(F.col("absent_columns") != "", "bad_header")
        .when(F.col("record_no") == 0, None)
        .when(F.col("extra_fields") > 0, "too_many_fields")
        .when(F.col("has_time") & F.isnull("time"), "bad_time")
        .when(~has_full_key(), "missing_key")
    )
