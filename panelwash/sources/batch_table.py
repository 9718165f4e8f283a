"""A file-based table with atomic, idempotent batch commits."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwash.skew.joins import (
    MaterializedTable,
    distinct_if_large,
    skew_aware_join,
    store,
)
from panelwash.skew.key_filter import BloomKeyFilter
from panelwash.sources.csv_output import CSV_OPTIONS, MAX_RECORDS_PER_FILE
from panelwash.sources.files import FileSystems, join_path
from panelwash.sources.key_ranges import (
    KeyBounds,
    ScanRegion,
    KeySetSummary,
    to_key_bounds,
    compute_file_key_bounds,
)
from panelwash.sources.scratch import materialize

MAX_PARTS = 16

# Lookups prune whole files by their key ranges, and Parquet skips pages within each file.
FILE_ROWS = 20_000_000
PAGE_ROWS = 2_000

# More scans per lookup allow finer data skipping, but the planning overhead only pays off for larger tables.
BYTES_PER_SCAN = 64 * 2**20
MAX_SCANS = 32

# Lookup keys of at least this multiple of the table's on-disk size cover so much of it that a full scan is used.
_FULL_SCAN_RATIO = 2

# Optional column that lets the writer flag inserts, so readers can exclude them from the deduplication join.
IS_NEW = "is_new"

_VERSION = "part_version"
_ATTEMPT = "part_attempt"
_KEY_RANGES_FILE = "_key_ranges.arrow"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS | {"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)},
}


@dataclass(frozen=True)
class Part:
    """A directory of data files that is invisible to readers until committed."""

    folder: str
    version: int
    schema: dict
    n_bytes: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    parts: list[Part] = field(default_factory=list)
    named_batches: list[str] = field(default_factory=list)
    numbered_batches: list[list[int]] = field(
        default_factory=list
    )  # inclusive ranges of consecutive batch IDs
    notes: dict = field(default_factory=dict)


class BatchTable:
    """A single-writer table. Each batch writes a new part directory and commits it in a small manifest file.

    With ``key``, a batch is upserted, replacing all earlier rows that have the same key; otherwise it is appended.
    Existing files are immutable, so an interrupted update is never visible to readers.

    Update cost scales with the affected data. Keyed parts are sorted by key across files and store per-file min/max
    statistics for each key column. Lookups use these to prune files and then read only the pages near the requested
    keys, which is efficient both for a few participants' full history and for all participants' most recent days.
    When the keys are too large to broadcast, a Bloom filter keeps unaffected rows out of the shuffle.
    At ``max_parts`` parts, the newest are compacted. An older part is included only once their total size reaches its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        max_parts: int | None = MAX_PARTS,
    ):
        self._spark = spark
        self._files = FileSystems(spark)
        self._key = list(key)
        self._format = file_format
        self._max_parts = max_parts
        # Spark ignores directories starting with an underscore, so reading ``path`` directly exposes no uncommitted parts.
        self._parts = join_path(path, "_parts")
        self._manifests = join_path(path, "_manifests")
        self._current = self._latest_manifest()

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._current.version

    @property
    def notes(self) -> Mapping[str, object]:
        """The metadata accumulated across all commits."""
        return self._current.notes

    def has_applied(self, *batch_ids: object) -> bool:
        """Return whether all the given batches have been committed."""
        names, numbers = _split_named_and_numbered_batches(batch_ids)
        committed_ranges = self._current.numbered_batches
        all_numbers_committed = all(
            any(start <= number <= end for start, end in committed_ranges)
            for number in numbers
        )
        return all_numbers_committed and set(names) <= set(self._current.named_batches)

    def apply(self, rows: DataFrame, *batch_ids: object, **notes: object) -> None:
        """Write and commit ``rows`` with ``notes`` as metadata, unless all the given batches are already committed."""
        if not self.has_applied(*batch_ids):
            self.commit(self.write(rows), *batch_ids, **notes)

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), is_sorted: bool = False
    ) -> Part:
        """Write an uncommitted part, the first step of :meth:`apply`. ``partition_by`` is for unkeyed, single-part tables.

        Set ``is_sorted`` to skip the shuffle for rows already in key order. Key ranges are computed from the
        written files, so setting it incorrectly slows down lookups but does not affect their results.
        """
        folder = f"{_VERSION}={self.version + 1}/{_ATTEMPT}={uuid.uuid4().hex}"
        path = join_path(self._parts, folder)
        options = _FORMAT_OPTIONS[self._format]
        if self._key:
            options = {
                "maxRecordsPerFile": FILE_ROWS,
                "parquet.page.row.count.limit": PAGE_ROWS,
            } | options
            rows = rows if is_sorted else rows.orderBy(*self._key)
        rows.write.format(self._format).options(**options).partitionBy(
            *partition_by
        ).save(path)
        n_bytes = self._files.size(path)
        if self._key:
            written_df = self._spark.read.load(
                path, self._format, rows.schema, **options
            )
            self._files.create(
                join_path(path, _KEY_RANGES_FILE),
                _serialize_table(
                    compute_file_key_bounds(written_df, self._key, n_bytes)
                ),
            )
        return Part(folder, self.version + 1, rows.schema.jsonValue(), n_bytes)

    def commit(self, part: Part, *batch_ids: object, **notes: object) -> None:
        """Commit a written part and compact the table if needed, the second step of :meth:`apply`."""
        if self.has_applied(*batch_ids):
            return
        names, numbers = _split_named_and_numbered_batches(batch_ids)
        self._publish(
            parts=[*self._current.parts, part],
            named_batches=[*self._current.named_batches, *names],
            numbered_batches=_merge_ranges(
                [*self._current.numbered_batches, *([n, n] for n in numbers)]
            ),
            notes=self._current.notes | notes,
        )
        if self._max_parts and len(self._current.parts) >= self._max_parts:
            self._merge_newest_parts()

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows that is unaffected by later commits."""
        return self._latest(self._scan(self._current.parts), self._current.parts)

    def lookup(
        self,
        rows: DataFrame | MaterializedTable,
        by: Sequence[str] = (),
        exact: bool = True,
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on the table key, or on the key prefix ``by``.

        The keys of ``rows`` are scanned eagerly to prune files, and once more if a Bloom filter is needed.
        ``exact=False`` saves a shuffle, but may also return stale or incomplete rows for other keys, which the
        caller must ignore.
        """
        candidates_df, keys = self._near(rows.select(*(by or self._key)))
        matched_df = _filter_by_keys(candidates_df, keys, exact)
        if len(self._current.parts) > 1:
            latest_version = F.max(_VERSION).over(Window.partitionBy(*self._key))
            matched_df = matched_df.withColumn("_newest", latest_version).where(
                F.col(_VERSION) == F.col("_newest")
            )
        return matched_df.drop(_VERSION, "_newest")

    def unused_folders(self) -> list[str]:
        """List part directories left by interrupted batches and older versions. Delete them only while no job is running."""
        version_folders = self._files.names(self._parts)
        active_folders = {part.folder for part in self._current.parts}
        all_folders = [
            f"{version}/{name}"
            for version in version_folders
            for name in self._files.names(join_path(self._parts, version))
        ]
        return [
            join_path(self._parts, folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    def _near(
        self, keys: DataFrame | MaterializedTable
    ) -> tuple[DataFrame, MaterializedTable]:
        """Return all row versions from the pages that may contain ``keys``, along with the keys and their size statistics."""
        parts = self._current.parts
        n_bytes = sum(part.n_bytes for part in parts)
        if isinstance(keys, MaterializedTable):
            if not keys.is_small and keys.n_bytes >= _FULL_SCAN_RATIO * n_bytes:
                return self._scan(parts), keys
            keys = keys.rows
        bounds_by_file = self._key_ranges()
        key_summary = KeySetSummary.of(
            keys, bounds_by_file, min(1 + n_bytes // BYTES_PER_SCAN, MAX_SCANS)
        )

        def scan_region(region: ScanRegion) -> DataFrame:
            pruned_df = self._scan(
                parts,
                [
                    file
                    for file, bounds in bounds_by_file.items()
                    if region.may_be_in(bounds)
                ],
            )
            return pruned_df.where(region.nearby(F.col(self._key[0])))

        return reduce(
            DataFrame.unionByName, map(scan_region, key_summary.regions)
        ), MaterializedTable(keys, key_summary.n_rows, key_summary.n_bytes)

    def _key_ranges(self) -> dict[str, KeyBounds]:
        """Map the path of each committed file, relative to the parts directory, to its key bounds."""
        bounds_by_file = {}
        for part in self._current.parts:
            file_stats = pa.ipc.open_stream(
                self._files.read_bytes(
                    join_path(self._parts, part.folder, _KEY_RANGES_FILE)
                )
            ).read_all()
            bounds_by_file.update(
                zip(
                    (
                        join_path(part.folder, name)
                        for name in file_stats["file"].to_pylist()
                    ),
                    to_key_bounds(file_stats),
                )
            )
        return bounds_by_file

    def _scan(self, parts: list[Part], files: list[str] | None = None) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"nothing has been committed to {self._manifests}")
        paths = [part.folder for part in parts] if files is None else files
        schema = (
            StructType.fromJson(parts[-1].schema)
            .add(_VERSION, "integer")
            .add(_ATTEMPT, "string")
        )
        reader = self._spark.read.format(self._format).options(
            **_FORMAT_OPTIONS[self._format], basePath=self._parts
        )
        return (
            reader.schema(schema)
            .load([join_path(self._parts, path) for path in paths])
            .drop(_ATTEMPT)
        )

    def _latest(self, rows: DataFrame, parts: list[Part]) -> DataFrame:
        """Drop rows that are superseded by a row with the same key in a later part."""
        if not self._key or len(parts) == 1:
            return rows.drop(_VERSION)
        updates_df = rows.where(F.col(_VERSION) > parts[0].version)
        if IS_NEW in rows.columns:
            updates_df = updates_df.where(~F.col(IS_NEW))
        latest_versions = store(
            updates_df.groupBy(*self._key).agg(F.max(_VERSION).alias("_newest"))
        )
        is_latest = F.isnull("_newest") | (F.col(_VERSION) >= F.col("_newest"))

        def drop_superseded(df: DataFrame) -> DataFrame:
            return (
                skew_aware_join(df, latest_versions, self._key, "left")
                .where(is_latest)
                .select(*rows.columns)
            )

        if latest_versions.is_small:
            return drop_superseded(rows).drop(_VERSION)
        updated_keys_filter = BloomKeyFilter.of(latest_versions.select(*self._key))
        return (
            updated_keys_filter.failing(rows)
            .unionByName(
                drop_superseded(materialize(updated_keys_filter.passing(rows)))
            )
            .drop(_VERSION)
        )

    def _merge_newest_parts(self) -> None:
        older_parts = self._current.parts[:-2]
        parts_to_compact = self._current.parts[-2:]
        while older_parts and older_parts[-1].n_bytes <= sum(
            part.n_bytes for part in parts_to_compact
        ):
            parts_to_compact.insert(0, older_parts.pop())
        self._publish(
            parts=[
                *older_parts,
                self.write(
                    self._latest(self._scan(parts_to_compact), parts_to_compact)
                ),
            ]
        )

    def _latest_manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so a binary search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(
                join_path(self._manifests, _manifest_name(version))
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if not (version := bisect_left(range(1, upper_bound), True, key=is_missing)):
            return _Manifest()
        manifest_data = json.loads(
            self._files.read_text(join_path(self._manifests, _manifest_name(version)))
        )
        return _Manifest(
            **manifest_data
            | {"parts": [Part(**part) for part in manifest_data["parts"]]}
        )

    def _publish(self, **changes: object) -> None:
        manifest = replace(self._current, version=self.version + 1, **changes)
        self._files.publish_text(
            self._manifests,
            _manifest_name(manifest.version),
            json.dumps(asdict(manifest)),
        )
        self._current = manifest


def _filter_by_keys(rows: DataFrame, keys: MaterializedTable, exact: bool) -> DataFrame:
    """Return the rows matching ``keys``. Hashes are type-dependent, so the Bloom filter is skipped if key types differ."""
    join_keys = keys.rows.columns
    keys = distinct_if_large(keys) if exact else keys
    if keys.is_small or rows.select(*join_keys).dtypes != keys.rows.dtypes:
        return skew_aware_join(rows, keys, join_keys, "left_semi")
    candidates_df = BloomKeyFilter.of(keys, only_for=rows).passing(rows)
    return (
        skew_aware_join(candidates_df, keys, join_keys, "left_semi")
        if exact
        else candidates_df
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _split_named_and_numbered_batches(
    batch_ids: Iterable[object],
) -> tuple[list[str], list[int]]:
    labels = [str(batch_id) for batch_id in batch_ids]
    numeric_labels = [label for label in labels if re.fullmatch("-?[0-9]+", label)]
    return [label for label in labels if label not in numeric_labels], [
        int(label) for label in numeric_labels
    ]


def _merge_ranges(ranges: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
