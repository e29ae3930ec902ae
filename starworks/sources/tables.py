"""Versioned Parquet tables with atomic writes.

Spark cannot overwrite a Parquet folder it is reading, and a failed overwrite leaves partial data.
Each write therefore goes to a staging folder, which a single rename commits as the next version::

    fact_orders/
        _version=1/_write=append/year=2023/part-....parquet
        _version=2/_write=rewrite/year=2024/part-....parquet
        _version=2/_contents.json    manifest: schema, active folders, committed source offsets

Data files are immutable, so readers keep a consistent snapshot during concurrent loads.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starworks.functions.text import quoted
from starworks.schemas import to_storage_schema, widened
from starworks.sources import catalog
from starworks.sources.folders import Folder, literal_path

_log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Parquet v2 delta-encodes increasing values such as IDs and timestamps.
# Order IDs repeat just often enough to be dictionary-encoded instead, which takes more space.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#order_id": "false",
}

_MANIFEST_FILE = "_contents.json"
_APPEND = "_write=append"
_REWRITE = "_write=rewrite"
_LAYOUT = [StructField("_version", IntegerType()), StructField("_write", StringType())]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after the snapshot that this write was based on."""


class CommitMarker(NamedTuple):
    """An offset in a sequential source, such as a streaming batch ID or a delivery number.

    The marker is committed with the write that applied it. Repeating the write is a no-op, which
    makes retries idempotent.
    """

    source: str
    position: int


class Table:
    """A versioned Parquet table with an optional integer partition column and catalog name.

    A ``packed`` table is written with ``COMPACT_PARQUET_OPTIONS``; others use session defaults.
    """

    packed = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        partition_by: str | None = None,
        packed: bool | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.name = name
        self.partition_by = partition_by
        self.packed = self.packed if packed is None else packed

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given or latest version. Version 0 is the table before its first write."""
        entries = (name.partition("=") for name in self.folder.children())
        versions = (int(value) for key, _, value in entries if key == "_version")
        latest = self._open(max(versions, default=0))
        if version is None or version == latest.version:
            return latest
        latest.require_readable(version)
        return self._open(version)

    def _open(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self, 0, StructType(), (), {})
        manifest = json.loads(
            self.folder.read_text(f"_version={version}/{_MANIFEST_FILE}")
        )
        table_type = manifest.get("kind", "Table")
        partition_by = manifest["partition_by"]
        if (table_type, partition_by) != (type(self).__name__, self.partition_by):
            raise ValueError(
                f"Open {self.path} as a {table_type} with {partition_by=}."
            )
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            self, version, schema, tuple(manifest["folders"]), manifest["counters"]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        return self.snapshot(version).read()

    def create(self, schema: StructType) -> Snapshot:
        """Create an empty table if it does not exist."""
        snapshot = self.snapshot()
        return (
            snapshot
            if snapshot.exists
            else replace(snapshot, schema=to_storage_schema(schema)).note()
        )

    def overwrite(self, rows: DataFrame, mark: CommitMarker | None = None) -> Snapshot:
        """Replace all rows of the latest version."""
        return self.snapshot().overwrite(rows, mark)

    def append(self, rows: DataFrame, mark: CommitMarker | None = None) -> Snapshot:
        """Append rows to the latest version."""
        return self.snapshot().append(rows, mark)

    def unused_folders(self, oldest_version: int) -> list[str]:
        """Return the data folders referenced only by versions before ``oldest_version``."""
        historical = {
            name
            for version in range(oldest_version)
            for name in self._open(version).folders
        }
        unused = historical - set(self._open(oldest_version).folders)
        return sorted(
            f"{self.path}/{name}" for name in unused if self.folder.exists(name)
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Writes based on it fail unless it is still the latest version.

    ``counters`` holds commit markers and other integer metadata committed with the data. Values
    carry over to later versions until a write updates them. Setting ``readable_from`` expires all
    versions before that one.
    """

    table: Table
    version: int
    schema: StructType
    folders: tuple[str, ...]
    counters: Mapping[str, int]

    @property
    def exists(self) -> bool:
        """Whether the table has been written or created."""
        return self.version > 0

    def has_applied(self, mark: CommitMarker | None) -> bool:
        """Return whether the marker's offset, or a later one from its source, is committed."""
        return mark is not None and self.counters.get(mark.source, -1) >= mark.position

    def require_readable(self, version: int) -> None:
        """Raise ``FileNotFoundError`` if the given version has expired."""
        if version < self.counters.get("readable_from", 0):
            raise FileNotFoundError(
                f"Version {version} of {self.table.path} has been withdrawn."
            )

    def read(self) -> DataFrame:
        """Read this version's rows."""
        return self._read(self.folders)

    def appended_folders(self, after_version: int) -> list[str]:
        """Return the folders written by appends after ``after_version``."""
        folders = []
        for version in range(after_version + 1, self.version + 1):
            for folder in self.table._open(version).folders:
                if folder.startswith(f"_version={version}/{_APPEND}"):
                    self.require_readable(version)
                    folders.append(folder)
        return folders

    def read_appended(self, after_version: int) -> DataFrame:
        """Read the rows appended after ``after_version``, even if they were compacted later."""
        return self._read(self.appended_folders(after_version))

    def pending_for(self, target: Snapshot) -> tuple[DataFrame, CommitMarker]:
        """Return the rows that ``target`` has not yet processed, and the marker to commit.

        The initial load returns all current rows; incremental loads return only appended rows.
        """
        mark = CommitMarker("upstream_version", self.version)
        applied_version = target.counters.get(mark.source)
        if applied_version is None:
            return self.read(), mark
        folders = self.appended_folders(applied_version)
        return self._read(folders), (
            mark if folders else CommitMarker(mark.source, applied_version)
        )

    def stream_appends(self, start_version: int, max_files_per_batch: int) -> DataFrame:
        """Stream the rows of ``start_version`` and all later appends, skipping rewrites.

        A consumer's start version must never change; ``streaming.batches.following`` ensures this.
        """
        initial_folders = self.table._open(start_version).folders
        patterns = [
            f"_version=*/{_APPEND}",
            *(name for name in initial_folders if _APPEND not in name),
        ]
        reader = self.table.spark.readStream.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
        )
        stream_df = self._scan(reader, [f"{{{','.join(patterns)}}}"])
        return self._columns(
            stream_df.filter(
                f"_version > {start_version} OR {catalog.build_partition_predicate(initial_folders)}"
            )
        )

    def missed_restatement(self, *sources: Snapshot) -> CommitMarker | None:
        """Return the marker for an unprocessed :meth:`restate` of the sources, if there is one."""
        mark = CommitMarker(
            "upstream_restated",
            sum(source.counters.get("restated", 0) for source in sources),
        )
        return mark if mark.position and not self.has_applied(mark) else None

    def overwrite(
        self, rows: DataFrame, mark: CommitMarker | None = None, **counters: int
    ) -> Snapshot:
        """Replace all rows. The change does not propagate to downstream consumers of appends."""
        return self._write(rows, _REWRITE, [], mark, counters)

    def restate(
        self, rows: DataFrame, mark: CommitMarker | None = None, **counters: int
    ) -> Snapshot:
        """Replace all rows and signal to downstream tables that their data is stale."""
        return self.overwrite(rows, mark, restated=self.version, **counters)

    def append(
        self,
        rows: DataFrame,
        mark: CommitMarker | None = None,
        tally: Observation | None = None,
        **counters: int,
    ) -> Snapshot:
        """Append rows with schema evolution: new columns and wider types apply to older rows too.

        Metrics observed by ``tally`` during the write are added to the counters of the same name.
        """
        return self._write(rows, _APPEND, self.folders, mark, counters, tally)

    def rewrite(
        self, rows: DataFrame, retained_folders: Collection[str], **counters: int
    ) -> Snapshot:
        """Replace all data outside ``retained_folders`` with ``rows``."""
        return self._write(rows, _REWRITE, retained_folders, None, counters)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
        """Compact small files into files of about ``file_bytes``, without a shuffle.

        Folders whose average file size is at least a quarter of the target are skipped.
        """
        usages = {folder: self.table.folder.usage(folder) for folder in self.folders}
        threshold = file_bytes / 4
        to_compact = {
            name: usage
            for name, usage in usages.items()
            if usage.bytes < usage.files * threshold
        }
        num_files = math.ceil(
            sum(usage.bytes for usage in to_compact.values()) / file_bytes
        )
        if num_files >= sum(usage.files for usage in to_compact.values()):
            return self
        compacted_df = self._read(to_compact).coalesce(num_files)
        return self.rewrite(
            compacted_df, [name for name in usages if name not in to_compact]
        )

    def note(self, mark: CommitMarker | None = None, **counters: int) -> Snapshot:
        """Commit a metadata-only version that records a marker or counters."""
        if self.has_applied(mark):
            return self
        with self.table.folder.draft() as staging_dir:
            return replace(self, counters={**self.counters, **counters})._publish(
                staging_dir, mark
            )

    def register(self) -> None:
        """Point the table's catalog view at this version, if the table is named."""
        table = self.table
        if table.name and self.exists:
            catalog.create_or_update_view(
                table.spark, table.name, self.schema.names, self.as_sql(table.name)
            )

    def as_sql(self, name: str) -> str:
        """Register an external table for ``name`` and return a SQL relation for this version."""
        table = self.table
        schema = StructType([*self.schema, *_LAYOUT])
        partition_columns = [field.name for field in _LAYOUT]
        partition_columns += [table.partition_by] if table.partition_by else []
        external_table = catalog.register_external_table(
            table.spark, name, table.path, schema, partition_columns
        )
        return catalog.build_partition_relation(
            table.spark, external_table, self.folders
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, folders: Collection[str]
    ) -> DataFrame:
        """Read folders, including the partition columns encoded in their paths."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self.table.path}.")
        schema = StructType([*self.schema, *_LAYOUT])
        if not folders:
            # limit(0) tells the optimizer that the relation is empty.
            return self.table.spark.createDataFrame([], schema).limit(0)
        paths = [f"{literal_path(self.table.path)}/{folder}" for folder in folders]
        return reader.schema(schema).option("basePath", self.table.path).parquet(*paths)

    def _read(self, folders: Collection[str]) -> DataFrame:
        return self._columns(self._scan(self.table.spark.read, folders))

    def _columns(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(quoted, self.schema.names))

    def _write(
        self,
        rows: DataFrame,
        write_mode: str,
        retained_folders: Collection[str],
        mark: CommitMarker | None,
        counters: Mapping[str, int],
        tally: Observation | None = None,
    ) -> Snapshot:
        if self.has_applied(mark):
            return self
        table = self.table
        schema = to_storage_schema(rows.schema)
        if retained_folders and set(widened(self.schema, schema)) != set(schema):
            raise ValueError(
                f"Cannot add {schema.simpleString()} to {self.schema.simpleString()}."
            )

        data_dir = write_mode if self.exists else _APPEND
        with table.folder.draft() as staging_dir:
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer = (
                writer.options(**COMPACT_PARQUET_OPTIONS) if table.packed else writer
            )
            writer.parquet(
                f"{table.path}/{staging_dir}/{data_dir}", partitionBy=table.partition_by
            )
            new_folders = [data_dir]
            if table.partition_by:
                children = table.folder.children(f"{staging_dir}/{data_dir}")
                new_folders = [f"{data_dir}/{name}" for name in children if "=" in name]
            folders = (
                *retained_folders,
                *(f"_version={self.version + 1}/{name}" for name in new_folders),
            )
            counters = {**self.counters, **counters}
            for name, count in (tally.get if tally else {}).items():
                counters[name] = counters.get(name, 0) + count
            updated = replace(self, schema=schema, folders=folders, counters=counters)
            return updated._publish(staging_dir, mark)

    def _publish(self, staging_dir: str, mark: CommitMarker | None) -> Snapshot:
        """Write the manifest to the staging folder and commit that folder as the next version."""
        counters = {**self.counters, **dict([mark] if mark else [])}
        published = replace(self, version=self.version + 1, counters=counters)
        manifest = {
            "kind": type(self.table).__name__,
            "schema": self.schema.jsonValue(),
            "partition_by": self.table.partition_by,
            "folders": self.folders,
            "counters": counters,
        }
        self.table.folder.write_text(
            f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )
        if not self.table.folder.claim(staging_dir, f"_version={published.version}"):
            raise ConcurrentWriteError(
                f"Version {published.version} of {self.table.path} is taken; run the job again."
            )
        _log.info(
            "Wrote version %d of %s",
            published.version,
            self.table.name or self.table.path,
        )
        published.register()
        return published
