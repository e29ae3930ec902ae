"""Merge-on-read tables that support upserts without rewriting existing data files.

Each batch is appended, and the keys of the rows it replaces are written to a tombstone table.
Affected partitions are anti-joined with the tombstones on read. The cost of a merge therefore
scales with the batch size, and the rewrite deferred by many merges happens once, at compaction.
"""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from starworks.functions.text import quoted
from starworks.operators.sieve import split_candidate_matches
from starworks.sources.tables import TARGET_FILE_BYTES, CommitMarker, Snapshot, Table

# Spark automatically broadcasts a tombstone table of this size.
_FEW_KEYS_BYTES = 128 * 1024


class MergedTable(Table):
    """A merge-on-read table that tracks replaced keys in a tombstone table."""

    packed = True

    @cached_property
    def replaced(self) -> Table:
        """The tombstone table: keys whose rows from versions before ``_before`` are deleted."""
        return Table(
            self.spark, f"{self.path}/_replaced", None, self.partition_by, self.packed
        )

    def _open(self, version: int) -> MergedSnapshot:
        return MergedSnapshot(**vars(super()._open(version)))

    def unused_folders(self, oldest_version: int) -> list[str]:
        """Return the data and tombstone folders referenced only before ``oldest_version``."""
        tombstone_version = self._open(oldest_version).counters.get("replaced", 0)
        return super().unused_folders(oldest_version) + self.replaced.unused_folders(
            tombstone_version
        )


class MergedSnapshot(Snapshot):
    """A table snapshot whose ``replaced`` counter holds the tombstone table's version, if any."""

    def _side(self) -> Snapshot | None:
        version = self.counters.get("replaced")
        return self.table.replaced.snapshot(version) if version else None

    def _keys(self, tombstones: Snapshot) -> list[str]:
        return sorted(
            set(tombstones.schema.names) - {"_before", self.table.partition_by}
        )

    def _is_replaced(self, tombstones: Snapshot) -> str:
        conditions = (
            f"stored.{key} = replaced.{key}"
            for key in map(quoted, self._keys(tombstones))
        )
        return " AND ".join([*conditions, "stored._version < replaced._before"])

    def _divided(self, tombstones: Snapshot) -> tuple[Snapshot, Snapshot]:
        """Split this version into two plain snapshots: partitions with and without tombstones."""

        def get_partition(folder: str) -> tuple[str, ...]:
            return tuple(folder.split("/")[2:])

        tombstoned, base = set(map(get_partition, tombstones.folders)), Snapshot(
            **vars(self)
        )
        affected = tuple(
            folder for folder in self.folders if get_partition(folder) in tombstoned
        )
        unaffected = tuple(
            folder for folder in self.folders if get_partition(folder) not in tombstoned
        )
        return tuple(
            dataclasses.replace(base, folders=group) for group in (affected, unaffected)
        )

    def _survivors(self, affected: Snapshot, tombstones: Snapshot) -> DataFrame:
        stored_df = self._scan(self.table.spark.read, affected.folders)
        tombstones_df = tombstones.read().alias("replaced")
        is_replaced = expr(self._is_replaced(tombstones))

        def apply_tombstones(rows: DataFrame) -> DataFrame:
            return self._columns(
                rows.alias("stored").join(tombstones_df, is_replaced, "left_anti")
            )

        if (
            sum(
                tombstones.table.folder.usage(name).bytes for name in tombstones.folders
            )
            <= _FEW_KEYS_BYTES
        ):
            return apply_tombstones(stored_df)
        candidates_df, unmatched_df = split_candidate_matches(
            stored_df, tombstones_df, self._keys(tombstones)
        )
        return self._columns(unmatched_df).union(apply_tombstones(candidates_df))

    def read(self) -> DataFrame:
        """Read the rows that have not been replaced."""
        tombstones = self._side()
        if tombstones is None:
            return super().read()
        affected, unaffected = self._divided(tombstones)
        live_df = self._survivors(affected, tombstones)
        return live_df.union(unaffected.read()) if unaffected.folders else live_df

    def as_sql(self, name: str) -> str:
        """Return a SQL relation over the rows that have not been replaced."""
        tombstones = self._side()
        if tombstones is None:
            return super().as_sql(name)
        affected_sql, unaffected_sql, tombstones_sql = (
            part.as_sql(name) for part in (*self._divided(tombstones), tombstones)
        )
        live_sql = f"{affected_sql} stored ANTI JOIN {tombstones_sql} replaced ON {self._is_replaced(tombstones)}"
        return f"(SELECT * FROM {live_sql} UNION ALL {unaffected_sql})"

    def stream_appends(self, start_version: int, max_files_per_batch: int) -> DataFrame:
        """Stream the rows of ``start_version``, then all later inserts and updates."""
        if self.table._open(start_version).counters.get("replaced"):
            raise ValueError(
                f"Compact {self.table.path} before a new reader follows it."
            )
        return super().stream_appends(start_version, max_files_per_batch)

    def replace(
        self,
        delete_keys_df: DataFrame,
        rows: DataFrame,
        mark: CommitMarker | None = None,
        tally: Observation | None = None,
        **counters: int,
    ) -> MergedSnapshot:
        """Delete all rows matching ``delete_keys_df`` and append ``rows`` in a single version.

        ``delete_keys_df`` must contain the key columns and the existing rows' partition values.
        """
        if self.has_applied(mark):
            return self
        if self.folders and not delete_keys_df.isEmpty():
            tombstones_df = delete_keys_df.withColumn("_before", lit(self.version + 1))
            active = self._side()
            latest = self.table.replaced.snapshot()
            if active == latest:
                committed = latest.append(tombstones_df)
            else:
                # The latest version's extra tombstones were compacted or left by a failed merge.
                committed = latest.overwrite(
                    tombstones_df.unionByName(active.read())
                    if active
                    else tombstones_df
                )
            counters["replaced"] = committed.version
        return self.append(rows, mark, tally, **counters)

    def overwrite(
        self, rows: DataFrame, mark: CommitMarker | None = None, **counters: int
    ) -> Snapshot:
        """Replace all rows."""
        return super().overwrite(rows, mark, **counters, replaced=0)

    def fold(self) -> MergedSnapshot:
        """Rewrite partitions to purge replaced rows, so reads no longer need the anti join."""
        tombstones = self._side()
        if tombstones is None:
            return self
        affected, unaffected = self._divided(tombstones)
        return self.rewrite(
            self._survivors(affected, tombstones), unaffected.folders, replaced=0
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
        """Purge replaced rows and compact small files."""
        return Snapshot.compact(self.fold(), file_bytes)
