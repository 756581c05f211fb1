"""Append, snapshot and merge tables for job output.

All use plain Parquet, JSON Lines or text files, and writes never delete earlier files. Writes with
a load id are idempotent: they are skipped and return False if that id is already committed.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.operators.joins import broadcast_if_small, prefilter_history
from tickertone.sources.commits import Commits, parse_load_id, parse_commit_number
from tickertone.sources.files import Folder

MAX_SLICES = 4096
NOTES_FILE = "_notes.json"
SLICES_FILE = "_slices.json"


@dataclass(frozen=True)
class _Table:
    folder: Folder
    schema: str
    file_format: str = "parquet"
    partition_by: str | None = None

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _read(self, *folders: Folder) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._struct
            ]
            return spark.range(1).select(nulls).limit(0)
        reader = (
            spark.read.schema(self.schema)
            .format(self.file_format)
            .option("mode", "FAILFAST")
        )
        reader = reader.option("basePath", self.folder.path)
        return reader.load([folder.path for folder in folders]).select(
            self._struct.names
        )

    def _write(self, df: DataFrame, folder: Folder, partition_by: str | None) -> None:
        partition_columns = [partition_by] if partition_by else []
        writer = df.select(*dict.fromkeys(self._struct.names + partition_columns)).write
        writer = writer.format(self.file_format).option("ignoreNullFields", False)
        writer.partitionBy(partition_columns).save(folder.path)


@dataclass(frozen=True)
class AppendTable(_Table):
    """An append-only table, committed load by load. Any Spark reader can read its folder directly."""

    @cached_property
    def loads(self) -> Commits:
        return Commits(self.folder, "load")

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        where: Column | bool = True,
        **tracked: Column,
    ) -> bool:
        """Append the rows matching `where` as one load.

        The maximum of each `tracked` expression, computed before filtering, is saved for `highest`.
        """
        if self.loads.has(load_id):
            return False
        max_values = self.highest()
        observation = Observation()
        if tracked:
            df = df.observe(
                observation, *(F.max(tracked[name]).alias(name) for name in tracked)
            )
        with self.loads.add(load_id) as staging:
            self._write(df.filter(F.lit(where)), staging, self.partition_by)
            for name in tracked:
                if (value := observation.get[name]) is not None:
                    max_values[name] = max(value, max_values.get(name, value))
            if max_values:
                staging.write_json(NOTES_FILE, max_values)
        return True

    def highest(self) -> dict[str, int]:
        """Return the high-water mark of each tracked expression, reading only commit metadata."""
        return _read_notes(self.loads.latest()) or {}

    def append_missing(
        self, df: DataFrame, *key: str, load_id: str | None = None
    ) -> None:
        """Append the rows whose key is not already in the table."""
        if not self.loads.has(load_id):
            self.append(self.without_stored(df, *key), load_id)

    def append_numbered(
        self,
        df: DataFrame,
        id_column: str,
        load_id: str | None = None,
        **tracked: Column,
    ) -> None:
        """Append `df` with generated ids, which exceed all existing ids but are not consecutive."""
        new_id = F.monotonically_increasing_id() + self.highest().get(id_column, 0) + 1
        tracked[id_column] = F.col(id_column)
        self.append(df.withColumn(id_column, new_id), load_id, **tracked)

    def read(self) -> DataFrame:
        return self._read(self.folder) if self.loads.latest() else self._read()

    def read_for(self, df: DataFrame, key: str) -> DataFrame:
        """Read the table, prefiltered for a join with `df` on `key`."""
        return (
            prefilter_history(self.read(), df, key)
            if self.loads.latest()
            else self._read()
        )

    def without_stored(self, df: DataFrame, *key: str) -> DataFrame:
        """Anti-join `df` against the table on `key`. The first key column prunes the scan."""
        return df.join(self.read_for(df, key[0]), list(key), "left_anti")

    def read_load(self, load: Folder) -> DataFrame:
        return self._read(load)

    def read_stream(self, after_load: str | None = None, **options: Any) -> DataFrame:
        """Stream the table from the beginning, or from after the load folder named `after_load`."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(f"{self.schema}, load string")
        stream = (
            reader.format(self.file_format).options(**options).load(self.folder.path)
        )
        if after_load:
            stream = stream.filter(F.col("load") > after_load.removeprefix("load="))
        return stream.select(self._struct.names)


@dataclass(frozen=True)
class SnapshotTable(_Table):
    """A table that is fully replaced on each write. The latest version holds the current data."""

    @cached_property
    def versions(self) -> Commits:
        return Commits(self.folder, "version")

    def replace(
        self, df: DataFrame, load_id: str | None = None, notes: Any = None
    ) -> bool:
        """Write `df` as a new version in row order, with optional JSON metadata in `notes`."""
        if self.versions.has(load_id):
            return False
        with self.versions.add(load_id) as staging:
            self._write(df, staging, self.partition_by)
            if notes is not None:
                staging.write_json(NOTES_FILE, notes)
        return True

    def read(self) -> DataFrame:
        latest = self.versions.latest()
        return self._read(latest) if latest else self._read()

    def notes(self) -> Any:
        """Return the metadata stored with the latest version, or None."""
        return _read_notes(self.versions.latest())


@dataclass(frozen=True, kw_only=True)
class MergeTable(_Table):
    """A keyed copy-on-write table. Merges read and rewrite only the affected slices (partitions).

    `slice_by` is an integer partition expression, such as a row's week or id range. Each version
    records which version holds the current data for each slice. The input is evaluated more than
    once, so cache it if it is expensive to compute.
    """

    slice_by: Column

    @cached_property
    def versions(self) -> Commits:
        return Commits(self.folder, "version")

    def merge(
        self,
        updates: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
        find_by: str | None = None,
    ) -> bool:
        """Rewrite the affected slices by applying `reduce` to their rows unioned with `updates`.

        If rows with the same key can fall in different slices, set `find_by` to the key column.
        Slices holding existing rows with a matching key are then rewritten too.
        """
        if self.versions.has(load_id):
            return False
        affected_rows = updates
        if find_by and self.versions.latest():
            existing = prefilter_history(self.read(), updates, find_by)
            keys = updates.select(find_by).distinct()
            affected_rows = updates.unionByName(
                existing.join(keys, find_by, "left_semi")
            )
        slice_counts = self._rows_per_slice(affected_rows)
        self._replace(
            slice_counts,
            reduce(self._read_slices(slice_counts).unionByName(updates)),
            load_id,
        )
        return True

    def upsert(
        self, updates: DataFrame, key: Sequence[str], load_id: str | None = None
    ) -> bool:
        """Insert `updates`, replacing existing rows that have the same key."""
        if self.versions.has(load_id):
            return False
        slice_counts = self._rows_per_slice(updates)
        update_keys = broadcast_if_small(
            updates.select(*key), sum(slice_counts.values())
        )
        unchanged = self._read_slices(slice_counts).join(
            update_keys, list(key), "left_anti"
        )
        self._replace(slice_counts, unchanged.unionByName(updates), load_id)
        return True

    def read(self) -> DataFrame:
        return self._read_slices(range(MAX_SLICES))

    def read_slices_of(self, df: DataFrame) -> DataFrame:
        """Read the slices that the rows of `df` map to, without listing or scanning the others."""
        return self._read_slices(self._rows_per_slice(df))

    @property
    def _slice_no(self) -> Column:
        return F.pmod(F.coalesce(self.slice_by, F.lit(0)), F.lit(MAX_SLICES)).cast(
            "int"
        )

    def _rows_per_slice(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._slice_no).count().collect())

    def _read_slices(self, slice_ids: Collection[int]) -> DataFrame:
        slice_versions = _read_slice_versions(self.versions.latest())
        existing_ids = sorted(slice_versions.keys() & slice_ids)
        return self._read(
            *(self.folder / slice_versions[n] / f"slice={n}" for n in existing_ids)
        )

    def _replace(
        self, slice_ids: Collection[int], df: DataFrame, load_id: str | None
    ) -> None:
        df = df.withColumn("slice", self._slice_no)
        if len(slice_ids) > 1:
            # Without rebalancing, every task would write a small file into every slice.
            df = df.hint("rebalance", "slice")
        slice_versions = _read_slice_versions(self.versions.latest())
        unchanged = {
            n: version for n, version in slice_versions.items() if n not in slice_ids
        }
        with self.versions.add(load_id) as staging:
            self._write(df, staging, "slice")
            written = [n for n in slice_ids if staging.contains(f"slice={n}")]
            staging.write_json(SLICES_FILE, {"kept": unchanged, "written": written})


@dataclass(frozen=True, kw_only=True)
class MergeOnReadTable(AppendTable):
    """An append table whose loads are periodically compacted into a `MergeTable`.

    An append writes only its own rows, and readers list only the slices and uncompacted loads.
    `reduce` combines rows, and must give the same result regardless of how they are batched.
    """

    slice_by: Column
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df

    @cached_property
    def folded(self) -> MergeTable:
        return MergeTable(self.folder / "_folded", self.schema, slice_by=self.slice_by)

    def fold(self, min_loads: int = 1) -> None:
        """Compact pending loads into the slices if there are at least `min_loads` of them."""
        if self.loads.count() - self._n_folded() >= min_loads and (
            recent := self._recent()
        ):
            self.folded.merge(
                self._read(*recent),
                self.reduce,
                str(parse_commit_number(recent[0]) + 1),
            )

    def read_recent(self) -> DataFrame:
        """Read the rows that have not been compacted yet."""
        return self._read(*self._recent()) if self._n_folded() else super().read()

    def read(self) -> DataFrame:
        n_compacted = self._n_folded()
        df = (
            self.read_recent().union(self.folded.read())
            if n_compacted
            else super().read()
        )
        # Retry after a concurrent compaction, as the recent and compacted rows would overlap.
        return self.reduce(df) if n_compacted == self._n_folded() else self.read()

    def _n_folded(self) -> int:
        version = self.folded.versions.latest()
        return int(parse_load_id(version)) if version else 0

    def _recent(self) -> list[Folder]:
        return list(self.loads.newest_first(self._n_folded()))


def list_live_and_stale_folders(table: Folder) -> tuple[list[Folder], list[Folder]]:
    """Return the live data folders and the unreferenced versions of a snapshot or merge table."""
    versions = table.children("version=*")
    if not versions or not versions[-1].contains(SLICES_FILE):
        return versions[-1:], versions[:-1]
    slice_versions = _read_slice_versions(versions[-1])
    live_folders = [
        table / slice_versions[n] / f"slice={n}" for n in sorted(slice_versions)
    ]
    live_versions = set(slice_versions.values())
    return live_folders, [
        version for version in versions[:-1] if version.name not in live_versions
    ]


def _read_notes(commit: Folder | None) -> Any:
    return (
        commit.read_json(NOTES_FILE) if commit and commit.contains(NOTES_FILE) else None
    )


def _read_slice_versions(version: Folder | None) -> dict[int, str]:
    """Map each slice in a merge table version to the name of the version that wrote it."""
    if version is None:
        return {}
    slices = version.read_json(SLICES_FILE)
    unchanged = {int(n): name for n, name in slices["kept"].items()}
    return unchanged | dict.fromkeys(slices["written"], version.name)
