"""Versioned, copy-on-write Parquet tables.

Overwriting Parquet in place deletes the old files before the new ones exist: a job that fails in
between loses rows, and a concurrent reader loses its input. Every write therefore goes to a new revision
folder, which becomes visible only once its commit marker exists. A table supports one writer at a time::

    <path>/revision=000001/part=2026-01/...
    <path>/revision=000001/part=2026-02/...
    <path>/revision=000002/part=2026-02/...   replaces February and leaves January untouched

Each revision has a manifest mapping every partition to its revision, so only the latest manifest is read.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.sources.folder import Folder
from hazecast.sources.scratch import HASH_ENTRY_BYTES, temporary_folder, write_through

ConflictResolver = Callable[[DataFrame], DataFrame]

BROADCAST_KEY_BYTES = 64 * 2**20

_COMMIT_MARKER = "_COMPLETE"
_PARTITION_MANIFEST = "_PARTS"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).selectExpr(
        *[f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema]
    )


def _flag_written_rows(df: DataFrame, is_written: bool) -> DataFrame:
    """Add the ``_written`` flag, which distinguishes inserted or updated rows from those copied unchanged."""
    return df.withColumn("_written", F.lit(is_written))


def _group_partitions_for_broadcast(key_bytes: Mapping[str, int]) -> list[set[str]]:
    """Group adjacent partitions so that each group's keys fit in a broadcast. Oversized partitions form a final group."""
    oversized = {
        partition for partition, size in key_bytes.items() if size > BROADCAST_KEY_BYTES
    }
    groups, remaining_bytes = [], 0
    for partition in sorted(key_bytes.keys() - oversized, key=str):
        if key_bytes[partition] > remaining_bytes:
            groups = [*groups, set()]
            remaining_bytes = BROADCAST_KEY_BYTES
        groups[-1].add(partition)
        remaining_bytes -= key_bytes[partition]
    return [*groups, oversized] if oversized or not groups else groups


class RevisionSnapshot:
    """A point-in-time view of a table's revision folders."""

    def __init__(self, folder: Folder):
        self.folder = folder
        names = folder.names() if folder.exists() else []
        self.numbers = sorted(
            int(name.removeprefix("revision="))
            for name in names
            if name.startswith("revision=")
        )
        self.current = next(
            (
                revision_id
                for revision_id in reversed(self.numbers)
                if (self[revision_id] / _COMMIT_MARKER).exists()
            ),
            None,
        )

    def __getitem__(self, revision_id: int) -> Folder:
        return self.folder / f"revision={revision_id:06d}"

    @property
    def newest(self) -> int:
        if not self.current:
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        return self.current

    @contextmanager
    def add(self) -> Iterator[Folder]:
        """Yield the folder for the next revision and commit it if the block succeeds."""
        revision_id = max(self.numbers, default=0) + 1
        revision = self[revision_id]
        yield revision
        revision.write_text(
            _PARTITION_MANIFEST,
            json.dumps(
                self.parts | dict.fromkeys(self.parts_in(revision_id), revision_id)
            ),
        )
        if RevisionSnapshot(self.folder).current != self.current:
            raise RuntimeError(
                f"Another job has written to {self.folder.path} in the meantime; run this one again"
            )
        revision.touch(_COMMIT_MARKER)

    def part(self, revision_id: int, partition: str) -> Folder:
        return self[revision_id] / f"part={partition}"

    def parts_in(self, revision_id: int) -> list[str]:
        return [
            name.removeprefix("part=")
            for name in self[revision_id].names()
            if name.startswith("part=")
        ]

    @cached_property
    def parts(self) -> dict[str, int]:
        """A mapping from each partition to the revision that holds its current rows."""
        return (
            json.loads(self[self.current].read_text(_PARTITION_MANIFEST))
            if self.current
            else {}
        )


class OverwriteTable:
    """A table that is fully overwritten on each write, such as a report or the current forecasts."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        snapshot = RevisionSnapshot(self.folder)
        return self.folder.spark.read.parquet(snapshot[snapshot.newest].path)

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        with RevisionSnapshot(self.folder).add() as revision:
            return write_through(df, revision)


class KeyedTable:
    """A table with an enforced schema and one row per key. An upsert rewrites only the affected partitions.

    Args:
        part: The partition expression, such as a row's month. It must depend only on key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        part: Column,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)
        self.part = part.cast("string")

    def exists(self) -> bool:
        return bool(RevisionSnapshot(self.folder).current)

    def read(
        self, partition_filter: Callable[[str], bool] = lambda part: True
    ) -> DataFrame:
        """Read the partitions that match ``partition_filter``. Other partitions are pruned before file listing."""
        return self._read(RevisionSnapshot(self.folder), partition_filter)

    def read_parts_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that the keys in ``keys_df`` belong to."""
        partitions = {row[0] for row in keys_df.select(self.part).distinct().collect()}
        return self.read(lambda part: part in partitions)

    def create(self, df: DataFrame, in_place: bool = False) -> None:
        """Create the table from rows with unique keys.

        Args:
            in_place: Skip the shuffle, so each task writes one file per table partition it has rows for. Suitable when
                the rows are already well distributed across tasks and the table has few partitions.
        """
        snapshot = RevisionSnapshot(self.folder)
        if snapshot.current:
            raise FileExistsError(f"There already is a table at {self.folder.path}")
        df = _flag_written_rows(self._conform(df), True)
        self._write(
            snapshot,
            df.withColumn("part", self.part) if in_place else self._by_part(df),
        )

    def create_if_absent(self) -> None:
        """Create an empty table if none exists, so that it can be read before the first rows arrive."""
        snapshot = RevisionSnapshot(self.folder)
        if not snapshot.current:
            with snapshot.add() as revision:
                revision.create()

    def upsert(
        self, df: DataFrame, resolver: ConflictResolver | None = None
    ) -> DataFrame:
        """Insert or update rows by key, creating the table if needed. The operation is idempotent.

        Args:
            df: The rows to upsert, at most one per key.
            resolver: Reduces the incoming rows (``_written``) and the existing rows with the same keys to one row
                per key. By default the incoming row replaces the existing one.

        Returns:
            The stored rows for the upserted keys.
        """
        snapshot = RevisionSnapshot(self.folder)
        df = _flag_written_rows(self._conform(df), True)
        if snapshot.parts:
            with temporary_folder(self.spark, "upsert") as temp_dir:
                revision = self._write(
                    snapshot, *self._merges(snapshot, df, resolver, temp_dir)
                )
        else:
            revision = self._write(snapshot, self._by_part(df))
        return (
            self.spark.read.schema(df.schema)
            .parquet(revision.path)
            .filter("_written")
            .select(*self.schema.names)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        actual = set(df.dtypes)
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if actual != expected:
            raise TypeError(
                f"Rows lack {sorted(expected - actual)} and must not have {sorted(actual - expected)}"
            )
        return df.select(*self.schema.names)

    def _read(
        self, snapshot: RevisionSnapshot, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        if not snapshot.current:
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        paths = [
            snapshot.part(revision_id, part).path
            for part, revision_id in snapshot.parts.items()
            if partition_filter(part)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _merges(
        self,
        snapshot: RevisionSnapshot,
        df: DataFrame,
        resolver: ConflictResolver | None,
        temp_dir: Folder,
    ) -> Iterator[DataFrame]:
        """Yield the merged rows of the partitions affected by ``df``, in groups whose incoming keys fit in a broadcast.

        Regardless of upsert size, existing rows are shuffled only in partitions whose keys alone exceed the broadcast limit.
        """
        updates_df = write_through(df, temp_dir / "rows")
        key_bytes = F.sum(F.octet_length(F.concat_ws("", *self.key)) + HASH_ENTRY_BYTES)
        key_bytes_by_partition = dict(
            updates_df.groupBy(self.part).agg(key_bytes).collect()
        )
        groups = _group_partitions_for_broadcast(key_bytes_by_partition)
        groups_dir = temp_dir / "groups"
        if len(groups) > 1:
            group_lookup = [
                (part, group_id)
                for group_id, partitions in enumerate(groups)
                for part in partitions
            ]
            group_lookup = F.broadcast(
                self.spark.createDataFrame(group_lookup, "_part string, _group int")
            )
            grouped_df = updates_df.join(
                group_lookup, self.part.eqNullSafe(F.col("_part"))
            ).drop("_part")
            grouped_df.write.partitionBy("_group").parquet(groups_dir.path)
        for group_id, partitions in enumerate(groups):
            if len(groups) > 1:
                updates_df = self.spark.read.schema(df.schema).parquet(
                    (groups_dir / f"_group={group_id}").path
                )
            can_broadcast = (
                sum(map(key_bytes_by_partition.get, partitions)) <= BROADCAST_KEY_BYTES
            )
            yield self._merge(snapshot, updates_df, partitions, can_broadcast, resolver)

    def _merge(
        self,
        snapshot: RevisionSnapshot,
        updates_df: DataFrame,
        partitions: set[str],
        can_broadcast: bool,
        resolver: ConflictResolver | None,
    ) -> DataFrame:
        keys_df = (
            F.broadcast(updates_df.select(*self.key))
            if can_broadcast
            else updates_df.select(*self.key)
        )
        existing_df = _flag_written_rows(
            self._read(snapshot, lambda part: part in partitions), False
        )
        if resolver:
            updates_df = _flag_written_rows(
                resolver(
                    updates_df.unionByName(
                        existing_df.join(keys_df, self.key, "left_semi")
                    )
                ),
                True,
            )
        unchanged_df = existing_df.join(keys_df, self.key, "left_anti")
        if can_broadcast:
            # The broadcast join does not shuffle the existing rows, so they are copied directly from old files to new ones.
            return unchanged_df.withColumn("part", self.part).unionByName(
                self._by_part(updates_df)
            )
        return self._by_part(unchanged_df.unionByName(updates_df))

    def _by_part(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition, splitting large partitions across tasks and coalescing small ones into one file each."""
        return df.withColumn("part", self.part).hint("rebalance", "part")

    def _write(self, snapshot: RevisionSnapshot, *group_dfs: DataFrame) -> Folder:
        with snapshot.add() as revision:
            for index, group_df in enumerate(group_dfs):
                writer = group_df.sortWithinPartitions(
                    "part", *self.key
                ).write.partitionBy("part")
                writer.parquet(revision.path, mode="append" if index else "error")
        return revision


def list_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the partition names of the keyed table at ``path``, or an empty list if it does not exist."""
    return sorted(RevisionSnapshot(Folder(spark, path)).parts)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the table's folders that new readers no longer need. Deleting them is left to a retention job."""
    snapshot = RevisionSnapshot(Folder(spark, path))
    active_ids = sorted(set(snapshot.parts.values()))
    stale_revisions = [
        snapshot[n]
        for n in snapshot.numbers
        if n < snapshot.newest and n not in active_ids
    ]
    stale_partitions = [
        snapshot.part(n, part)
        for n in active_ids
        for part in snapshot.parts_in(n)
        if snapshot.parts[part] != n
    ]
    return [folder.path for folder in stale_revisions + stale_partitions]


class Quarantine:
    """Stores rejected records for inspection, in one table per input type."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def add(self, input_type: str, rejected_df: DataFrame) -> None:
        rejected_df.hint("rebalance").write.mode("append").parquet(
            (self.folder / input_type).path
        )

    def read(self, input_type: str) -> DataFrame:
        """Read the rejected rows, dropping duplicates from redeliveries and job reruns."""
        return self.folder.spark.read.parquet(
            (self.folder / input_type).path
        ).distinct()
