"""Parquet tables with atomic commits, following the write-audit-publish pattern."""

from __future__ import annotations

import dataclasses
import itertools
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, year
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.operators.frames import create_single_row_df
from tillbook.operators.joins import skew_safe_join
from tillbook.schema import REASON
from tillbook.sources import folders
from tillbook.sources.journal import Journal

_PARTITION_COLUMN = "part"
_WHOLE, _REJECTED = 0, -1
# Number of writes in the same tier that are compacted into one.
COMPACTION_STEP = 16

Transform = Callable[[DataFrame], DataFrame]


class PartitionSpec(NamedTuple):
    """A table's partition number expression and the sort ``order`` within each file.

    Rows are rebalanced by ``cluster`` before a write. Otherwise every task would write a small
    file to every partition.
    """

    part: Column
    cluster: Column
    order: tuple[str, ...] = ()


def partition_by_month(day: str, key: str) -> PartitionSpec:
    """Return a spec that partitions by month (e.g. ``202506``) and sorts by ``day`` and ``key``."""
    month = coalesce(year(day) * 100 + F.month(day), lit(_WHOLE))
    return PartitionSpec(month, col(day), (day, key))


class MicroBatch(NamedTuple):
    """The identifier of a stream's micro-batch. A table commits each batch at most once."""

    stream: str
    number: int


class UncommittedWrite(NamedTuple):
    """Validated rows that have been written but are not yet visible to readers of the table."""

    folders: list[str]
    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class TableSnapshot:
    """The directories and individual files that make up one table version, oldest first.

    Also tracks the last committed batch per stream and the loads merged since the last rebuild.
    """

    number: int
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)

    def has_taken(self, batch: MicroBatch | None) -> bool:
        """Return whether ``batch`` has already been committed to the table."""
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


class PublishedTable:
    """A versioned table whose readers never see a partial write.

    Data files are immutable. Each write goes to a new directory and then commits the live paths
    to the table's journal, so a failure at any point leaves the previous version readable. Only
    one writer at a time is supported. Superseded files are left to the owner's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_spec: PartitionSpec | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.journal = Journal(spark, f"{path}/versions")
        self._filing = partition_spec

    def current(self) -> TableSnapshot:
        """Return the latest snapshot, or version 0 if the table was never created."""
        version, metadata = self.journal.latest()
        return TableSnapshot(version, **metadata)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        snapshot = self.current()
        if snapshot.number == 0:
            self._publish(snapshot, [])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._read(self.current().folders)

    def holds_version(self, version: int) -> bool:
        """Return whether the table has reached ``version`` and all of its live paths exist."""
        snapshot = self.current()
        paths_exist = (
            folders.exists(self.spark, f"{self.path}/{entry}")
            for entry in snapshot.folders
        )
        return snapshot.number >= version and all(paths_exist)

    def unused_folders(self) -> list[str]:
        """List paths the current snapshot doesn't reference. Delete them only while no job runs."""
        live_entries = set(self.current().folders)
        write_ids = folders.matching_names(self.spark, f"{self.path}/data/*")
        all_entries = [
            partition
            for write_id in write_ids
            for partition in self._parts(f"data/{write_id}")
        ]
        all_entries = self._opened(
            all_entries, {posixpath.dirname(entry) for entry in live_entries}
        )
        return [
            f"{self.path}/{entry}" for entry in sorted(set(all_entries) - live_entries)
        ]

    def draft(self, rows: DataFrame, cluster: bool = True) -> UncommittedWrite:
        """Write rows in one pass without committing. Rows with a ``reason`` are stored separately.

        With ``cluster=False``, each task writes its own rows and there is no shuffle.
        """
        schema_with_reason = StructType(
            [*self.schema, StructField(REASON, StringType())]
        )
        reason_columns = [REASON] if REASON in rows.columns else []
        typed_df = rows.select(*self.schema.names, *reason_columns).to(
            schema_with_reason
        )
        written_dirs = self._write(typed_df, cluster=cluster)
        accepted_dirs = [
            path for path in written_dirs if _parse_partition_number(path) != _REJECTED
        ]
        rejected_dirs = set(written_dirs) - set(accepted_dirs)
        return UncommittedWrite(
            accepted_dirs,
            self._read(accepted_dirs),
            self._read(rejected_dirs, schema_with_reason),
        )

    def replace(
        self, rows: DataFrame | UncommittedWrite, batch: MicroBatch | None = None
    ) -> None:
        """Overwrite the table with ``rows``, or a draft's accepted rows, and reset ``loads``."""
        snapshot = self.current()
        if not snapshot.has_taken(batch):
            self._publish(
                dataclasses.replace(snapshot, loads=[]), self._stored(rows), batch
            )

    def append(
        self,
        rows: DataFrame | UncommittedWrite,
        batch: MicroBatch | None = None,
        onto: TableSnapshot | None = None,
    ) -> None:
        """Append ``rows``, or a draft's accepted rows, without rewriting existing data.

        For optimistic concurrency, pass the snapshot the rows were validated against as ``onto``.
        Raises ``FileExistsError`` if the table has changed since that snapshot.
        """
        snapshot = onto or self.current()
        if not snapshot.has_taken(batch):
            self._publish(snapshot, snapshot.folders + self._stored(rows), batch)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch: MicroBatch | None = None,
        replaced: DataFrame | None = None,
        load: str | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique on ``keys``: replace matches and insert the rest.

        ``rows`` is read more than once, so it should be materialized. Passing the ``replaced``
        keys, if known, avoids shuffling the existing rows as long as there are few such keys.
        If given, ``load`` is added to the table's ``loads`` in the same commit.
        """
        incoming_keys = (rows if replaced is None else replaced).select(*keys)

        def find_matches(target_df: DataFrame) -> DataFrame:
            return skew_safe_join(
                target_df, incoming_keys, keys, "left_semi", match_nulls=True
            )

        def merge_rows(target_df: DataFrame) -> DataFrame:
            unmatched_df = skew_safe_join(
                target_df, incoming_keys, keys, "left_anti", match_nulls=True
            )
            return unmatched_df.unionByName(rows.select(*self.schema.names))

        self.rewrite(find_matches, merge_rows, batch, load)

    def rewrite(
        self,
        affected: Transform,
        change: Transform,
        batch: MicroBatch | None = None,
        load: str | None = None,
    ) -> None:
        """Apply ``change``, copy-on-write, to only the files with rows selected by ``affected``."""
        snapshot = self.current()
        if snapshot.has_taken(batch):
            return
        affected_files = set()
        if snapshot.folders:
            with_paths_df = self._read(snapshot.folders).select(
                "*", "_metadata.file_path"
            )
            affected_paths_df = affected(with_paths_df).select("file_path").distinct()
            affected_files = {
                "/".join(path.split("/")[-4:])
                for (path,) in affected_paths_df.collect()
            }
        entries = self._opened(
            snapshot.folders, {posixpath.dirname(file) for file in affected_files}
        )
        unchanged_entries = [entry for entry in entries if entry not in affected_files]
        self._publish(
            snapshot,
            unchanged_entries + self._stored(change(self._read(affected_files))),
            batch,
            load,
        )

    def note_load(self, load: str) -> None:
        """Record a load that changed no rows in the table's ``loads``, if not already present."""
        snapshot = self.current()
        if load not in snapshot.loads:
            self._publish(snapshot, snapshot.folders, load=load)

    def compact(self) -> None:
        """Rewrite the entire table into as few files as its size requires."""
        snapshot = self.current()
        self._publish(snapshot, self._stored(self._read(snapshot.folders)))

    def compact_recent(self, merge: Transform = lambda rows: rows) -> int:
        """Compact the latest ``COMPACTION_STEP`` writes whenever they are all in the same tier.

        A write's tier is the number of times it has been compacted. Calling this after every
        append keeps both the number of live writes and the write amplification logarithmic. The
        table's first write, which is often large, is skipped.
        Returns the number of versions committed.
        """
        for commit_count in itertools.count():
            snapshot = self.current()
            write_ids = list(dict.fromkeys(map(_get_write_id, snapshot.folders)))
            recent_ids = write_ids[1:][-COMPACTION_STEP:]
            tiers = {write_id.count("merged-") for write_id in recent_ids}
            if len(recent_ids) < COMPACTION_STEP or len(tiers) > 1:
                return commit_count
            stale_entries = [
                entry
                for entry in snapshot.folders
                if _get_write_id(entry) in recent_ids
            ]
            compacted_dirs = self._write(
                merge(self._read(stale_entries)), tiers.pop() + 1
            )
            self._publish(
                snapshot, snapshot.folders[: -len(stale_entries)] + compacted_dirs
            )

    def _opened(self, entries: Iterable[str], partitions: Collection[str]) -> list[str]:
        """Return ``entries``, expanding each one listed in ``partitions`` into its files."""

        def list_files(partition: str) -> list[str]:
            names = folders.matching_names(
                self.spark, f"{self.path}/{partition}/*.parquet"
            )
            return [f"{partition}/{name}" for name in names]

        return [
            path
            for entry in entries
            for path in (list_files(entry) if entry in partitions else [entry])
        ]

    def _read(
        self, entries: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        paths = [f"{self.path}/{entry}" for entry in sorted(entries)]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = {
            column.name: lit(None).cast(column.dataType) for column in schema
        }
        return create_single_row_df(self.spark, **null_columns).limit(0)

    def _stored(self, rows: DataFrame | UncommittedWrite) -> list[str]:
        if isinstance(rows, UncommittedWrite):
            return rows.folders
        return self._write(rows.select(*self.schema.names).to(self.schema))

    def _write(self, rows: DataFrame, tier: int = 0, cluster: bool = True) -> list[str]:
        partition_expr = self._filing.part if self._filing else lit(_WHOLE)
        if REASON in rows.columns:
            partition_expr = when(isnotnull(REASON), _REJECTED).otherwise(
                partition_expr
            )
        rows = rows.withColumn(_PARTITION_COLUMN, partition_expr)
        if self._filing and cluster:
            clustered_df = rows.withColumn("_cluster", self._filing.cluster)
            rows = clustered_df.hint("rebalance", "_cluster").drop("_cluster")
        if self._filing:
            rows = rows.sortWithinPartitions(_PARTITION_COLUMN, *self._filing.order)
        write_dir = f"data/{'merged-' * tier}{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{write_dir}", partitionBy=_PARTITION_COLUMN)
        return self._parts(write_dir)

    def _parts(self, write_dir: str) -> list[str]:
        names = folders.matching_names(
            self.spark, f"{self.path}/{write_dir}/{_PARTITION_COLUMN}=*"
        )
        return [f"{write_dir}/{name}" for name in names]

    def _publish(
        self,
        previous: TableSnapshot,
        live_entries: list[str],
        batch: MicroBatch | None = None,
        load: str | None = None,
    ) -> None:
        metadata = {
            "folders": live_entries,
            "batches": previous.batches
            | ({batch.stream: batch.number} if batch else {}),
            "loads": previous.loads + ([load] if load else []),
        }
        self.journal.write(previous.number + 1, metadata)


def _get_write_id(entry: str) -> str:
    return entry.split("/")[1]


def _parse_partition_number(partition_dir: str) -> int:
    return int(partition_dir.rpartition("=")[2])
