"""Base class for file-source streams: input directory, checkpointing and backfill replay."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.screening import accepted, rejected
from tillbook.schema import REASON, Entity
from tillbook.session import SHUFFLE_PARTITIONS, temporary_settings
from tillbook.sources import folders
from tillbook.sources.csv_files import open_raw_files, read_raw_records
from tillbook.sources.journal import Journal
from tillbook.sources.published import MicroBatch, PartitionSpec, PublishedTable
from tillbook.sources.scratch import ScratchDir
from tillbook.sources.sizing import get_split_size_conf
from tillbook.sources.warehouse import Warehouse, load_partition_path

# By default, Spark ignores files more than a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class InboxStream(ABC):
    """A stream that incrementally updates warehouse tables from files landing in ``inbox``.

    Spark may replay the last micro-batch after a restart. To stay idempotent, each stream first
    writes its quarantine and audit records to batch-specific partitions, then commits to its
    output table, which accepts each batch only once.

    Input files are Parquet matching ``schema``. Streams that define a raw ``export`` also accept
    its CSV files directly. ``reads`` lists the model tables that must already exist.
    """

    name: ClassVar[str]
    schema: ClassVar[str]
    export: ClassVar[Entity | None] = None
    reads: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse, inbox: str | None = None) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.folder = f"{warehouse.root}/streams/{self.name}"
        self.inbox = inbox or f"{self.folder}/inbox"
        self.checkpoint = f"{self.folder}/checkpoint"

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the incremental transformations; aggregations emit only updated rows."""
        return df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one transformed micro-batch. Implementations must be idempotent.

        Stateful streams must consume ``batch_df`` even on a replay, as that commits the state.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stream's output for all rows processed so far."""

    @cached_property
    def stream_id(self) -> str:
        """An ID that namespaces batch IDs and is stable for the lifetime of the checkpoint."""
        identity_log = Journal(self.spark, f"{self.checkpoint}/identity")
        if not identity_log.latest()[0]:
            identity_log.add({"id": f"{self.name}_{uuid.uuid4().hex[:12]}"})
        return identity_log.latest()[1]["id"]

    def start(
        self,
        available_now: bool = False,
        max_files: int | None = None,
        state_partitions: int | None = None,
        csv: bool = False,
        every: str = "0 seconds",
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        ``every`` is the trigger interval. With ``available_now``, the query instead processes the
        files already in the inbox and stops. ``max_files`` limits the files per micro-batch.
        ``state_partitions`` is fixed on the first run and defaults to the session's shuffle
        partition count. With ``csv``, each file is parsed using its own header and short records
        are padded. Malformed lines and files with an invalid header are quarantined in
        ``rejected_streamed_lines``.
        """
        stream_id = self.stream_id
        write_batch = self._store_csv if csv else self.store
        trigger = {"availableNow": True} if available_now else {"processingTime": every}
        writer = (
            self._read_inbox(max_files, csv)
            .writeStream.queryName(stream_id)
            .outputMode("update")
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(
                lambda df, batch_id: write_batch(df, MicroBatch(stream_id, batch_id))
            )
        )
        shuffle_conf = (
            {SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {}
        )
        # A streaming query captures the session configuration when it starts.
        with temporary_settings(
            self.spark, shuffle_conf | get_split_size_conf(self.spark)
        ):
            return writer.start()

    def replay(
        self, df: DataFrame, together: str | None = None, num_batches: int = 3
    ) -> DataFrame:
        """Backfill the stream from a stored table and return the result.

        Rows are split into ``num_batches`` micro-batches. Rows with the same value in the
        ``together`` column go to the same batch. The stream is stopped before the last batch and
        resumed from its checkpoint.
        """
        replay_id = uuid.uuid4().hex
        staging_dir = f"{self.folder}/waiting/{replay_id}"
        split_key = xxhash64(together) if together else monotonically_increasing_id()
        batched_df = df.withColumn("delivery", pmod(split_key, lit(num_batches)))
        with temporary_settings(df.sparkSession, get_split_size_conf(df.sparkSession)):
            batched_df.write.parquet(staging_dir, partitionBy="delivery")
        partitions = list(
            enumerate(folders.matching_names(self.spark, f"{staging_dir}/delivery=*"))
        )
        for run_partitions in (partitions[:-1], partitions[-1:]):
            query = self.start()
            try:
                for index, name in run_partitions:
                    target_path = f"{self.inbox}/{replay_id}-{index}"
                    folders.move(self.spark, f"{staging_dir}/{name}", target_path)
                    query.processAllAvailable()
            finally:
                query.stop()
        return self.result()

    def own_table(
        self, name: str, schema: str, partition_spec: PartitionSpec | None = None
    ) -> PublishedTable:
        """Return a table that only this stream writes to."""
        return PublishedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_spec
        )

    def _read_inbox(self, max_files: int | None, csv: bool) -> DataFrame:
        if csv and self.export is None:
            raise ValueError(f"the stream {self.name} takes typed Parquet files only")
        folders.make_folder(self.spark, self.inbox)
        reader = self.spark.readStream.options(**_FILE_SOURCE_OPTIONS)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if csv:
            return (
                reader.format("binaryFile")
                .schema(_BINARY_FILE_SCHEMA)
                .load(self.inbox)
                .select("path")
            )
        return self.transform(reader.schema(self.schema).parquet(self.inbox))

    def _store_csv(self, paths_df: DataFrame, batch: MicroBatch) -> None:
        """Load a micro-batch's CSVs with the batch reader; the paths are already on the driver."""
        if not (paths := [folders.escape_glob(path) for (path,) in paths_df.collect()]):
            return
        records_df = read_raw_records(
            open_raw_files(self.spark, paths, self.export), self.export
        )
        rejected_text = when(isnotnull(REASON), col("line_text"))
        with ScratchDir(self.spark) as scratch:
            records_df = scratch.save(records_df.withColumn("line_text", rejected_text))
            rejected_df = rejected(records_df).select("file_path", REASON, "line_text")
            self.warehouse.quarantine(
                batch_partition_path("rejected_streamed_lines", batch), rejected_df
            )
            self.store(
                self.transform(accepted(records_df).select(*self.export.raw_columns)),
                batch,
            )


def batch_partition_path(table_name: str, batch: MicroBatch) -> str:
    """Return the path of a micro-batch's partition in a quarantine or audit table."""
    return load_partition_path(table_name, f"{batch.stream}-{batch.number}")
