"""A merge-on-read table for streaming upserts, with cost proportional to the changed rows.

Changed rows are appended with their batch number, and reads return the latest row per key. Files
are sorted into buckets of adjacent IDs, so Parquet can skip the buckets a batch doesn't need.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, left, length, lit, pmod

from tillbook.operators.changes import latest_by_key, find_stored_matches
from tillbook.operators.counting import observe_metrics
from tillbook.sources.published import (
    MicroBatch,
    UncommittedWrite,
    PartitionSpec,
    PublishedTable,
)
from tillbook.sources.scratch import ScratchDir

ID_BUCKET = "id_block"
_NUM_BUCKETS = 1 << 16
_BATCH_NO = "batch_no"


def id_bucket(id_col: str) -> Column:
    """Hash an ID to a bucket. IDs that differ only in their last three characters share one."""
    prefix = left(col(id_col), length(id_col) - 3)
    return pmod(F.hash(prefix), lit(_NUM_BUCKETS)).alias(ID_BUCKET)


def save_with_buckets(
    df: DataFrame, id_col: str, scratch: ScratchDir
) -> tuple[DataFrame, list]:
    """Save a batch with an ``id_block`` column and return it with its distinct buckets."""
    df, metrics = observe_metrics(
        df.select("*", id_bucket(id_col)), blocks=collect_set(ID_BUCKET)
    )
    return scratch.save(df), list(metrics.get["blocks"])


class KeyedTable:
    """A table keyed by the first column of ``schema``. Writes must also include ``id_block``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        spec = PartitionSpec(lit(0), col(ID_BUCKET), order=(ID_BUCKET,))
        self.log = PublishedTable(
            spark, path, f"{schema}, {ID_BUCKET} int, {_BATCH_NO} bigint", spec
        )
        self.key = self.log.schema.names[0]

    def has_taken(self, batch: MicroBatch) -> bool:
        """Return whether ``batch`` has already been committed to the table."""
        return self.log.current().has_taken(batch)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self.log.read())

    def in_blocks(self, buckets: Collection[int]) -> DataFrame:
        """Return all rows in ``buckets``, including superseded versions."""
        return self.log.read().filter(
            f"{ID_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )

    def matching(self, incoming_df: DataFrame, buckets: Collection[int]) -> DataFrame:
        """Look up the latest row for each key in ``incoming_df``; all must be in ``buckets``."""
        return self._current(
            find_stored_matches(self.in_blocks(buckets), incoming_df, self.key)
        )

    def draft(
        self, df: DataFrame, batch: MicroBatch, cluster: bool = True
    ) -> UncommittedWrite:
        """Write a batch to be committed by :meth:`put` or :meth:`replace`.

        ``df`` must have one row per key, apart from exact duplicates.
        """
        return self.log.draft(df.withColumn(_BATCH_NO, lit(batch.number)), cluster)

    def put(self, pending_write: UncommittedWrite, batch: MicroBatch) -> None:
        """Commit a pending write as an upsert, superseding earlier rows with the same keys."""
        self.log.append(pending_write, batch)
        self.log.compact_recent(self._latest)

    def replace(self, pending_write: UncommittedWrite, batch: MicroBatch) -> None:
        """Commit a pending write as a full overwrite of the table."""
        self.log.replace(pending_write, batch)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_by_key(
            df.withColumn("_order", col(_BATCH_NO)), self.key, ["_order"]
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df.drop(ID_BUCKET), self.key, [_BATCH_NO])
