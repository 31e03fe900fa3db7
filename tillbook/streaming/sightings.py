"""Deduplicate a stream across micro-batches, however far apart exact duplicates arrive.

Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task and doesn't report how
many it dropped. Instead, a state table stores the rows of every batch, and a single aggregation
deduplicates within the batch and against earlier batches. Full rows are stored because they take
less space in Parquet than their hashes would.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from tillbook.operators.counting import observe_metrics
from tillbook.sources.keyed import ID_BUCKET, KeyedTable, id_bucket
from tillbook.sources.published import MicroBatch
from tillbook.sources.sizing import bounded_tasks


class SeenRowsStore:
    """Deduplication state: the rows of ``schema`` already seen by the stream in ``stream_dir``."""

    def __init__(self, spark: SparkSession, stream_dir: str, schema: str) -> None:
        self.table = KeyedTable(
            spark, f"{stream_dir}/seen_rows", f"row struct<{schema}>"
        )
        # Streams started by an older version have only SHA-256 digests for their earliest rows.
        self._digests = KeyedTable(spark, f"{stream_dir}/seen", "digest binary")

    def pass_on_new(
        self,
        df: DataFrame,
        id_column: str,
        batch: MicroBatch,
        sink: Callable[[DataFrame], None],
    ) -> None:
        """Call ``sink`` with the distinct, previously unseen rows of ``df``, reading it only once.

        Rows are marked as seen only after ``sink`` returns, so retrying an interrupted batch passes
        it the same rows. Replaying a committed batch is a no-op.
        """
        if self.table.has_taken(batch) or self._digests.has_taken(batch):
            return
        bucketed_df = df.select(struct(*df.columns).alias("row"), id_bucket(id_column))
        bucketed_df, observation = observe_metrics(
            bucketed_df, blocks=collect_set(ID_BUCKET)
        )
        # Sequential IDs already give few buckets per file, so no shuffle is needed.
        staged_rows = self.table.draft(bucketed_df, batch, cluster=False)
        buckets = list(observation.get["blocks"])
        seen_df = self.table.in_blocks(buckets).select("row.*", lit(True).alias("seen"))
        combined_df = staged_rows.accepted.select(
            "row.*", lit(False).alias("seen")
        ).union(seen_df)
        deduplicated_df = combined_df.groupBy(*df.columns).agg(
            bool_or("seen").alias("seen")
        )
        with bounded_tasks(combined_df):
            sink(
                self._without_digested(
                    deduplicated_df.filter("NOT seen").drop("seen"), buckets
                )
            )
        self.table.put(staged_rows, batch)

    def _without_digested(self, df: DataFrame, buckets: Collection[int]) -> DataFrame:
        if not self._digests.log.current().folders:
            return df
        # JSON distinguishes nulls from empty strings and preserves field boundaries.
        row_json = to_json(array(*(col(name).cast("string") for name in df.columns)))
        hashed_df = df.withColumn("digest", unhex(sha2(row_json, 256)))
        legacy_digests_df = self._digests.in_blocks(buckets).select("digest")
        return hashed_df.join(legacy_digests_df, "digest", "left_anti").drop("digest")
