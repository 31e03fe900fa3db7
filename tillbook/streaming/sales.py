"""Streams that clean incoming sales and load them into the fact table."""

from __future__ import annotations

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from tillbook.functions.missing import all_null
from tillbook.operators.changes import find_stored_matches
from tillbook.operators.cleaning import (
    drop_blank_rows,
    nullify_missing,
    standardize_sales,
)
from tillbook.operators.counting import observe_metrics
from tillbook.operators.frames import create_single_row_df
from tillbook.operators.joins import skew_safe_join, flag_key_exists
from tillbook.operators.screening import ALREADY_IN_MODEL, accepted, validate_each_sale
from tillbook.plans.model import LOADED
from tillbook.schema import NEGATIVE_QUANTITY_FLAG, PRODUCTS, REASON, SALES, STORES
from tillbook.session import run_concurrently
from tillbook.sources import folders
from tillbook.sources.keyed import KeyedTable, id_bucket, save_with_buckets
from tillbook.sources.published import MicroBatch, PublishedTable, TableSnapshot
from tillbook.sources.scratch import ScratchDir
from tillbook.streaming.inbox import InboxStream, batch_partition_path
from tillbook.streaming.sightings import SeenRowsStore

log = logging.getLogger(__name__)

_FACT_VERSION = "fact_version"


class CleanSales(InboxStream):
    """Append cleaned sales to a table, dropping exact duplicates however late they arrive.

    Raw, blank, duplicate and clean row counts for each micro-batch are recorded in the
    ``arrival_ledger`` audit table.
    """

    name = "clean_sales"
    schema = SALES.raw_schema
    export = SALES

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        seen_rows = SeenRowsStore(batch_df.sparkSession, self.folder, self.schema)
        batch_df, input_observation = observe_metrics(
            nullify_missing(batch_df),
            raw_rows=F.count("*"),
            blank_rows=count_if(all_null(batch_df.columns)),
        )
        append = partial(self._append, input_observation, batch)
        seen_rows.pass_on_new(drop_blank_rows(batch_df), SALES.key, batch, append)

    def _append(
        self, input_observation: Observation, batch: MicroBatch, new_df: DataFrame
    ) -> None:
        clean_df, output_observation = observe_metrics(
            standardize_sales(new_df), rows=F.count("*")
        )
        staged_sales = self.table.draft(clean_df)
        input_metrics = input_observation.get
        counts = {
            "raw_rows": input_metrics["raw_rows"],
            "blank_rows": input_metrics["blank_rows"],
            "duplicate_rows": input_metrics["raw_rows"]
            - input_metrics["blank_rows"]
            - output_observation.get["rows"],
            "clean_rows": output_observation.get["rows"],
        }
        count_columns = {
            name: lit(count).cast("bigint") for name, count in counts.items()
        }
        self.warehouse.audit(
            batch_partition_path("arrival_ledger", batch),
            create_single_row_df(self.spark, **count_columns),
        )
        self.table.append(staged_sales, batch)
        self.table.compact_recent()
        log.info("%s batch %d: %s", self.name, batch.number, counts)

    def result(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def table(self) -> PublishedTable:
        """Cleaned sales, with the negative quantity flag as 0 or 1 to match the clean files."""
        return self.own_table(
            "sales",
            SALES.schema.replace(
                f"{NEGATIVE_QUANTITY_FLAG} boolean", f"{NEGATIVE_QUANTITY_FLAG} int"
            ),
        )


class FactLoad(InboxStream):
    """Load each valid staged transaction into the fact table once and quarantine all other rows.

    Each micro-batch checks its IDs against an ID index instead of scanning the fact table. The
    index is rebuilt only if another job has modified the fact table. The ``streamed_ids`` audit
    table records the IDs each batch loaded, even if those sales are later updated or deleted.
    """

    name = "fact_load"
    schema = SALES.schema
    reads = (STORES.model_table, PRODUCTS.model_table)
    quarantine = "rejected_streamed_sales"

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        fact_table = self.warehouse.model(SALES)
        snapshot = fact_table.current()
        if snapshot.has_taken(batch):
            return
        stores_df, products_df = (
            self.warehouse.model(entity).read() for entity in (STORES, PRODUCTS)
        )
        validated_df = validate_each_sale(batch_df, stores_df, products_df)
        with ScratchDir(self.spark) as scratch:
            # Once materialized, the row IDs distinguish duplicates and are stable across retries.
            numbered_df = validated_df.withColumn(
                "row_no", monotonically_increasing_id()
            )
            (numbered_df, buckets), _ = run_concurrently(
                self.spark,
                lambda: save_with_buckets(numbered_df, SALES.key, scratch),
                lambda: self._catch_up(snapshot),
            )
            existing_ids_df = self.taken_ids.in_blocks(buckets).select(
                SALES.key, "is_own"
            )
            staged_facts = fact_table.draft(
                _reject_duplicate_ids(numbered_df, existing_ids_df)
            )
        loaded_ids_df = staged_facts.accepted.select(SALES.key)
        index_batch = MicroBatch(_FACT_VERSION, snapshot.number + 1)
        index_updates_df = loaded_ids_df.select(
            SALES.key, lit(True).alias("is_own"), id_bucket(SALES.key)
        )
        staged_ids, *_ = run_concurrently(
            self.spark,
            lambda: self.taken_ids.draft(index_updates_df, index_batch),
            lambda: self.warehouse.audit(
                batch_partition_path("streamed_ids", batch), loaded_ids_df
            ),
            lambda: self.warehouse.quarantine(
                batch_partition_path(self.quarantine, batch), staged_facts.rejected
            ),
        )
        fact_table.append(staged_facts, batch, onto=snapshot)
        self.taken_ids.put(
            staged_ids,
            MicroBatch(_FACT_VERSION, index_batch.number + fact_table.compact_recent()),
        )

    def result(self) -> DataFrame:
        """Return row counts and distinct transaction ID counts by ``outcome``."""
        loaded_df = self._own_rows("audit/streamed_ids").withColumn(REASON, lit(LOADED))
        outcomes_df = loaded_df.union(self._own_rows(f"quarantine/{self.quarantine}"))
        return outcomes_df.groupBy(col(REASON).alias("outcome")).agg(
            F.count("*").alias("row_count"),
            count_distinct(SALES.key).alias("transaction_ids"),
        )

    @cached_property
    def taken_ids(self) -> KeyedTable:
        """Index of the IDs in the fact table; ``is_own`` flags those loaded by this stream.

        Each index update uses the fact table version it reflects as its batch number.
        """
        schema = f"{SALES.key} string, is_own boolean"
        return KeyedTable(
            self.spark, f"{self.folder}/taken_ids/{self.stream_id}", schema
        )

    def _catch_up(self, snapshot: TableSnapshot) -> None:
        """Rebuild the ID index if it is older than the fact table snapshot."""
        if not self.taken_ids.has_taken(
            index_batch := MicroBatch(_FACT_VERSION, snapshot.number)
        ):
            fact_ids_df = self.warehouse.model(SALES).read().select(SALES.key)
            streamed_ids_df = self._own_rows("audit/streamed_ids").distinct()
            index_df = flag_key_exists(
                fact_ids_df, streamed_ids_df, SALES.key, "is_own"
            ).select("*", id_bucket(SALES.key))
            self.taken_ids.replace(
                self.taken_ids.draft(index_df, index_batch), index_batch
            )

    def _own_rows(self, table_path: str) -> DataFrame:
        """Read the ID and ``reason`` of this stream's rows from an audit or quarantine table."""
        folders.make_folder(self.spark, path := f"{self.warehouse.root}/{table_path}")
        reader = self.spark.read.schema(
            f"{SALES.key} string, {REASON} string, load string"
        )
        is_from_stream = col("load").startswith(f"{self.stream_id}-")
        return reader.parquet(path).filter(is_from_stream).drop("load")


def _reject_duplicate_ids(
    validated_df: DataFrame, existing_ids_df: DataFrame
) -> DataFrame:
    """Reject rows whose ID already exists, and all but the first valid row for each new ID."""
    valid_df = accepted(validated_df).select(SALES.key, "row_no")
    occurrences_df = valid_df.unionByName(
        find_stored_matches(existing_ids_df, valid_df, SALES.key),
        allowMissingColumns=True,
    )
    duplicate_ids_df = (
        occurrences_df.groupBy(SALES.key)
        .agg(
            F.min("row_no").alias("first_row"),
            bool_or("is_own").alias("is_own"),
            F.count("*").alias("claims"),
        )
        .filter(col("claims") > 1)
    )
    existing_id_reason = when(col("is_own"), "repeated_id").when(
        ~col("is_own"), ALREADY_IN_MODEL
    )
    batch_duplicate_reason = when(col("row_no") > col("first_row"), "repeated_id")
    return skew_safe_join(validated_df, duplicate_ids_df, SALES.key, "left").select(
        *SALES.columns,
        coalesce(REASON, existing_id_reason, batch_duplicate_reason).alias(REASON),
    )
