"""Inventory streams: product upserts and low-stock alerts."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, struct

from tillbook.functions.measures import reduces_stock
from tillbook.operators.cleaning import clean_inventory
from tillbook.reports.stock import is_low_stock, units_sold
from tillbook.schema import PRODUCTS, REASON, SALES
from tillbook.session import run_concurrently
from tillbook.sources.keyed import ID_BUCKET, KeyedTable, id_bucket, save_with_buckets
from tillbook.sources.published import MicroBatch
from tillbook.sources.scratch import ScratchDir
from tillbook.streaming.inbox import InboxStream, batch_partition_path
from tillbook.streaming.sightings import SeenRowsStore


class ProductUpsert(InboxStream):
    """Upsert one row per product, keeping each column's maximum and flagging conflicting rows.

    The output table also serves as the state. Until a product has a conflict, its stored row equals
    all of its source rows, so new rows only need to be compared with the stored row.
    """

    name = "product_upsert"
    schema = PRODUCTS.raw_schema
    export = PRODUCTS
    quarantine = "rejected_streamed_products"

    @cached_property
    def table(self) -> KeyedTable:
        """The product table; each micro-batch writes only the products it changes."""
        schema = f"{PRODUCTS.schema}, source_rows bigint, in_conflict boolean"
        return KeyedTable(self.spark, f"{self.folder}/products", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return clean_inventory(df)

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if self.table.has_taken(batch):
            return
        with ScratchDir(self.spark) as scratch:
            batch_df, buckets = save_with_buckets(batch_df, PRODUCTS.key, scratch)
            batch_df, has_id = batch_df.drop(ID_BUCKET), isnotnull(PRODUCTS.key)
            rejected_df = batch_df.filter(~has_id).withColumn(
                REASON, lit("missing_required")
            )
            incoming_df = batch_df.filter(has_id).withColumns(
                {"source_rows": lit(1), "in_conflict": lit(False)}
            )
            merged_df = _merge_products(
                self.table.matching(incoming_df, buckets).unionByName(incoming_df)
            )
            staged_products, _ = run_concurrently(
                self.spark,
                lambda: self.table.draft(
                    merged_df.select("*", id_bucket(PRODUCTS.key)), batch
                ),
                lambda: self.warehouse.quarantine(
                    batch_partition_path(self.quarantine, batch), rejected_df
                ),
            )
        self.table.put(staged_products, batch)

    def result(self) -> DataFrame:
        return self.table.read()


class LowStockAlerts(InboxStream):
    """Alert when incoming sales reduce a product's stock on hand to its reorder level or below.

    Exact duplicate sales are counted once. Units sold only increase, so alerts are never retracted.
    Sales are subtracted from a single inventory snapshot, so the product dimension must not change
    during the lifetime of the stream.
    """

    name = "low_stock_alerts"
    schema = SALES.schema
    reads = (PRODUCTS.model_table,)

    @cached_property
    def table(self) -> KeyedTable:
        """Remaining stock for each monitored product that has sales."""
        schema = (
            "product_id string, stock_on_hand int, reorder_level int, units_sold bigint, "
            "remaining_stock bigint, is_alert boolean"
        )
        return KeyedTable(self.spark, f"{self.folder}/stock_levels", schema)

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        sales_df = batch_df.filter(reduces_stock())
        deduct_stock = partial(self._take_off, batch)
        seen_rows = SeenRowsStore(batch_df.sparkSession, self.folder, self.schema)
        seen_rows.pass_on_new(sales_df, SALES.key, batch, deduct_stock)

    def _take_off(self, batch: MicroBatch, sales_df: DataFrame) -> None:
        monitored_df = self.warehouse.model(PRODUCTS).read().filter(~is_low_stock())
        remaining_stock = col("stock_on_hand") - col("units_sold")
        with ScratchDir(self.spark) as scratch:
            units_sold_df, buckets = save_with_buckets(
                units_sold(sales_df), PRODUCTS.key, scratch
            )
            combined_df = self.table.matching(units_sold_df, buckets).unionByName(
                units_sold_df, allowMissingColumns=True
            )
            totals_df = combined_df.groupBy(PRODUCTS.key).agg(
                F.sum("units_sold").alias("units_sold")
            )
            stock_levels_df = totals_df.join(monitored_df, PRODUCTS.key).select(
                "*",
                remaining_stock.alias("remaining_stock"),
                (remaining_stock <= col("reorder_level")).alias("is_alert"),
                id_bucket(PRODUCTS.key),
            )
            self.table.put(self.table.draft(stock_levels_df, batch), batch)

    def result(self) -> DataFrame:
        return self.table.read().filter("is_alert").drop("is_alert")


def _merge_products(df: DataFrame) -> DataFrame:
    value_columns = PRODUCTS.columns[1:]
    value_struct = struct(*value_columns)
    has_conflict = bool_or("in_conflict") | ~F.min(value_struct).eqNullSafe(
        F.max(value_struct)
    )
    return df.groupBy(PRODUCTS.key).agg(
        *(F.max(name).alias(name) for name in value_columns),
        F.sum("source_rows").alias("source_rows"),
        has_conflict.alias("in_conflict"),
    )
