"""Streams that maintain running metrics: daily revenue and input file quality."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tillbook.functions.measures import is_usable, total_count, usable_revenue
from tillbook.operators.joins import skew_safe_join
from tillbook.quality.files import QUALITY_COUNTS, daily_export_quality
from tillbook.schema import MONEY_TOTAL_TYPE, SALES, STORES
from tillbook.sources.published import MicroBatch, PublishedTable, partition_by_month
from tillbook.sources.scratch import ScratchDir
from tillbook.sources.tables import TABLE_SCHEMAS
from tillbook.streaming.inbox import InboxStream


class DailyStoreRevenue(InboxStream):
    """Maintain daily metrics per store; late sales update the row for their transaction date.

    The state holds one row per store and day, regardless of sales volume.
    """

    name = "daily_store_revenue"
    schema = SALES.schema
    reads = (STORES.model_table,)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.groupBy("txn_date", "store_id").agg(
            count("*").alias("all_transactions"),
            count_if(is_usable()).alias("usable_transactions"),
            usable_revenue().alias("gross_revenue"),
        )

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        store_names_df = (
            self.warehouse.model(STORES).read().select("store_id", "store_name")
        )
        with ScratchDir(self.spark) as scratch:
            daily_df = scratch.save(
                skew_safe_join(batch_df, store_names_df, "store_id", "left")
            )
            self.table.upsert(daily_df, ["txn_date", "store_id"], batch)

    def result(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def table(self) -> PublishedTable:
        """Transaction counts and revenue by date and store."""
        return self.own_table(
            "days",
            "txn_date date, store_id string, store_name string, all_transactions bigint, "
            f"usable_transactions bigint, gross_revenue {MONEY_TOTAL_TYPE}",
            partition_by_month("txn_date", "store_id"),
        )


class ExportQuality(InboxStream):
    """Count rejected, blank, undated, incomplete and late records by received date.

    All lines of a file must arrive in the same micro-batch, since parsing them needs the header.
    """

    name = "export_quality"
    schema = TABLE_SCHEMAS["export_lines"]

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        agg_exprs = [total_count(name).alias(name) for name in QUALITY_COUNTS]
        with ScratchDir(self.spark) as scratch:
            daily_df = self.table.read().unionByName(
                daily_export_quality(batch_df, scratch=scratch)
            )
            self.table.replace(daily_df.groupBy("received_date").agg(*agg_exprs), batch)

    def result(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def table(self) -> PublishedTable:
        """Data quality counts by received date."""
        counts_ddl = ", ".join(f"{name} bigint" for name in QUALITY_COUNTS)
        return self.own_table("days", f"received_date date, {counts_ddl}")
