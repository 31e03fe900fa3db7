"""Replay the tables in a data directory through the streams and return the final results.

Each replay runs several micro-batches and restarts from its checkpoint once. It uses a warehouse
at ``out_dir``, which defaults to a new subdirectory of the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import MODEL_TABLES
from tillbook.sources.copies import copy_into_warehouse, open_warehouse
from tillbook.sources.tables import read_table
from tillbook.streaming.monitors import DailyStoreRevenue, ExportQuality
from tillbook.streaming.sales import CleanSales, FactLoad
from tillbook.streaming.stock import LowStockAlerts, ProductUpsert


def stream_clean_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cleaned sales after streaming the full raw export."""
    stream = CleanSales(open_warehouse(spark, out_dir))
    return stream.replay(read_table(spark, data_dir, "raw_sales"))


def stream_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return counts of staged sales loaded into the fact table and of rejections by reason."""
    stream = FactLoad(copy_into_warehouse(spark, data_dir, out_dir, *MODEL_TABLES))
    return stream.replay(read_table(spark, data_dir, "stg_sales"))


def stream_daily_store_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return daily transaction counts and revenue per store, including late-arriving sales."""
    stream = DailyStoreRevenue(
        copy_into_warehouse(spark, data_dir, out_dir, "dim_store")
    )
    return stream.replay(read_table(spark, data_dir, "fact_sales"))


def stream_export_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return data quality counts for the sales files by received date."""
    stream = ExportQuality(open_warehouse(spark, out_dir))
    return stream.replay(
        read_table(spark, data_dir, "export_lines"), together="file_id"
    )


def stream_product_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the inventory records merged into one row per product, with conflicts flagged."""
    stream = ProductUpsert(open_warehouse(spark, out_dir))
    return stream.replay(read_table(spark, data_dir, "raw_inventory"))


def stream_low_stock_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the products whose stock the streamed sales reduced to the reorder level or below."""
    stream = LowStockAlerts(
        copy_into_warehouse(spark, data_dir, out_dir, "dim_product")
    )
    return stream.replay(read_table(spark, data_dir, "stg_sales"))
