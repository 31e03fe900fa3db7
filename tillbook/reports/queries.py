"""Job entry points that run the reports on a directory of model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import assortment, breakdowns, dashboard, revenue, review, stock
from tillbook.sources.results import store_table
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table, read_tables

_MODEL = ("fact_sales", "dim_store", "dim_product")
_SALES_AND_STORES = ("fact_sales", "dim_store")
_SALES_AND_PRODUCTS = ("fact_sales", "dim_product")


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, revenue and average sale by store, including the web shop (no city)."""
    return revenue.revenue_by_store(*read_tables(spark, data_dir, *_SALES_AND_STORES))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions and revenue by product category."""
    return revenue.revenue_by_category(
        *read_tables(spark, data_dir, *_SALES_AND_PRODUCTS)
    )


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions and revenue by sales channel."""
    return revenue.revenue_by_channel(read_table(spark, data_dir, "fact_sales"))


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from store to city, region and chain."""
    return revenue.revenue_by_location(
        *read_tables(spark, data_dir, *_SALES_AND_STORES)
    )


def channel_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of each channel, and each channel's share of each category."""
    return revenue.channel_category_mix(
        *read_tables(spark, data_dir, *_SALES_AND_PRODUCTS)
    )


def customer_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from members and other customers."""
    return revenue.customer_type_revenue(read_table(spark, data_dir, "fact_sales"))


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores, categories and channels by revenue and by volume."""
    return breakdowns.revenue_ranking(*read_tables(spark, data_dir, *_MODEL))


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each revenue breakdown sums to the total of usable sales."""
    return breakdowns.reconcile_report_totals(*read_tables(spark, data_dir, *_MODEL))


def negative_quantity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales flagged for a negative quantity, pending client review."""
    return review.negative_quantity_review(read_table(spark, data_dir, "fact_sales"))


def count_unusable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that can't be valued because their quantity or price was not recorded."""
    return review.count_incomplete_sales(read_table(spark, data_dir, "fact_sales"))


def incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a missing quantity or price, for the data-quality page."""
    return review.incomplete_sales(read_table(spark, data_dir, "fact_sales"))


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are due for reordering."""
    return stock.low_stock(read_table(spark, data_dir, "dim_product"))


def restock_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products due for reordering by how soon they will be out of stock."""
    return stock.restock_priorities(
        *read_tables(spark, data_dir, "dim_product", "fact_sales")
    )


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    return dashboard.sales_overview(read_table(spark, data_dir, "fact_sales"))


def usable_sales_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the denormalized table of usable sales that the dashboard reads."""
    extract = dashboard.usable_sales_extract(*read_tables(spark, data_dir, *_MODEL))
    return store_table(
        extract, out_dir or new_scratch_path(spark, "dashboard"), "usable_sales"
    )


def dashboard_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard KPIs for every combination of its four filters."""
    slices = dashboard.dashboard_slices(
        *read_tables(spark, data_dir, *_SALES_AND_PRODUCTS)
    )
    return store_table(
        slices, out_dir or new_scratch_path(spark, "dashboard"), "dashboard_slices"
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten products by revenue, to guide shelf space and promotions."""
    return assortment.top_products_per_store(
        *read_tables(spark, data_dir, *_SALES_AND_PRODUCTS)
    )


def margin_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and margin by supplier."""
    return assortment.margin_by_supplier(
        *read_tables(spark, data_dir, *_SALES_AND_PRODUCTS)
    )


def store_mix_or_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's average sale into product mix, quantity and price effects."""
    return assortment.store_mix_or_upsell(read_table(spark, data_dir, "fact_sales"))
