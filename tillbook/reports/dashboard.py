"""Build the tables for the dashboard's overview and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, grouping_id

from tillbook.functions.dates import month_start
from tillbook.functions.measures import (
    is_flagged,
    is_incomplete,
    is_usable,
    line_revenue,
    share,
    total_count,
    total_money,
    usable_revenue,
)
from tillbook.operators.frames import alias_columns
from tillbook.operators.joins import join_dimension, skew_safe_join
from tillbook.reports.revenue import usable_sales


def sales_overview(fact: DataFrame) -> DataFrame:
    """Return one row of KPIs: transaction counts, revenue and the share of incomplete sales."""
    totals = fact.agg(
        *alias_columns(_transaction_counts()), usable_revenue().alias("gross_revenue")
    )
    incomplete_share = share(col("incomplete_transactions"), col("all_transactions"))
    return totals.withColumn("incomplete_share", incomplete_share)


def usable_sales_extract(
    fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Denormalize usable sales with their store and product attributes and ``line_revenue``."""
    with_store = join_dimension(usable_sales(fact), dim_store, "store_id")
    return join_dimension(with_store, dim_product, "product_id").select(
        "transaction_id",
        "txn_date",
        "store_id",
        "store_name",
        "city",
        "region",
        "product_id",
        "product_name",
        "category",
        "channel",
        "payment_method",
        "customer_type",
        "quantity",
        "unit_price",
        line_revenue().alias("line_revenue"),
    )


def dashboard_slices(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute the KPIs for every combination of month, store, category and channel filters.

    ``slice_mask`` is a bitmask of the unset filters: 8, 4, 2 and 1 respectively. Sales are
    pre-aggregated to the finest grain, so only those totals are expanded into the 16 grouping sets.
    """
    filter_columns = ("month_start", "store_id", "category", "channel")
    counts = _transaction_counts()
    pre_aggregated = (
        skew_safe_join(
            fact, dim_product.select("product_id", "category"), "product_id", "left"
        )
        .withColumn("month_start", month_start("txn_date"))
        .groupBy(*filter_columns)
        .agg(*alias_columns(counts), usable_revenue().alias("gross_revenue"))
    )
    slices = pre_aggregated.cube(*filter_columns).agg(
        grouping_id().cast("int").alias("slice_mask"),
        *(total_count(name).alias(name) for name in counts),
        total_money("gross_revenue").alias("gross_revenue"),
    )
    return slices.select("slice_mask", *filter_columns, *counts, "gross_revenue")


def _transaction_counts() -> dict[str, Column]:
    return {
        "all_transactions": count("*"),
        "usable_transactions": count_if(is_usable()),
        "incomplete_transactions": count_if(is_incomplete()),
        "flagged_transactions": count_if(is_flagged()),
    }
