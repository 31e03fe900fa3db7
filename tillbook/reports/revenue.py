"""Revenue reports over usable sales, grouped by each dimension the client reports on.

Sales are pre-aggregated by join key before any dimension join, so a hot store or product key
reaches the join as one row. Null attributes form their own group: the online store has no city
and must not be dropped. Window functions run only over aggregated report rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, grouping, lag, when

from tillbook.functions.dates import month_start
from tillbook.functions.measures import (
    average_sale,
    is_usable,
    line_revenue,
    share,
    total_count,
    total_money,
    usable_revenue,
)
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordering import order_report

MEASURES = ("transaction_count", "gross_revenue")


def usable_sales(fact_df: DataFrame) -> DataFrame:
    """Filter to sales that count as revenue: unflagged, with both quantity and price."""
    return fact_df.filter(is_usable())


def sale_aggregates() -> list[Column]:
    """Return the transaction count and gross revenue aggregates for individual sales."""
    return [
        count("*").alias("transaction_count"),
        total_money(line_revenue()).alias("gross_revenue"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the transaction count and gross revenue aggregates for pre-aggregated rows."""
    return [
        total_count("transaction_count").alias("transaction_count"),
        total_money("gross_revenue").alias("gross_revenue"),
    ]


def revenue_by(fact_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate transaction count and revenue of usable sales by the given fact columns."""
    return usable_sales(fact_df).groupBy(*keys).agg(*sale_aggregates())


def sales_and_revenue_by(
    df: DataFrame, key: str, count_col: str, revenue_col: str
) -> DataFrame:
    """Per key, count all sales as ``count_col`` and sum usable revenue as ``revenue_col``."""
    return df.groupBy(key).agg(
        count("*").alias(count_col), usable_revenue().alias(revenue_col)
    )


def revenue_share(*keys: str) -> Column:
    """Return each row's share of total revenue over a window partitioned by ``keys``."""
    return share(
        col("gross_revenue"), F.sum("gross_revenue").over(Window.partitionBy(*keys))
    )


def order_by_revenue_desc(report_df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Order a report by revenue, descending."""
    return order_report(report_df, desc("gross_revenue"), tiebreakers)


def revenue_by_store(fact_df: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Report transactions, revenue and average sale by store name and city, by revenue desc."""
    stores_df = revenue_by(fact_df, "store_id").join(dim_store, "store_id")
    report_df = stores_df.groupBy("store_name", "city").agg(*rollup_aggregates())
    report_df = report_df.withColumn("avg_transaction_value", average_sale())
    return order_by_revenue_desc(report_df, "store_name", "city")


def revenue_by_category(fact_df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Report transactions and revenue by product category, highest revenue first."""
    products_df = revenue_by(fact_df, "product_id").join(dim_product, "product_id")
    return order_by_revenue_desc(
        products_df.groupBy("category").agg(*rollup_aggregates()), "category"
    )


def revenue_by_channel(fact_df: DataFrame) -> DataFrame:
    """Report transactions and revenue by each sale's channel, which is independent of its store."""
    return revenue_by(fact_df, "channel")


def revenue_by_location(fact_df: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Roll up totals by store, city, region and chain.

    ``location_level`` distinguishes subtotal rows from groups with a null city or region.
    """
    location_cols = ("region", "city", "store_id")
    level = (
        when(grouping("region") == 1, "chain")
        .when(grouping("city") == 1, "region")
        .when(grouping("store_id") == 1, "city")
        .otherwise("store")
    )
    stores_df = revenue_by(fact_df, "store_id").join(dim_store, "store_id")
    totals_df = stores_df.rollup(*location_cols).agg(
        level.alias("location_level"),
        count("*").alias("selling_stores"),
        *rollup_aggregates(),
    )
    return totals_df.select(
        "location_level", *location_cols, "selling_stores", *MEASURES
    )


def channel_category_mix(fact_df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Report revenue and its shares by channel and category, to identify weak online categories."""
    products_df = join_dimension(
        revenue_by(fact_df, "channel", "product_id"), dim_product, "product_id"
    )
    return (
        products_df.groupBy("channel", "category")
        .agg(*rollup_aggregates())
        .withColumns(
            {
                "avg_transaction_value": average_sale(),
                "share_of_channel": revenue_share("channel"),
                "share_of_category": revenue_share("category"),
            }
        )
    )


def customer_type_revenue(fact_df: DataFrame) -> DataFrame:
    """Report monthly revenue by customer type. A missing type is its own group, not a walk-in."""
    window = Window.partitionBy("customer_type").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    monthly_df = revenue_by(
        fact_df, month_start("txn_date").alias("month_start"), "customer_type"
    )
    return monthly_df.withColumns(
        {
            "avg_transaction_value": average_sale(),
            "share_of_month": revenue_share("month_start"),
            "previous_month_revenue": when(
                is_consecutive, lag("gross_revenue").over(window)
            ),
        }
    )
