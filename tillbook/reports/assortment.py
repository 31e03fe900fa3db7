"""Product assortment reports: best sellers, margins, and drivers of each store's average sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    when,
)

from tillbook.functions.measures import line_revenue, share, total_money
from tillbook.operators.frames import with_totals
from tillbook.operators.joins import join_dimension, drop_orphan_rows
from tillbook.operators.ordering import top_n_per_group
from tillbook.reports.revenue import revenue_by, sale_aggregates, usable_sales


def top_products_per_store(
    fact: DataFrame, dim_product: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each store's top products by revenue, with their share of the store's revenue.

    The store total is computed in the same aggregation and ranked ahead of its products, which
    avoids a second scan of the sales.
    """
    totals = (
        drop_orphan_rows(usable_sales(fact), {"product_id": dim_product})
        .groupingSets(
            [["store_id", "product_id"], ["store_id"]], "store_id", "product_id"
        )
        .agg(F.sum("quantity").alias("units_sold"), *sale_aggregates())
    )
    sort_order = [isnotnull("product_id"), desc("gross_revenue"), asc("product_id")]
    ranked = top_n_per_group(totals, ["store_id"], sort_order, limit + 1, "place")
    store_revenue = first("gross_revenue").over(
        Window.partitionBy("store_id").orderBy("place")
    )
    shares = ranked.withColumn(
        "share_of_store", share(col("gross_revenue"), store_revenue)
    )
    return join_dimension(shares, dim_product, "product_id").select(
        "store_id",
        (col("place") - 1).alias("revenue_rank"),
        "product_id",
        "product_name",
        "category",
        "units_sold",
        "gross_revenue",
        "share_of_store",
    )


def margin_by_supplier(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin by supplier, reporting sales of unknown cost separately."""
    cost = line_revenue(price="unit_cost")
    return (
        join_dimension(usable_sales(fact), dim_product, "product_id")
        .groupBy("supplier")
        .agg(
            *sale_aggregates(),
            total_money(when(isnull("unit_cost"), line_revenue())).alias(
                "uncosted_revenue"
            ),
            total_money(cost).alias("cost_of_goods"),
            total_money(line_revenue() - cost).alias("gross_margin"),
            count_if(col("unit_price") < col("unit_cost")).alias("below_cost_sales"),
        )
    )


def store_mix_or_upsell(fact: DataFrame) -> DataFrame:
    """Decompose the gap between store and chain average sale into mix, quantity and price effects.

    ``avg_at_chain_terms`` values the store's sales at each product's chain-wide mean quantity and
    price, which isolates its product mix. ``avg_at_chain_prices`` uses the store's own quantities,
    and ``avg_sale`` also uses its own prices.
    """

    def chain_mean(column: str) -> Column:
        # Each window partition has one row per store selling the product, regardless of volume.
        product_window = Window.partitionBy("product_id")
        return share(
            F.sum(column).over(product_window),
            F.sum("transaction_count").over(product_window),
        )

    def store_mean(total: Column) -> Column:
        return share(F.sum(total), F.sum("transaction_count"))

    store_product_totals = (
        usable_sales(fact)
        .groupBy("store_id", "product_id")
        .agg(
            *sale_aggregates(),
            F.sum("quantity").alias("units"),
            F.sum("unit_price").alias("prices"),
        )
        .withColumns(
            {"chain_quantity": chain_mean("units"), "chain_price": chain_mean("prices")}
        )
    )
    chain_value = col("chain_quantity") * col("chain_price")
    store_averages = store_product_totals.groupBy("store_id").agg(
        F.sum("transaction_count").alias("transaction_count"),
        store_mean(col("transaction_count") * chain_value).alias("avg_at_chain_terms"),
        store_mean(col("units") * col("chain_price")).alias("avg_at_chain_prices"),
        store_mean(col("gross_revenue")).alias("avg_sale"),
    )
    chain_average = share(col("gross_revenue"), col("transaction_count"))
    return with_totals(
        store_averages, revenue_by(fact).select(chain_average.alias("chain_avg_sale"))
    )
