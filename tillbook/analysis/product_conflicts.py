"""Measure how sensitive the reports are to conflicting staged product records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from tillbook.functions.measures import total_money
from tillbook.operators.joins import skew_safe_join
from tillbook.reports.revenue import revenue_by
from tillbook.reports.stock import is_low_stock


def provisional_low_stock(stg_product: DataFrame) -> DataFrame:
    """Return products with low stock in any staged row or by their placeholder (maximum) values.

    The status is ``confirmed`` if all comparable rows show low stock, otherwise ``provisional``.
    """
    low_by_placeholder = F.max("stock_on_hand") <= F.max("reorder_level")
    products = (
        stg_product.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            count(is_low_stock()).alias("comparable_rows"),
            count_if(is_low_stock()).alias("low_rows"),
            F.min("stock_on_hand").alias("min_stock"),
            F.max("stock_on_hand").alias("max_stock"),
            coalesce(low_by_placeholder, lit(False)).alias("low_by_placeholder"),
        )
    )
    any_low = col("low_rows") > 0
    all_low = any_low & (col("low_rows") == col("comparable_rows"))
    return products.filter(any_low | col("low_by_placeholder")).withColumn(
        "status", when(all_low, "confirmed").otherwise("provisional")
    )


def category_revenue_bounds(stg_sales: DataFrame, stg_product: DataFrame) -> DataFrame:
    """Compute the lower bound, placeholder value and upper bound of staged revenue per category.

    A product with conflicting categories counts towards the upper bound (``possible_revenue``) of
    each and is excluded from the lower bounds (``certain_revenue``).
    """
    product_categories = stg_product.select("product_id", "category").distinct()
    products = product_categories.groupBy("product_id").agg(
        (count("category") > 1).alias("disputed"),
        F.max("category").alias("placeholder"),
    )
    product_revenue = products.join(
        revenue_by(stg_sales, "product_id"), "product_id", "left"
    )
    is_placeholder = col("category").eqNullSafe(col("placeholder"))
    revenue = col("gross_revenue")
    return (
        skew_safe_join(product_categories, product_revenue, "product_id")
        .filter(isnotnull("category") | is_placeholder)
        .groupBy("category")
        .agg(
            total_money(when(~col("disputed"), revenue)).alias("certain_revenue"),
            total_money(when(is_placeholder, revenue)).alias("placeholder_revenue"),
            total_money(revenue).alias("possible_revenue"),
            count_if("disputed").alias("disputed_products"),
        )
    )
