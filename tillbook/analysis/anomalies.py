"""Detect possible missing exports and price entry errors for review, without correcting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lag,
    lit,
    when,
)

from tillbook.operators.joins import skew_safe_join
from tillbook.operators.ordering import lower_median_price
from tillbook.schema import Period


def store_reporting_gaps(
    fact_df: DataFrame, dim_store_df: DataFrame, period: Period, min_days: int = 3
) -> DataFrame:
    """Return each store's gaps of at least ``min_days`` days without sales in ``period``.

    A sentinel row is added for every store on the day after the period. It closes any trailing
    gap and gives a store with no sales a single gap spanning the whole period.
    """
    stores_df = dim_store_df.select("store_id")
    period_sales_df = fact_df.filter(col("txn_date").between(period.first, period.last))
    sentinel_df = stores_df.withColumn("txn_date", date_add(lit(period.last), 1))
    store_dates_df = (
        period_sales_df.select("store_id", "txn_date")
        .unionByName(sentinel_df)
        .distinct()
    )
    previous_date = lag("txn_date").over(
        Window.partitionBy("store_id").orderBy("txn_date")
    )
    gap_bounds_df = skew_safe_join(store_dates_df, stores_df, "store_id").select(
        "store_id",
        coalesce(date_add(previous_date, 1), lit(period.first)).alias("gap_start"),
        date_sub("txn_date", 1).alias("gap_end"),
    )
    gaps_df = gap_bounds_df.withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
    return gaps_df.filter(col("gap_days") >= min_days)


def price_outliers(fact_df: DataFrame, factor: int = 5) -> DataFrame:
    """Return sales priced <= 0, or at least ``factor`` times above or below the product median."""
    price = col("unit_price")
    median_price = col("usual_price")
    medians_df = lower_median_price(
        fact_df.filter(price > 0), "product_id", "unit_price", "usual_price"
    )
    outlier_reason = (
        when(price <= 0, "not_positive")
        .when(price >= median_price * factor, "too_high")
        .when(price * factor <= median_price, "too_low")
    )
    return (
        skew_safe_join(
            fact_df.filter(price.isNotNull()),
            medians_df,
            "product_id",
            "left",
            match_nulls=True,
        )
        .select(
            "transaction_id",
            "product_id",
            price,
            median_price,
            outlier_reason.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )
