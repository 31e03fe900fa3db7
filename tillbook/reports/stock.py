"""Low-stock and restock priority reports. Null stock is never treated as zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    greatest,
    lit,
    try_divide,
    try_mod,
)

from tillbook.functions.measures import share, reduces_stock
from tillbook.operators.frames import with_totals
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.ordering import number_rows, order_report


def is_low_stock() -> Column:
    """Return whether stock is at or below the reorder level, or null if either is null."""
    return col("stock_on_hand") <= col("reorder_level")


def low_stock(dim_product: DataFrame) -> DataFrame:
    """Return products at or below their reorder level, lowest stock first."""
    low_stock_df = dim_product.filter(is_low_stock()).select(
        "product_id", "product_name", "stock_on_hand", "reorder_level"
    )
    return order_report(low_stock_df, asc("stock_on_hand"), ["product_id"])


def units_sold(sales_df: DataFrame) -> DataFrame:
    """Sum units sold per product. Flagged sales are not netted against the total."""
    sold_df = sales_df.filter(reduces_stock())
    return sold_df.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))


def restock_priorities(dim_product: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Rank low-stock products by trading days of cover, ascending.

    Products with no sales rank last. Ties are broken by most units sold, then by lowest ID.
    """
    low_stock_df = dim_product.filter(is_low_stock()).select(
        "product_id", "supplier", "stock_on_hand", "reorder_level"
    )
    sold_df = skew_safe_join(
        low_stock_df, units_sold(fact_df), "product_id", "left"
    ).fillna({"units_sold": 0})
    trading_days_df = fact_df.agg(count_distinct("txn_date").alias("trading_days"))
    stock = greatest("stock_on_hand", lit(0))
    units = col("units_sold")
    cover_df = with_totals(sold_df, trading_days_df).select(
        *sold_df.columns,
        share(stock * col("trading_days"), units).alias("days_of_cover"),
    )
    sort_keys = [chunk.asc_nulls_last() for chunk in _exact_quotient(stock, units)]
    return number_rows(
        cover_df, [*sort_keys, units.desc(), asc("product_id")], "priority"
    )


def _exact_quotient(dividend: Column, divisor: Column) -> list[Column]:
    """Divide an int by a bigint to 38 decimal places using two-step long division.

    A zero divisor yields null. Unequal quotients always differ at this precision, whereas
    doubles may compare equal.
    """
    decimal_type = "decimal(38,0)"
    scale_factor = lit(str(10**19)).cast(decimal_type)
    chunks = []
    for _ in range(2):
        scaled = dividend.cast(decimal_type) * scale_factor
        dividend = try_mod(scaled, divisor)
        chunks.append(try_divide(scaled - dividend, divisor))
    return chunks
