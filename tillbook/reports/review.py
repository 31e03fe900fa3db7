"""Reports listing the sales excluded from revenue, for client review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, isnotnull, when

from tillbook.functions.measures import is_flagged, is_incomplete
from tillbook.operators.counting import row_count
from tillbook.operators.ordering import order_report


def negative_quantity_review(fact_df: DataFrame) -> DataFrame:
    """List flagged sales, oldest first, to be classified as returns or data entry errors."""
    flagged_df = fact_df.filter(is_flagged()).select(
        "transaction_id", "txn_date", "store_id", "product_id", "quantity"
    )
    return order_report(flagged_df, asc("txn_date"), ["transaction_id"])


def count_incomplete_sales(fact_df: DataFrame) -> DataFrame:
    """Count sales with a missing quantity or price, whether or not they are flagged."""
    return row_count(fact_df.filter(is_incomplete()), "unusable_rows")


def incomplete_sales(fact_df: DataFrame) -> DataFrame:
    """Return sales with a missing quantity or price; ``missing_field`` indicates which."""
    missing_field = (
        when(isnotnull("unit_price"), "quantity")
        .when(isnotnull("quantity"), "unit_price")
        .otherwise("both")
    )
    return fact_df.filter(is_incomplete()).withColumn("missing_field", missing_field)
