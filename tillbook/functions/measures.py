"""Revenue eligibility predicates and exact decimal arithmetic shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when

from tillbook.schema import NEGATIVE_QUANTITY_FLAG, MONEY_TOTAL_TYPE


def is_flagged() -> Column:
    """Match sales excluded until the client classifies them as returns or data entry errors."""
    return col(NEGATIVE_QUANTITY_FLAG)


def is_unflagged() -> Column:
    """Match sales whose flag is false. A null flag is neither flagged nor unflagged."""
    return ~col(NEGATIVE_QUANTITY_FLAG)


def is_incomplete() -> Column:
    """Match sales with a null quantity or unit price, regardless of the flag."""
    return isnull("quantity") | isnull("unit_price")


def is_usable() -> Column:
    """Match sales that count as revenue: unflagged and complete, even if zero or negative."""
    return is_unflagged() & ~is_incomplete()


def reduces_stock() -> Column:
    """Match unflagged sales with a positive quantity, even if the price is missing."""
    return is_unflagged() & (col("quantity") > 0)


def line_revenue(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Multiply quantity by price without rounding, returning null if either is null."""
    return col(quantity) * col(price)


def total_count(count: Column | str) -> Column:
    """Sum counts or units, defaulting to 0."""
    return coalesce(F.sum(count), lit(0))


def total_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, defaulting to 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def usable_revenue() -> Column:
    """Sum revenue over only the sales in a group that satisfy :func:`is_usable`."""
    return total_money(when(is_usable(), line_revenue()))


def average_sale(
    revenue: str = "gross_revenue", count: str = "transaction_count"
) -> Column:
    """Compute revenue per sale, rounding to six decimals then two like SQL ``ROUND(AVG(x), 2)``."""
    # Spark rounds the quotient of a maximum-precision decimal to exactly six decimal places.
    average = col(revenue).cast("decimal(38,2)") / col(count)
    return F.round(average, 2).cast("decimal(22,2)")


def share(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
