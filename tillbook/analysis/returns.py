"""Assess whether negative quantities are returns or entry errors, and the impact on revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from tillbook.functions.measures import (
    is_flagged,
    is_incomplete,
    is_unflagged,
    line_revenue,
    reduces_stock,
    total_money,
    usable_revenue,
)
from tillbook.operators.joins import skew_safe_join
from tillbook.sources.scratch import ScratchDir, materialize

# A return can only match a sale with the same store, product and price.
_SALE_MATCH_KEYS = ["store_id", "product_id", "unit_price"]
_RETURN_MATCH_KEYS = [*_SALE_MATCH_KEYS, "return_date", "units"]


def negative_quantity_scenarios(fact: DataFrame) -> DataFrame:
    """Compute store revenue with flagged sales excluded, treated as returns, or as entry errors."""

    def total_revenue(flagged_value: Column) -> Column:
        return total_money(
            when(is_unflagged(), line_revenue()).when(is_flagged(), flagged_value)
        )

    unsigned_value = F.abs(col("quantity").cast("bigint")) * col("unit_price")
    return fact.groupBy("store_id").agg(
        count_if(is_flagged()).alias("flagged_sales"),
        count_if(is_flagged() & is_incomplete()).alias("unvalued_flagged_sales"),
        usable_revenue().alias("reported_revenue"),
        total_revenue(line_revenue()).alias("revenue_as_returns"),
        total_revenue(unsigned_value).alias("revenue_as_entry_errors"),
    )


def match_returns_to_sales(fact: DataFrame, lookback_days: int = 30) -> DataFrame:
    """For each flagged negative sale, count the candidate original sales and identify the latest.

    A candidate is unflagged, has the same store, product and price, has at least as many units,
    and occurred at most ``lookback_days`` before the return. One sale may match several returns.

    To avoid a many-to-many join, returns are deduplicated and sales are pre-aggregated. Each
    distinct return is expanded to the sale dates in its lookback window. On each date, a running
    total in descending order of quantity then counts the sales with enough units.
    """
    negative_sales = fact.filter(is_flagged() & (col("quantity") < 0)).select(
        "transaction_id",
        *_SALE_MATCH_KEYS,
        col("txn_date").alias("return_date"),
        (-col("quantity").cast("bigint")).alias("units"),
    )
    with ScratchDir(fact.sparkSession) as scratch:
        returns = scratch.save(negative_sales)
        return_keys = returns.select(*_SALE_MATCH_KEYS).distinct()
        sale_counts = scratch.save(
            skew_safe_join(
                fact.filter(reduces_stock()), return_keys, _SALE_MATCH_KEYS, "left_semi"
            )
            .groupBy(
                *_SALE_MATCH_KEYS,
                "txn_date",
                col("quantity").cast("bigint").alias("units"),
            )
            .agg(count("*").alias("sales"), F.max("transaction_id").alias("sale_id"))
        )
        return materialize(_match_candidate_sales(returns, sale_counts, lookback_days))


def _match_candidate_sales(
    returns: DataFrame, sale_counts: DataFrame, lookback_days: int
) -> DataFrame:
    distinct_returns = returns.select(*_RETURN_MATCH_KEYS).distinct()
    by_units_desc = Window.partitionBy(*_SALE_MATCH_KEYS, "txn_date").orderBy(
        desc("units")
    )
    daily_candidates = (
        sale_counts.unionByName(
            _expand_returns_by_sale_date(distinct_returns, sale_counts, lookback_days),
            allowMissingColumns=True,
        )
        .select(
            *_RETURN_MATCH_KEYS,
            "txn_date",
            F.sum("sales").over(by_units_desc).alias("sales"),
            F.max("sale_id").over(by_units_desc).alias("sale_id"),
        )
        .filter(isnotnull("return_date") & isnotnull("sales"))
    )
    matches = daily_candidates.groupBy(*_RETURN_MATCH_KEYS).agg(
        F.sum("sales").alias("sales"),
        F.max(struct("txn_date", "sale_id")).alias("latest"),
    )
    return skew_safe_join(returns, matches, _RETURN_MATCH_KEYS, "left").select(
        "transaction_id",
        coalesce("sales", lit(0)).alias("candidate_sales"),
        col("latest.sale_id").alias("matched_transaction_id"),
        datediff("return_date", "latest.txn_date").alias("days_between"),
    )


def _expand_returns_by_sale_date(
    returns: DataFrame, sale_counts: DataFrame, lookback_days: int
) -> DataFrame:
    """Expand each return to one row per ``txn_date`` with matching sales in its lookback window.

    This is a binned range join. Bins are as long as the lookback window, so each return only needs
    the sale dates from its own bin and the previous one.
    """

    def date_bin(date_col: str) -> Column:
        return floor(unix_date(date_col) / (lookback_days + 1))

    sale_dates = sale_counts.groupBy(
        *_SALE_MATCH_KEYS, date_bin("txn_date").alias("block")
    ).agg(collect_set("txn_date").alias("days"))
    return_bin = date_bin("return_date")
    binned_returns = returns.withColumn(
        "block", explode(array(return_bin - 1, return_bin))
    )
    return (
        skew_safe_join(binned_returns, sale_dates, [*_SALE_MATCH_KEYS, "block"])
        .select(*_RETURN_MATCH_KEYS, explode("days").alias("txn_date"))
        .filter(datediff("return_date", "txn_date").between(0, lookback_days))
    )
