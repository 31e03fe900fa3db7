"""Profile missing values in point-of-sale data and test whether they occur at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayname,
    isnotnull,
    isnull,
    sqrt,
    try_divide,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.functions.measures import is_incomplete, share
from tillbook.operators.frames import create_labels_df

# Categorical attributes of a sale that could explain missing values.
FACTORS = ("store_id", "payment_method", "channel", "customer_type", "weekday")


def with_factors(sales: DataFrame) -> DataFrame:
    """Add the derived factor ``weekday`` and the outcome column ``is_incomplete``."""
    return sales.withColumns(
        {"weekday": dayname("txn_date"), "is_incomplete": is_incomplete()}
    )


def count_gaps_by_level(sales: DataFrame) -> DataFrame:
    """Count all ``sales`` and incomplete sales (``gaps``) by ``factor`` and ``level``."""
    return (
        with_factors(sales)
        .unpivot("is_incomplete", list(FACTORS), "factor", "level")
        .groupBy("factor", "level")
        .agg(count("*").alias("sales"), count_if("is_incomplete").alias("gaps"))
    )


def capture_gap_by_store_month(fact: DataFrame) -> DataFrame:
    """Count missing quantities, prices and customer types by store and month."""
    missing_quantity = isnull("quantity")
    missing_price = isnull("unit_price")
    monthly_counts = fact.groupBy(
        "store_id", month_start("txn_date").alias("month_start")
    ).agg(
        count("*").alias("transaction_count"),
        count_if(missing_quantity).alias("missing_quantity"),
        count_if(missing_price).alias("missing_price"),
        count_if(missing_quantity & missing_price).alias("missing_both"),
        count_if(isnull("customer_type")).alias("missing_customer_type"),
        count_if(is_incomplete()).alias("incomplete_sales"),
    )
    return monthly_counts.withColumn(
        "incomplete_share", share(col("incomplete_sales"), col("transaction_count"))
    )


def capture_gap_association(fact: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each factor and ``is_incomplete``.

    The statistics are null when a factor has only one level or all sales have the same outcome.
    """
    factor_window = Window.partitionBy("factor")
    level_counts = count_gaps_by_level(fact).withColumn(
        "rate", F.sum("gaps").over(factor_window) / F.sum("sales").over(factor_window)
    )
    expected = col("sales") * col("rate")
    chi_square_term = try_divide(
        (col("gaps") - expected) ** 2, expected * (1 - col("rate"))
    )
    factor_stats = (
        level_counts.unionByName(
            create_labels_df(fact.sparkSession, "factor", FACTORS),
            allowMissingColumns=True,
        )
        .groupBy("factor")
        .agg(
            count("sales").alias("level_count"),
            F.sum("sales").alias("sales"),
            F.sum(chi_square_term).alias("statistic"),
        )
    )

    def when_testable(value: Column) -> Column:
        return when((col("level_count") > 1) & isnotnull("statistic"), value)

    return factor_stats.select(
        "factor",
        "level_count",
        when_testable(col("statistic")).alias("chi_square"),
        when_testable(col("level_count") - 1).alias("degrees_of_freedom"),
        when_testable(sqrt(col("statistic") / col("sales"))).alias("cramers_v"),
    )
