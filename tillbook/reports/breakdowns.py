"""Compare the revenue breakdowns and reconcile them with the overall total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    grouping,
    inline,
    isnull,
    lit,
    rank,
    struct,
    when,
)

from tillbook.functions.measures import average_sale, total_count, total_money
from tillbook.operators.frames import create_labels_df, with_totals
from tillbook.operators.joins import skew_safe_join
from tillbook.reports.revenue import (
    MEASURES,
    rollup_aggregates,
    revenue_by,
    revenue_share,
    sale_aggregates,
    usable_sales,
)

BREAKDOWNS = ("store", "region", "category", "channel")


def revenue_breakdowns(
    fact: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    names: Sequence[str] = BREAKDOWNS,
) -> DataFrame:
    """Compute several breakdowns in one scan, as ``breakdown, group_name, city`` plus the measures.

    ``city`` is populated only for the store breakdown.
    """
    keys = ("store_id", "product_id", "channel")
    totals = (
        usable_sales(fact)
        .groupingSets([[key] for key in keys], *keys)
        .agg((grouping("channel") == 0).alias("is_channel"), *sale_aggregates())
    )
    totals = skew_safe_join(
        totals, dim_store.withColumn("is_store", lit(True)), "store_id", "left"
    )
    totals = skew_safe_join(
        totals, dim_product.withColumn("is_product", lit(True)), "product_id", "left"
    )
    group_keys = {
        "store": _breakdown_group_key("store", "is_store", "store_name", col("city")),
        "region": _breakdown_group_key("region", "is_store", "region"),
        "category": _breakdown_group_key("category", "is_product", "category"),
        "channel": _breakdown_group_key("channel", "is_channel", "channel"),
    }
    matching_groups = array_compact(array(*(group_keys[name] for name in names)))
    labelled = totals.select(inline(matching_groups), *MEASURES)
    return labelled.groupBy("breakdown", "group_name", "city").agg(*rollup_aggregates())


def revenue_ranking(
    fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Rank stores, categories and channels by revenue and by volume; ties share a rank."""
    breakdown_window = Window.partitionBy("breakdown")
    groups = revenue_breakdowns(
        fact, dim_store, dim_product, ("store", "category", "channel")
    )
    return groups.withColumns(
        {
            "avg_transaction_value": average_sale(),
            "revenue_share": revenue_share("breakdown"),
            "revenue_rank": rank().over(
                breakdown_window.orderBy(desc("gross_revenue"))
            ),
            "volume_rank": rank().over(
                breakdown_window.orderBy(desc("transaction_count"))
            ),
        }
    )


def reconcile_report_totals(
    fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Reconcile the sum of each breakdown with an independently computed total of usable sales.

    ``null_key_sales`` counts the sales that would be lost by a tool that drops null group keys.
    """
    groups = revenue_breakdowns(fact, dim_store, dim_product)
    has_null_key = isnull("group_name") | (
        (col("breakdown") == "store") & isnull("city")
    )
    breakdown_totals = (
        groups.unionByName(
            create_labels_df(fact.sparkSession, "breakdown", BREAKDOWNS), True
        )
        .groupBy("breakdown")
        .agg(
            count("transaction_count").alias("group_count"),
            total_count("transaction_count").alias("grouped_sales"),
            total_money("gross_revenue").alias("grouped_revenue"),
            total_count(when(has_null_key, col("transaction_count"))).alias(
                "null_key_sales"
            ),
        )
    )
    is_balanced = (col("grouped_sales") == col("expected_sales")) & (
        col("grouped_revenue") == col("expected_revenue")
    )
    return with_totals(
        breakdown_totals, revenue_by(fact).toDF("expected_sales", "expected_revenue")
    ).select(
        "breakdown",
        "group_count",
        "grouped_sales",
        "grouped_revenue",
        "expected_sales",
        "expected_revenue",
        "null_key_sales",
        is_balanced.alias("balanced"),
    )


def _breakdown_group_key(
    breakdown: str, flag_column: str, name_column: str, city: Column | None = None
) -> Column:
    """Build the group key struct for a breakdown; null unless ``flag_column`` is true."""
    group_key = struct(
        lit(breakdown).alias("breakdown"),
        col(name_column).alias("group_name"),
        lit(city).cast("string").alias("city"),
    )
    return when(col(flag_column), group_key)
