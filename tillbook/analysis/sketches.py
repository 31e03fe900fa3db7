"""Profile large tables using single-pass, fixed-memory sketches with known error bounds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

from tillbook.functions.measures import line_revenue, total_count
from tillbook.operators.cleaning import nullify_missing
from tillbook.operators.joins import skew_safe_join
from tillbook.reports.revenue import usable_sales
from tillbook.schema import LINE_VALUE_TYPE
from tillbook.sources.scratch import materialize

# Per-partition sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Tracking this many items bounds the count error at 0.04% of all rows.
_MAX_TRACKED_ITEMS = 10_000
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p95": 0.95}
# Below this quantity, a sale's value has at most 15 digits and round-trips through a double.
_EXACT_UNITS = 100_000


def approx_export_cardinality(raw: DataFrame) -> DataFrame:
    """Return the non-missing and approximate distinct counts for each column of a raw export."""

    def build_sketch(name: str) -> Column:
        sketch = hll_sketch_agg(name, _HLL_LG_CONFIG_K)
        return struct(count(name).alias("filled"), sketch.alias("sketch")).alias(name)

    def estimate_cardinality(name: str) -> Column:
        non_null_count = total_count(f"{name}.filled")
        estimate = hll_sketch_estimate(hll_union_agg(f"{name}.sketch"))
        return struct(lit(name), non_null_count, least(estimate, non_null_count))

    partials = (
        nullify_missing(raw)
        .groupBy(_merge_group())
        .agg(*map(build_sketch, raw.columns))
    )
    merged = partials.agg(
        array(*map(estimate_cardinality, raw.columns)).alias("columns")
    )
    return merged.select(
        inline("columns").alias("column_name", "filled_rows", "approx_distinct")
    )


def approx_frequent_values(
    raw: DataFrame, column: str, min_share: float = 0.0035
) -> DataFrame:
    """Return values with an estimated frequency of at least ``min_share``, and approximate counts.

    Missing values are excluded from both the results and ``total_rows``.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must be between 0.001 and 1; rarer values drown in the error"
        )
    values = nullify_missing(raw.select(column)).filter(isnotnull(column))
    max_items = lit(_MAX_TRACKED_ITEMS)
    partials = values.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col(column), max_items).alias(
            "sketch"
        ),
    )
    merged = partials.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    estimates = merged.select(inline(top_k).alias(column, "approx_rows"), "total_rows")
    return estimates.filter(col("approx_rows") >= col("total_rows") * min_share)


def approx_sale_value_quantiles(fact: DataFrame) -> DataFrame:
    """Return the min, max and approximate p25, p50 and p95 of each store's usable sale values.

    Every estimate is an actual sale value from that store. The sketch stores doubles, so the rare
    values that exceed double precision are recovered with a second scan, which uses file statistics
    to skip the remaining data.
    """
    sales = usable_sales(fact).withColumn("value", line_revenue())
    quantiles = percentile_approx(
        col("value").cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    stats = sales.groupBy("store_id").agg(
        count("*").alias("transaction_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
    bulk_sales = sales.filter(~col("quantity").between(-_EXACT_UNITS, _EXACT_UNITS))
    by_estimate = bulk_sales.groupBy(
        "store_id", col("value").cast("double").alias("estimate")
    )
    exact_values = materialize(by_estimate.agg(F.min("value").alias("exact")))
    for name in _QUANTILES:
        lookup = exact_values.withColumnRenamed("estimate", name)
        stats = skew_safe_join(stats, lookup, ["store_id", name], "left")
        stats = stats.withColumn(
            name, coalesce("exact", col(name).cast(LINE_VALUE_TYPE))
        )
        stats = stats.drop("exact")
    return stats.select(
        "store_id", "transaction_count", "min_value", *_QUANTILES, "max_value"
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
