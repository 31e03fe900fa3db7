"""Estimate the revenue missing from incomplete sales by reweighting instead of imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillbook.functions.measures import (
    is_unflagged,
    is_usable,
    total_money,
    usable_revenue,
)
from tillbook.operators.joins import skew_safe_join
from tillbook.sources.scratch import ScratchDir, materialize

MARGINS = ("payment_method", "channel", "store_id")


def reweighted_store_revenue(fact: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each store's reported revenue and an estimate that includes its incomplete sales.

    Uses raking (iterative proportional fitting): each iteration scales the weights of usable sales
    to match the unflagged sale counts by payment method, then channel, then store. Sales that match
    on all three share a weight, so they are scanned once and the iterations run on the aggregates.
    """
    initial_cells = (
        fact.filter(is_unflagged())
        .groupBy(*MARGINS)
        .agg(
            count("*").alias("population"),
            count_if(is_usable()).alias("usable"),
            usable_revenue().alias("revenue"),
        )
        .withColumn("weight", when(col("usable") > 0, 1.0))
    )
    with ScratchDir(fact.sparkSession) as scratch:
        cells = scratch.save(initial_cells)
        for margin in MARGINS * iterations:
            # Materialize each step to truncate lineage, as its plan reads the previous step twice.
            cells = scratch.save(_rake_weights(cells, margin))
        store_revenue = cells.groupBy("store_id").agg(
            F.sum("population").alias("population_sales"),
            F.sum("usable").alias("usable_sales"),
            total_money("revenue").alias("reported_revenue"),
            F.sum(col("weight") * col("revenue").cast("double")).alias(
                "estimated_revenue"
            ),
        )
        return materialize(store_revenue)


def _rake_weights(cells: DataFrame, margin: str) -> DataFrame:
    """Scale the weights so that weighted counts match the population per value of ``margin``."""
    scale_factor = F.sum("population") / F.sum(col("weight") * col("usable"))
    scale_factors = cells.groupBy(margin).agg(scale_factor.alias("factor"))
    joined = skew_safe_join(cells, scale_factors, margin, match_nulls=True)
    return joined.withColumn("weight", col("weight") * col("factor")).drop("factor")
