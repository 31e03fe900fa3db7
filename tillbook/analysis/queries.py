"""Job entry points that run each analysis on a directory of tables.

Jobs that fit a model save it to ``out_dir``, which defaults to a new path in the shared scratch
directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import (
    anomalies,
    capture_gaps,
    category_model,
    forecast,
    gap_model,
    product_conflicts,
    returns,
    reweighting,
    sampling,
    segments,
    sketches,
    spellings,
)
from tillbook.schema import EXPORT_WINDOW, Period
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table, read_tables


def negative_quantity_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store revenue under each interpretation of negative quantities."""
    return returns.negative_quantity_scenarios(
        read_table(spark, data_dir, "fact_sales")
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative-quantity transaction to the recent sales it could be a return of."""
    return returns.match_returns_to_sales(read_table(spark, data_dir, "fact_sales"))


def capture_gap_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by store and month."""
    return capture_gaps.capture_gap_by_store_month(
        read_table(spark, data_dir, "fact_sales")
    )


def capture_gap_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether incomplete sales depend on store, payment, channel, customer type or weekday."""
    return capture_gaps.capture_gap_association(
        read_table(spark, data_dir, "fact_sales")
    )


def capture_gap_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: Period = EXPORT_WINDOW,
) -> DataFrame:
    """Predict the probability of a missing quantity or price, from the window's last month on."""
    fact = read_table(spark, data_dir, "fact_sales")
    model_dir = out_dir or new_scratch_path(spark, "models")
    return gap_model.score_capture_gaps(
        fact, window.last.replace(day=1), model_dir
    ).sales


def reweighted_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate store revenue by reweighting complete sales to account for incomplete ones."""
    return reweighting.reweighted_store_revenue(
        read_table(spark, data_dir, "fact_sales")
    )


def provisional_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify low-stock alerts by whether they depend on how a product conflict is resolved."""
    return product_conflicts.provisional_low_stock(
        read_table(spark, data_dir, "stg_product")
    )


def category_revenue_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each category's staged revenue."""
    sales, products = read_tables(spark, data_dir, "stg_sales", "stg_product")
    return product_conflicts.category_revenue_bounds(sales, products)


def store_reporting_gaps(
    spark: SparkSession, data_dir: str, window: Period = EXPORT_WINDOW
) -> DataFrame:
    """Find consecutive days with no sales from a store, which suggest a missing export."""
    fact, stores = read_tables(spark, data_dir, "fact_sales", "dim_store")
    return anomalies.store_reporting_gaps(fact, stores, window)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price is an outlier for the product, suggesting a data entry error."""
    return anomalies.price_outliers(read_table(spark, data_dir, "fact_sales"))


def approx_export_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the sales export."""
    return sketches.approx_export_cardinality(read_table(spark, data_dir, "raw_sales"))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent product ids (heavy hitters) in the sales export."""
    return sketches.approx_frequent_values(
        read_table(spark, data_dir, "raw_sales"), "product_id"
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale value quantiles per store to show the distribution behind the average."""
    return sketches.approx_sale_value_quantiles(
        read_table(spark, data_dir, "fact_sales")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of each store's flagged, incomplete and other sales."""
    return sampling.audit_sample(read_table(spark, data_dir, "fact_sales"))


def supplier_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a canonical spelling for each group of supplier names that differ by typos."""
    return spellings.supplier_spelling_groups(
        read_table(spark, data_dir, "stg_product")
    )


def linked_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids linked by shared names so they can be reviewed together."""
    return spellings.linked_product_groups(read_table(spark, data_dir, "stg_product"))


def suggest_product_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each staged product's category from its name."""
    dim_product, stg_product = read_tables(
        spark, data_dir, "dim_product", "stg_product"
    )
    model_dir = out_dir or new_scratch_path(spark, "models")
    return category_model.suggest_product_category(dim_product, stg_product, model_dir)


def store_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster stores into four segments by category mix."""
    fact, products = read_tables(spark, data_dir, "fact_sales", "dim_product")
    return segments.store_segments(
        fact, products, out_dir or new_scratch_path(spark, "models")
    )


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    window: Period = EXPORT_WINDOW,
    days_ahead: int = 14,
) -> DataFrame:
    """Backtest the forecast of daily units per category on the window's last ``days_ahead`` days."""
    fact, products = read_tables(spark, data_dir, "fact_sales", "dim_product")
    history = Period(window.first, window.last - dt.timedelta(days_ahead))
    return forecast.forecast_category_demand(fact, products, history, days_ahead)
