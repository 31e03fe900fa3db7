"""Recover from a product import that silently dropped rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillbook.operators.counting import value_counts
from tillbook.operators.joins import count_orphan_rows, skew_safe_join, flag_key_exists
from tillbook.operators.screening import sales_parent_tables
from tillbook.plans.model import build_model
from tillbook.plans.staging import patch_staging
from tillbook.plans.validation import validate_warehouse
from tillbook.reports.revenue import sales_and_revenue_by
from tillbook.schema import PRODUCTS, Layer
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def repair_and_rebuild_model(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Backfill missing products into staging from the clean files, then rebuild and validate.

    Returns one row per restored ``product_id`` with its ``patch_rows`` count, an ``in_model`` flag,
    and the previously excluded ``recovered_sales`` and ``recovered_revenue``.
    """
    patch = patch_staging(warehouse, lines, PRODUCTS)
    restored_products = value_counts(patch, [PRODUCTS.key], "patch_rows")
    staging = warehouse.read_staging()
    build_model(warehouse, staging)
    model = warehouse.read_model()
    # A patch only adds new ids, so excluding them reproduces the pre-repair dimension.
    previous_products = model.products.join(
        restored_products, PRODUCTS.key, "left_anti"
    )

    def count_orphan_sales(products: DataFrame) -> int:
        parent_tables = sales_parent_tables(model.stores, products)
        return count_orphan_rows(staging.sales, parent_tables, "rows").first().rows

    orphans_before, orphans_after, _ = run_concurrently(
        warehouse.spark,
        lambda: count_orphan_sales(previous_products),
        lambda: count_orphan_sales(model.products),
        lambda: validate_warehouse(warehouse),
    )
    log.info(
        "excluded sales: %d before the repair, %d after", orphans_before, orphans_after
    )
    return _summarize_recovered_sales(restored_products, model)


def _summarize_recovered_sales(restored_products: DataFrame, model: Layer) -> DataFrame:
    sales = skew_safe_join(
        model.sales, restored_products.select(PRODUCTS.key), PRODUCTS.key
    )
    totals = sales_and_revenue_by(
        sales, PRODUCTS.key, "recovered_sales", "recovered_revenue"
    )
    flagged = flag_key_exists(
        restored_products, model.products, PRODUCTS.key, "in_model"
    )
    return skew_safe_join(flagged, totals, PRODUCTS.key, "left").fillna(0)
