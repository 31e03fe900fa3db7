"""Replace the placeholders for conflicting products with the client's corrections (rulings).

A ruling is a complete product row with two extra columns:

``staged_id``   the staged product id that it resolves
``price_from``  the minimum unit price at which a sale of that id maps to this product, or null

To split an id shared by several products, one ruling keeps the id and each other ruling gets a new
``product_id``. A sale maps to the ruling with the highest ``price_from`` at or below its unit
price. Ties prefer the original id, then the smallest new id. Unmatched sales, including those
with a null price, keep the original id.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    sort_array,
    struct,
    when,
)

from tillbook.operators.counting import count_outcomes
from tillbook.operators.joins import skew_safe_join, flag_key_exists
from tillbook.operators.keys import collapse_by_key, flag_duplicate_keys
from tillbook.operators.screening import accepted, rejected, row_fault
from tillbook.plans.model import build_model
from tillbook.plans.validation import validate_warehouse
from tillbook.reports.revenue import sales_and_revenue_by
from tillbook.schema import PRODUCTS, REASON, Layer
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def apply_product_rulings(
    warehouse: Warehouse, staging: Layer, rulings: DataFrame
) -> DataFrame:
    """Rebuild and validate the model with ``rulings`` applied, leaving staging unchanged.

    The audit tables ``product_rulings`` and ``overruled_placeholders`` record the rulings and the
    rows they replaced. Invalid rulings are quarantined in ``rejected_rulings``. Returns each
    affected product as stored, with its ``ruling`` type, transaction count and revenue.
    """
    audited_rulings = warehouse.audit(
        "product_rulings", validate_rulings(rulings, staging.products)
    )
    valid_rulings = accepted(audited_rulings)
    overridden = skew_safe_join(
        staging.products, _ruled_ids(valid_rulings), PRODUCTS.key, "left_semi"
    )
    *_, rejection_counts = run_concurrently(
        warehouse.spark,
        lambda: build_model(
            warehouse, apply_rulings_to_staging(staging, valid_rulings)
        ),
        lambda: warehouse.audit(
            "overruled_placeholders", collapse_by_key(overridden, [PRODUCTS.key])
        ),
        lambda: warehouse.quarantine("rejected_rulings", rejected(audited_rulings)),
        lambda: count_outcomes(rejected(audited_rulings), REASON),
    )
    if rejection_counts:
        log.warning("rulings that were not applied: %s", dict(rejection_counts))
    validate_warehouse(warehouse)
    return _ruled_products(valid_rulings, warehouse.read_model())


def validate_rulings(rulings: DataFrame, stg_product: DataFrame) -> DataFrame:
    """Set a ``reason`` on invalid rulings. One failure rejects all rulings for that staged id.

    Exact duplicates are dropped. In addition to the model's row checks, the reasons include
    ``unknown_product`` (the id is not in staging), ``id_taken`` (the new id is in use),
    ``bad_split`` (no ruling keeps the original id) and ``other_ruling_failed``.
    """
    rulings = rulings.distinct()
    staged_ids = stg_product.select(PRODUCTS.key).distinct()
    is_split = ~col(PRODUCTS.key).eqNullSafe(col("staged_id"))
    flagged = flag_key_exists(
        rulings, staged_ids.toDF("staged_id"), "staged_id", "is_staged"
    )
    flagged = flag_key_exists(flagged, staged_ids, PRODUCTS.key, "is_in_use")
    row_reason = (
        when(~col("is_staged"), "unknown_product")
        .when(col("key_repeats"), "repeated_id")
        .when(is_split & col("is_in_use"), "id_taken")
        .otherwise(row_fault(PRODUCTS))
    )
    validated = flag_duplicate_keys(flagged, PRODUCTS.key, among=rulings).withColumn(
        REASON, row_reason
    )
    keeps_original_id = bool_or(~is_split)
    group_reason = when(count(REASON) > 0, "other_ruling_failed").when(
        ~keeps_original_id, "bad_split"
    )
    reasons_by_id = validated.groupBy("staged_id").agg(
        group_reason.alias("shared_fault")
    )
    return skew_safe_join(validated, reasons_by_id, "staged_id", "left").select(
        *rulings.columns, coalesce(REASON, "shared_fault").alias(REASON)
    )


def apply_rulings_to_staging(staging: Layer, rulings: DataFrame) -> Layer:
    """Return staging with products replaced and sales remapped by the accepted ``rulings``."""
    unchanged_products = skew_safe_join(
        staging.products, _ruled_ids(rulings), PRODUCTS.key, "left_anti"
    )
    is_new = col(PRODUCTS.key) != col("staged_id")
    price_tier = struct(-col("price_from"), is_new, PRODUCTS.key, "price_from")
    priced_rulings = rulings.filter(isnotnull("price_from")).groupBy("staged_id")
    tiers_by_id = priced_rulings.agg(sort_array(collect_list(price_tier))).toDF(
        PRODUCTS.key, "steps"
    )
    matching_tiers = F.filter(
        "steps", lambda tier: tier["price_from"] <= col("unit_price")
    )
    resolved_id = coalesce(get(matching_tiers, 0)[PRODUCTS.key], PRODUCTS.key)
    sales = skew_safe_join(staging.sales, tiers_by_id, PRODUCTS.key, "left")
    return Layer(
        staging.stores,
        unchanged_products.unionByName(rulings.select(*PRODUCTS.columns)),
        sales.withColumn(PRODUCTS.key, resolved_id).drop("steps"),
    )


def _ruled_ids(rulings: DataFrame) -> DataFrame:
    return rulings.filter(col(PRODUCTS.key) == col("staged_id")).select(PRODUCTS.key)


def _ruled_products(rulings: DataFrame, model: Layer) -> DataFrame:
    ruling_type = when(col(PRODUCTS.key) == col("staged_id"), "corrected").otherwise(
        "split_off"
    )
    affected = rulings.select(PRODUCTS.key, "staged_id", ruling_type.alias("ruling"))
    sales = skew_safe_join(model.sales, affected.select(PRODUCTS.key), PRODUCTS.key)
    totals = sales_and_revenue_by(
        sales, PRODUCTS.key, "all_transactions", "gross_revenue"
    )
    products = skew_safe_join(
        skew_safe_join(affected, model.products, PRODUCTS.key),
        totals,
        PRODUCTS.key,
        "left",
    )
    return products.fillna(0, ["all_transactions", "gross_revenue"])
