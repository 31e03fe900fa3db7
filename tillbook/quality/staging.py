"""Check staged rows before the model is built from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tillbook.functions.measures import is_flagged, is_unflagged
from tillbook.functions.text import normalize_case_and_whitespace
from tillbook.operators.constraints import constraint_violations
from tillbook.operators.frames import union_all
from tillbook.operators.joins import skew_safe_join, orphan_keys
from tillbook.operators.screening import sales_parent_tables
from tillbook.schema import NEGATIVE_QUANTITY_FLAG, PRODUCTS, SALES, STORES


def staging_violations(
    stg_store: DataFrame, stg_product: DataFrame, stg_sales: DataFrame
) -> DataFrame:
    """Count the staged rows that violate a model constraint, by table, key, rule and column."""
    violations = {
        STORES: constraint_violations(stg_store, STORES),
        PRODUCTS: constraint_violations(stg_product, PRODUCTS),
        SALES: constraint_violations(
            stg_sales, SALES, sales_parent_tables(stg_store, stg_product)
        ),
    }
    return union_all(
        counts.select(lit(entity.staging_table).alias("table_name"), "*")
        for entity, counts in violations.items()
    )


def orphan_id_suggestions(
    sales: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Suggest fixes for orphan ids that match exactly one parent id, ignoring case and whitespace.

    Joins require an exact key match, so the sales counted in ``sale_rows`` are excluded from the
    model until the id is corrected at the source.
    """
    return union_all(
        _suggest_id_matches(sales, parent, key) for key, parent in parents.items()
    )


def negative_flag_mismatches(sales: DataFrame) -> DataFrame:
    """Return the sales whose flag was corrupted during loading and doesn't match their quantity.

    A flagged quantity of 0 is valid: it was a small negative fraction before rounding.
    """
    quantity = col("quantity")
    mismatch_type = (
        when(isnull(NEGATIVE_QUANTITY_FLAG), "flag_null")
        .when(is_unflagged() & (quantity < 0), "flag_lost")
        .when(is_flagged() & (quantity.isNull() | (quantity > 0)), "flag_unfounded")
    )
    checked = sales.select(
        "transaction_id",
        "store_id",
        "quantity",
        NEGATIVE_QUANTITY_FLAG,
        mismatch_type.alias("problem"),
    )
    return checked.filter(isnotnull("problem"))


def _suggest_id_matches(sales: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    normalized_key = normalize_case_and_whitespace(col(key)).alias("fold")
    candidates = parent.groupBy(normalized_key).agg(
        F.min(key).alias("suggested_id"), count("*").alias("ids")
    )
    orphans = orphan_keys(sales, parent, key).select("*", normalized_key)
    return skew_safe_join(orphans, candidates.filter(col("ids") == 1), "fold").select(
        lit(key).alias("key_column"),
        col(key).alias("key_value"),
        "suggested_id",
        col("row_count").alias("sale_rows"),
    )
