"""Validate staged rows before they are loaded into the model.

A validated DataFrame keeps every row and adds a reject ``reason``, which is null for valid rows.
Its accepted and rejected rows therefore always add up to its input.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.operators.changes import find_stored_matches
from tillbook.operators.constraints import exceeds_max_length, is_missing_required
from tillbook.operators.joins import (
    drop_orphan_rows,
    skew_safe_join,
    flag_foreign_key_matches,
)
from tillbook.operators.keys import collapse_by_key, distinct_dimension
from tillbook.schema import PRODUCTS, REASON, SALES, STORES, Entity, Layer
from tillbook.sources.scratch import materialize

ORPHAN_REASONS = ("no_store", "no_product")
SALE_REJECT_REASONS = (*ORPHAN_REASONS, "missing_required", "too_wide", "repeated_id")
ALREADY_IN_MODEL = "already_in_model"


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(isnull(REASON)).drop(REASON)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their reject reason."""
    return validated_df.filter(isnotnull(REASON))


def sales_parent_tables(
    stores_df: DataFrame, products_df: DataFrame
) -> dict[str, DataFrame]:
    """Map each foreign key column in sales to its parent table."""
    return {STORES.key: stores_df, PRODUCTS.key: products_df}


def screen_stores(staged: DataFrame) -> DataFrame:
    """Deduplicate and validate stores. Conflicting rows that share an id are all rejected.

    The store table doesn't grow with sales volume, so counting ids with a window is safe.
    """
    has_duplicate_id = count("*").over(Window.partitionBy(STORES.key)) > 1
    reason = coalesce(row_fault(STORES), when(has_duplicate_id, "repeated_id"))
    return distinct_dimension(staged, STORES.columns).withColumn(REASON, reason)


def screen_products(staged: DataFrame) -> DataFrame:
    """Merge the rows of each product id using the maximum of each column, then validate.

    Rows with a null id are not merged and are rejected individually.
    """
    df = staged.select(*PRODUCTS.columns)
    has_id = isnotnull(PRODUCTS.key)
    products_df = collapse_by_key(df.filter(has_id), [PRODUCTS.key])
    return products_df.unionByName(df.filter(~has_id)).withColumn(
        REASON, row_fault(PRODUCTS)
    )


def validate_dimension_rows(staged: DataFrame, entity: Entity) -> DataFrame:
    """Validate staged stores or products using the rules for that entity."""
    return {STORES: screen_stores, PRODUCTS: screen_products}[entity](staged)


def validate_each_sale(
    sales_df: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Apply row-level validation to sales, without checking for duplicate ids.

    The reason is the first of ``no_store``, ``no_product``, ``missing_required`` and ``too_wide``
    that applies.
    """
    reason = (
        when(~col("store_id_listed"), "no_store")
        .when(~col("product_id_listed"), "no_product")
        .otherwise(row_fault(SALES))
    )
    flagged_df = flag_foreign_key_matches(
        sales_df, sales_parent_tables(dim_store, dim_product)
    )
    return flagged_df.select(*sales_df.columns, reason.alias(REASON))


def validate_sales(
    staged: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    fact_df: DataFrame | None = None,
) -> DataFrame:
    """Validate each sale, then reject all sales with a duplicate id as ``repeated_id``.

    Only sales with a known store and product count as duplicates. If the stored ``fact_df`` is
    given, a sale whose id exists there is ``already_in_model``. Duplicate ids are computed eagerly
    from the id columns alone. When there are few, joining them back doesn't shuffle the sales.
    """
    candidates_df = drop_orphan_rows(
        staged, sales_parent_tables(dim_store, dim_product)
    )
    candidates_df = candidates_df.select(SALES.key, lit(True).alias("is_staged"))
    if fact_df is not None:
        existing_ids_df = find_stored_matches(
            fact_df.select(SALES.key), staged, SALES.key
        )
        candidates_df = candidates_df.unionByName(
            existing_ids_df.withColumn("is_staged", lit(False))
        )
    duplicate_reason = when(count_if("is_staged") > 1, "repeated_id").otherwise(
        ALREADY_IN_MODEL
    )
    duplicate_ids_df = materialize(
        candidates_df.groupBy(SALES.key)
        .agg(count("*").alias("claims"), duplicate_reason.alias("id_fault"))
        .filter(col("claims") > 1)
    )
    flagged_df = skew_safe_join(
        validate_each_sale(staged, dim_store, dim_product),
        duplicate_ids_df,
        SALES.key,
        "left",
    )
    return flagged_df.select(
        *staged.columns, coalesce(REASON, "id_fault").alias(REASON)
    )


def validate_staging(staging: Layer) -> Layer:
    """Validate the staging layer, assigning each row the same ``reason`` as a model build would."""
    stores_df = screen_stores(staging.stores)
    products_df = screen_products(staging.products)
    sales_df = validate_sales(staging.sales, accepted(stores_df), accepted(products_df))
    return Layer(stores_df, products_df, sales_df)


@cache
def row_fault(entity: Entity) -> Column:
    """Return the row-level reject reason: ``missing_required``, ``too_wide`` or null if valid."""
    return when(is_missing_required(entity), "missing_required").when(
        exceeds_max_length(entity), "too_wide"
    )
