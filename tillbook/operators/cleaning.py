"""Clean and standardize raw string rows without imputing values or changing numeric signs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillbook.functions.dates import parse_dates
from tillbook.functions.missing import MISSING_MARKERS, all_null, missing_to_null
from tillbook.functions.numbers import coerce_numeric, is_negative_number
from tillbook.functions.text import normalize_key, normalize_label, remap_values
from tillbook.schema import (
    NEGATIVE_QUANTITY_FLAG,
    PRODUCTS,
    SALES,
    STORES,
    Entity,
    Field,
)

# Label columns and their most common values. The listed values are only a fast path:
# any other label is standardized by the same rule.
LABEL_COLUMNS = {
    "category": (),
    "payment_method": ("cash", "card", "gcash"),
    "channel": ("in-store", "online"),
    "customer_type": ("walk-in", "member"),
}
# Per-column overrides for labels whose correct spelling is not title case.
BRAND_SPELLINGS = {"payment_method": {"Gcash": "GCash"}}


def nullify_missing(
    df: DataFrame,
    markers: Sequence[str] = MISSING_MARKERS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace empty strings and missing-value markers with null, in all columns by default."""
    return df.withColumns(
        {name: _null_if_missing(name, *markers) for name in columns or df.columns}
    )


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop the rows in which every field is null."""
    return df.filter(~all_null(df.columns))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal."""
    return df.distinct()


def count_duplicates(raw_df: DataFrame) -> DataFrame:
    """Replace missing values with null and return each distinct row with its count as ``copies``.

    A single shuffle both removes and counts the duplicates. All blank rows collapse into
    one row.
    """
    return (
        nullify_missing(raw_df).groupBy(*raw_df.columns).agg(count("*").alias("copies"))
    )


def flag_negative(df: DataFrame, column: str, flag_column: str) -> DataFrame:
    """Add ``flag_column``: 1 if the quantity in ``column`` is negative before rounding, else 0."""
    return df.withColumn(flag_column, _negative_flag(column))


def standardize(df: DataFrame, entity: Entity) -> DataFrame:
    """Standardize the entity's raw columns that are present in ``df``.

    Missing values must already be null. Dates and numbers are parsed, and become null if invalid.
    Store ids are uppercased, labels are trimmed and capitalized, and other strings are unchanged.
    """
    input_columns = set(df.columns)
    fields = [field for field in entity.raw_fields if field.name in input_columns]
    standardized_df = df.withColumns(
        {field.name: _standardize_field(field) for field in fields}
    )
    for name, spellings in BRAND_SPELLINGS.items():
        if name in input_columns:
            standardized_df = standardized_df.withColumn(
                name, remap_values(col(name), spellings)
            )
    return standardized_df


def standardize_sales(df: DataFrame) -> DataFrame:
    """Flag negative quantities, then standardize the sales columns."""
    return standardize(flag_negative(df, "quantity", NEGATIVE_QUANTITY_FLAG), SALES)


def standardize_for_staging(df: DataFrame) -> DataFrame:
    """Apply :func:`standardize_sales` with a Boolean flag, for sales that skip the clean files."""
    return standardize_sales(df).withColumn(
        NEGATIVE_QUANTITY_FLAG, col(NEGATIVE_QUANTITY_FLAG) == 1
    )


def clean_stores(raw_df: DataFrame) -> DataFrame:
    """Uppercase store ids so they match the join key in sales. No rows are dropped."""
    return standardize(nullify_missing(raw_df.select(*STORES.raw_columns)), STORES)


def clean_inventory(raw_df: DataFrame) -> DataFrame:
    """Standardize categories and cast numeric columns, keeping duplicate ids and null stock."""
    return standardize(nullify_missing(raw_df.select(*PRODUCTS.raw_columns)), PRODUCTS)


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Drop blank rows and exact duplicates, then standardize and flag the remaining rows.

    Deduplication compares the raw strings. Rows that differ only in spelling are not export
    duplicates, so both are kept and their duplicate id is detected when the model is built.
    """
    df = nullify_missing(raw_df.select(*SALES.raw_columns))
    return standardize_sales(drop_exact_duplicates(drop_blank_rows(df)))


# Cached because each expression takes hundreds of JVM calls to build and is used by every job
# and batch.
@cache
def _null_if_missing(name: str, *markers: str) -> Column:
    return missing_to_null(col(name), markers)


@cache
def _negative_flag(name: str) -> Column:
    return is_negative_number(col(name).cast("string"), "int").cast("int")


@cache
def _standardize_field(field: Field) -> Column:
    raw_value = col(field.name)
    if field.dtype == "date":
        return parse_dates(raw_value)
    if field.dtype != "string":
        return coerce_numeric(raw_value, field.dtype)
    if field.name in LABEL_COLUMNS:
        return normalize_label(raw_value, LABEL_COLUMNS[field.name])
    return normalize_key(raw_value) if field.name == STORES.key else raw_value
