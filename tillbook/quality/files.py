"""Audit incoming files and reconcile their contents with staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tillbook.functions.dates import parse_dates
from tillbook.functions.measures import is_incomplete
from tillbook.functions.missing import all_null
from tillbook.operators.cleaning import standardize_sales
from tillbook.operators.frames import union_all
from tillbook.schema import NEGATIVE_QUANTITY_FLAG, PRODUCTS, REASON, SALES
from tillbook.sources.lines import is_record, loadable_rows, parse_export_lines
from tillbook.sources.scratch import ScratchDir

QUALITY_COUNTS = (
    "records",
    "rejected_records",
    "blank_records",
    "undated_records",
    "incomplete_records",
    "flagged_records",
    "late_records",
)


def export_file_audit(export_lines: DataFrame) -> DataFrame:
    """Summarize each raw sales file: header status, record counts by status, and date range."""
    is_accepted = is_record() & isnull(REASON)
    return (
        parse_export_lines(export_lines)
        .withColumn("day", when(is_accepted, parse_dates(col("txn_date"))))
        .groupBy("file_id", "header_status")
        .agg(
            count_if(is_record()).alias("records"),
            count_if(is_record() & col("malformed")).alias("malformed_records"),
            count_if(is_accepted).alias("accepted_records"),
            count_if(is_accepted & all_null(SALES.raw_columns)).alias("blank_records"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def daily_export_quality(
    export_lines: DataFrame, late_after_days: int = 7, scratch: ScratchDir | None = None
) -> DataFrame:
    """Count records and data-quality issues by received date.

    Rejected and blank records are excluded from the other issue counts, which may overlap.
    """
    records = parse_export_lines(export_lines, scratch=scratch).filter(is_record())
    records = records.withColumns(
        {
            "received_date": to_date("received_at"),
            "is_filled": ~all_null(SALES.raw_columns),
        }
    )
    has_values = col("is_filled")
    conditions = (
        lit(True),
        isnotnull(REASON),
        isnull(REASON) & ~has_values,
        has_values & isnull("txn_date"),
        has_values & is_incomplete(),
        col(NEGATIVE_QUANTITY_FLAG) == 1,
        datediff("received_date", "txn_date") > late_after_days,
    )
    return (
        standardize_sales(records)
        .groupBy("received_date")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(QUALITY_COUNTS, conditions)
            )
        )
    )


def reconcile_product_load(
    load_lines: DataFrame, stg_product: DataFrame, stg_sales: DataFrame
) -> DataFrame:
    """Return the product ids whose row counts differ between staging and the clean files.

    ``blank_stock_rows`` helps diagnose the usual cause, an importer that drops rows with an empty
    numeric field. ``staged_sales`` counts the sales that reference the product.
    """
    indicator = lit(True)
    occurrences = union_all(
        [
            loadable_rows(load_lines, PRODUCTS).select(
                "product_id",
                indicator.alias("file_rows"),
                isnull("stock_on_hand").alias("blank_stock_rows"),
            ),
            stg_product.select("product_id", indicator.alias("staged_rows")),
            stg_sales.select("product_id", indicator.alias("staged_sales")),
        ],
        fill_missing=True,
    )
    count_columns = ("file_rows", "staged_rows", "blank_stock_rows", "staged_sales")
    status = (
        when(col("staged_rows") == 0, "not_staged")
        .when(col("file_rows") == 0, "not_in_file")
        .otherwise("count_differs")
    )
    return (
        occurrences.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(*(count_if(name).alias(name) for name in count_columns))
        .filter(col("file_rows") != col("staged_rows"))
        .select("product_id", status.alias("status"), *count_columns)
    )
