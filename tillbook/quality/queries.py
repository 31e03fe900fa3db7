"""Job entry points that run the data-quality checks on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import counting, joins, keys
from tillbook.operators.screening import sales_parent_tables
from tillbook.quality import files, funnel, restatements, staging
from tillbook.schema import MODEL_TABLES, PRODUCTS, SALES, STAGING_TABLES
from tillbook.sources import lines
from tillbook.sources.tables import (
    read_model,
    read_raw_tables,
    read_staging,
    read_table,
    read_tables,
)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header status, record counts and date range of each raw sales file."""
    return files.export_file_audit(read_table(spark, data_dir, "export_lines"))


def rejected_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the clean files that can't be staged, with their rejection reasons."""
    return lines.rejected_load_lines(read_table(spark, data_dir, "load_lines"))


def reconcile_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose row counts differ between staging and the clean inventory files."""
    tables = read_tables(spark, data_dir, "load_lines", "stg_product", "stg_sales")
    return files.reconcile_product_load(*tables)


def lookup_product(
    spark: SparkSession, data_dir: str, product_id: str = "PRD-000003"
) -> DataFrame:
    """Return all staged rows for a product, to confirm that it is missing or inspect a conflict."""
    return keys.lookup_by_key(
        read_table(spark, data_dir, "stg_product"), PRODUCTS.key, product_id
    )


def conflicting_product_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose values conflict across staged rows with the same product id."""
    return keys.conflicting_columns(
        read_table(spark, data_dir, "stg_product"), [PRODUCTS.key]
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ids that are duplicated in staging."""
    return keys.duplicate_keys(read_table(spark, data_dir, "stg_sales"), [SALES.key])


def count_excluded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged sales that reference a store or product missing from the dimensions."""
    sales, *dimensions = read_tables(
        spark, data_dir, "stg_sales", "dim_store", "dim_product"
    )
    return joins.count_orphan_rows(
        sales, sales_parent_tables(*dimensions), "excluded_sales_rows"
    )


def orphan_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged sale's store and product ids that have no matching dimension row."""
    sales, *dimensions = read_tables(
        spark, data_dir, "stg_sales", "dim_store", "dim_product"
    )
    return joins.orphan_rows(sales, sales_parent_tables(*dimensions), SALES.key)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all current violations of the model's constraints in the three staging tables."""
    return staging.staging_violations(*read_staging(spark, data_dir))


def negative_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales whose negative-quantity flag is inconsistent with their quantity."""
    return staging.negative_flag_mismatches(read_table(spark, data_dir, "stg_sales"))


def orphan_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching store or product for ids in staged sales with wrong case or whitespace."""
    sales, *dimensions = read_tables(
        spark, data_dir, "stg_sales", "dim_store", "dim_product"
    )
    return staging.orphan_id_suggestions(sales, sales_parent_tables(*dimensions))


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged corrections to stored sales, which an append would skip."""
    return restatements.restated_sales(
        *read_tables(spark, data_dir, "stg_sales", "fact_sales")
    )


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw sales files that resend sales from an earlier file and count the corrections."""
    return restatements.resent_export_files(read_table(spark, data_dir, "export_lines"))


def sales_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by outcome, from the raw export to the usable sales in the revenue reports."""
    return funnel.sales_funnel(read_raw_tables(spark, data_dir))


def count_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales export rows that have no parseable date."""
    return counting.count_unparsed_dates(
        read_table(spark, data_dir, "raw_sales"), "txn_date"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the staged sales, to detect columns that a load nulled out."""
    return counting.null_profile(
        read_table(spark, data_dir, "stg_sales"), SALES.columns
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest staged sale dates, to detect outliers before a build."""
    return counting.date_range(read_table(spark, data_dir, "stg_sales"), "txn_date")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every staging and model table."""
    table_names = [*STAGING_TABLES, *MODEL_TABLES]
    return counting.table_row_counts(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all clean products were staged and that no staged or stored sale is orphaned."""
    load_lines, products, sales = read_tables(
        spark, data_dir, "load_lines", "stg_product", "stg_sales"
    )
    model = read_model(spark, data_dir)
    parents = sales_parent_tables(model.stores, model.products)
    return counting.reconcile_counts(
        {
            "file_products_staged": (
                lines.loadable_rows(load_lines, PRODUCTS),
                products,
            ),
            "staged_sales_referenced": (sales, joins.drop_orphan_rows(sales, parents)),
            "facts_referenced": (
                model.sales,
                joins.drop_orphan_rows(model.sales, parents),
            ),
        }
    )
