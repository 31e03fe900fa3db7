"""Entry points for the batch jobs that run on a directory of tables.

Input tables are read-only. A job that modifies a table works on its own copy, stored with the
job's other output in ``out_dir``, which defaults to a new directory in the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning as standard
from tillbook.operators.changes import label_changes
from tillbook.operators.counting import table_row_counts
from tillbook.plans import (
    delivery,
    history,
    product_rulings,
    publishing,
    quantity_ruling,
    repair,
    updates,
)
from tillbook.plans.full_run import FullRun
from tillbook.plans.refresh import RevenueReports
from tillbook.schema import (
    ENTITIES,
    EXPORT_WINDOW,
    MODEL_TABLES,
    PRODUCTS,
    SALES,
    STAGING_TABLES,
    STORES,
    Period,
)
from tillbook.sources.copies import copy_into_warehouse, open_warehouse
from tillbook.sources.csv_files import read_clean_csv
from tillbook.sources.lines import loadable_rows, write_files
from tillbook.sources.scratch import ScratchDir, new_scratch_path
from tillbook.sources.tables import read_model, read_staging, read_table, read_tables

_LOAD_NAME = "latest"


def read_sales_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw sales files by header name, quarantining invalid files and malformed lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return updates.ingest_exports(open_warehouse(spark, out_dir), lines, _LOAD_NAME)


def stage_sales_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load sales files into staging, tolerating malformed data, and audit every record."""
    with ScratchDir(spark) as scratch:
        write_files(read_table(spark, data_dir, "export_lines"), scratch.folder)
        return delivery.stage_sales_delivery(
            open_warehouse(spark, out_dir), scratch.folder
        )


def repair_and_rebuild_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing products, rebuild the model and return the recovered sales and revenue."""
    warehouse = copy_into_warehouse(spark, data_dir, out_dir, *STAGING_TABLES)
    return repair.repair_and_rebuild_model(
        warehouse, read_table(spark, data_dir, "load_lines")
    )


def append_new_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new, valid staged sales to the fact table and return the full table."""
    warehouse = copy_into_warehouse(spark, data_dir, out_dir, *MODEL_TABLES)
    updates.append_new_facts(
        warehouse, read_table(spark, data_dir, "stg_sales"), _LOAD_NAME
    )
    return warehouse.model(SALES).read()


def upsert_dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged inventory snapshot into the product dimension and label the changes."""
    warehouse = copy_into_warehouse(spark, data_dir, out_dir, "dim_product")
    staged = read_table(spark, data_dir, "stg_product")
    changes = updates.upsert_dimension(warehouse, PRODUCTS, staged, _LOAD_NAME)
    return label_changes(warehouse.model(PRODUCTS).read(), changes, PRODUCTS.key)


def upsert_dim_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged store list into the store dimension and label the changes."""
    warehouse = copy_into_warehouse(spark, data_dir, out_dir, "dim_store")
    staged = read_table(spark, data_dir, "stg_store")
    changes = updates.upsert_dimension(warehouse, STORES, staged, _LOAD_NAME)
    return label_changes(warehouse.model(STORES).read(), changes, STORES.key)


def update_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all staged data into the model and return row counts by outcome."""
    warehouse = copy_into_warehouse(spark, data_dir, out_dir, *MODEL_TABLES)
    return updates.update_model(warehouse, read_staging(spark, data_dir), _LOAD_NAME)


def merge_exports_into_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late, resent and corrected sales files into the fact table and label the changes."""
    warehouse = copy_into_warehouse(spark, data_dir, out_dir, *MODEL_TABLES)
    changes = updates.merge_exports(
        warehouse, read_table(spark, data_dir, "export_lines"), _LOAD_NAME
    )
    return label_changes(warehouse.model(SALES).read(), changes, SALES.key)


def refresh_revenue_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge sales files, incrementally refresh the revenue reports and return a change summary."""
    reports = RevenueReports(
        copy_into_warehouse(spark, data_dir, out_dir, *MODEL_TABLES)
    )
    reports.catch_up()
    return reports.refresh(read_table(spark, data_dir, "export_lines"), _LOAD_NAME)


def build_product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the history of product names, categories and suppliers from four inventory snapshots."""
    warehouse = open_warehouse(spark, out_dir)
    table_names = ("dim_product", "stg_product", "load_lines", "raw_inventory")
    dim_product, staged, lines, raw = read_tables(spark, data_dir, *table_names)
    snapshots = (
        dim_product,
        staged,
        loadable_rows(lines, PRODUCTS),
        standard.clean_inventory(raw),
    )
    for snapshot_no, snapshot in enumerate(snapshots, start=1):
        history.apply_inventory_snapshot(warehouse, snapshot, snapshot_no)
    return history.product_history(warehouse).read()


def apply_product_rulings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the model with the client's product rulings and return the affected products."""
    rulings = read_table(spark, data_dir, "product_rulings")
    warehouse = open_warehouse(spark, out_dir)
    return product_rulings.apply_product_rulings(
        warehouse, read_staging(spark, data_dir), rulings
    )


def apply_negative_quantity_ruling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ruling: str = "entry_error",
) -> DataFrame:
    """Resolve the flagged sales using the client's ruling and return the full fact table."""
    warehouse = copy_into_warehouse(spark, data_dir, out_dir, "fact_sales")
    quantity_ruling.apply_negative_quantity_ruling(warehouse, ruling)
    return warehouse.model(SALES).read()


def publish_client_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the six client reports and return their manifest of control totals."""
    out_dir = out_dir or new_scratch_path(spark, "reports")
    return publishing.publish_client_reports(read_model(spark, data_dir), out_dir)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop a run after the dimensions, resume from its saved state and return table row counts."""
    initial_warehouse = open_warehouse(spark, out_dir)
    FullRun(data_dir, initial_warehouse).run(stop_after="dimensions")
    warehouse = open_warehouse(spark, initial_warehouse.root)
    FullRun(data_dir, warehouse).run(stop_after="facts")
    return table_row_counts(
        {entity.staging_table: warehouse.staged(entity) for entity in ENTITIES}
        | {entity.model_table: warehouse.model(entity).read() for entity in ENTITIES}
        | {SALES.quarantine_table: warehouse.quarantined(SALES.quarantine_table)}
    )
