"""Bootstrap a warehouse from existing tables, such as those of a legacy system."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tillbook.schema import MODEL_TABLES, STAGING_TABLES
from tillbook.session import run_concurrently
from tillbook.sources import catalog
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_tables
from tillbook.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """Open the warehouse at ``root``, defaulting to a new one in the shared scratch directory."""
    return Warehouse(spark, root or new_scratch_path(spark, "warehouse"))


def copy_into_warehouse(
    spark: SparkSession, data_dir: str, root: str | None, *tables: str
) -> Warehouse:
    """Open a warehouse and copy the named staging or model tables into it."""
    warehouse = open_warehouse(spark, root)
    copy_actions = []
    for name, df in zip(tables, read_tables(spark, data_dir, *tables)):
        if name in MODEL_TABLES:
            copy_actions.append(
                partial(warehouse.model(MODEL_TABLES[name]).replace, df)
            )
        else:
            table = warehouse.staging_table(STAGING_TABLES[name])
            copy_actions.append(partial(catalog.reload_table, df, table))
    run_concurrently(spark, *copy_actions)
    return warehouse
