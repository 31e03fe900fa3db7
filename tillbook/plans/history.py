"""Maintain an SCD Type 2 history of product attributes, so past reports remain auditable.

Each inventory snapshot overwrites the product dimension. This table records each product's name,
category and supplier, along with the range of snapshots in which they were valid.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tillbook.operators.screening import accepted, rejected, screen_products
from tillbook.schema import PRODUCTS
from tillbook.session import run_concurrently
from tillbook.sources.published import MicroBatch, PublishedTable
from tillbook.sources.scratch import ScratchDir
from tillbook.sources.warehouse import Warehouse, load_partition_path

log = logging.getLogger(__name__)

TRACKED_COLUMNS = ("product_name", "category", "supplier")
_SCHEMA = (
    "product_id string, version_no int, product_name string, category string, supplier string, "
    "from_count int, to_count int"
)


def product_history(warehouse: Warehouse) -> PublishedTable:
    """Return the table with one row per product version. Current rows have a null ``to_count``."""
    return PublishedTable(
        warehouse.spark, f"{warehouse.root}/model/product_history", _SCHEMA
    )


def apply_inventory_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, snapshot_no: int
) -> bool:
    """Merge a snapshot into the history if it is newer than the last; return whether it was.

    The snapshot is deduplicated and validated with the same rules as the dimension, and rejected
    rows are quarantined in ``rejected_count_rows``. New products and products whose tracked
    columns changed get a new version. Missing or rejected products are left unchanged.
    """
    table = product_history(warehouse)
    batch = MicroBatch("stock_count", snapshot_no)
    if table.current().has_taken(batch):
        log.warning(
            "stock count %d is not newer than the history and changes nothing",
            snapshot_no,
        )
        return False
    with ScratchDir(warehouse.spark) as scratch:
        validated = scratch.save(screen_products(snapshot))
        quarantine_path = load_partition_path(
            "rejected_count_rows", f"count-{snapshot_no}"
        )
        changes, _ = run_concurrently(
            warehouse.spark,
            lambda: scratch.save(
                _changed_versions(table.read(), accepted(validated), snapshot_no)
            ),
            lambda: warehouse.quarantine(quarantine_path, rejected(validated)),
        )
        closed_versions = changes.filter(isnotnull("to_count"))
        table.upsert(
            changes, [PRODUCTS.key, "version_no"], batch, replaced=closed_versions
        )
    return True


def _changed_versions(
    history: DataFrame, snapshot: DataFrame, snapshot_no: int
) -> DataFrame:
    """Return a snapshot's new product versions and the closed versions they supersede."""
    version_struct = struct("version_no", *TRACKED_COLUMNS, "from_count", "to_count")
    current = history.filter(isnull("to_count")).select(
        PRODUCTS.key, version_struct.alias("was")
    )
    previous, is_new = col("was"), isnull("was")
    has_changed = ~array(*TRACKED_COLUMNS).eqNullSafe(
        array(*(previous[name] for name in TRACKED_COLUMNS))
    )
    new_version = struct(
        coalesce(previous["version_no"] + 1, lit(1)).alias("version_no"),
        *TRACKED_COLUMNS,
        lit(snapshot_no).alias("from_count"),
        lit(None).cast("int").alias("to_count"),
    )
    versions = array_compact(
        array(new_version, previous.withField("to_count", lit(snapshot_no)))
    )
    changed = snapshot.join(current, PRODUCTS.key, "left").filter(is_new | has_changed)
    return changed.select(PRODUCTS.key, inline(versions))
