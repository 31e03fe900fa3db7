"""Apply the client's ruling to sales flagged as having a negative quantity."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.measures import is_flagged
from tillbook.operators.counting import observe_metrics
from tillbook.schema import NEGATIVE_QUANTITY_FLAG, SALES
from tillbook.sources.warehouse import Warehouse, next_version_partition_path

log = logging.getLogger(__name__)

RULINGS = ("return", "entry_error")
_INT_MIN = -(2**31)


def resolve_negative_quantities(sales: DataFrame, ruling: str) -> DataFrame:
    """Clear the flags. ``return`` keeps the quantity negative; ``entry_error`` makes it positive."""
    is_resolvable = _is_resolvable(ruling)
    quantity = col("quantity")
    resolved_quantity = F.abs(quantity) if ruling == "entry_error" else quantity
    return sales.withColumns(
        {
            "quantity": when(is_resolvable, resolved_quantity).otherwise(quantity),
            NEGATIVE_QUANTITY_FLAG: when(is_resolvable, False).otherwise(
                col(NEGATIVE_QUANTITY_FLAG)
            ),
        }
    )


def apply_negative_quantity_ruling(warehouse: Warehouse, ruling: str) -> int:
    """Resolve the flagged sales in the fact table and return the number of rows updated.

    The original values are first written to the audit table ``negative_quantity_rulings``. Only
    files containing a flagged sale are rewritten, and the operation is idempotent.
    """
    table = warehouse.model(SALES)
    is_resolvable = _is_resolvable(ruling)
    original_rows, metrics = observe_metrics(
        table.read().filter(is_resolvable), rows=count("*")
    )
    audit_path = next_version_partition_path("negative_quantity_rulings", table)
    warehouse.audit(audit_path, original_rows.withColumn("ruling", lit(ruling)))
    if resolved_count := metrics.get["rows"]:
        table.rewrite(
            affected=lambda sales: sales.filter(is_resolvable),
            change=lambda sales: resolve_negative_quantities(sales, ruling),
        )
    log.info("%d flagged sales settled as %s", resolved_count, ruling)
    return resolved_count


def _is_resolvable(ruling: str) -> Column:
    if ruling not in RULINGS:
        raise ValueError(f"the ruling must be one of {RULINGS}, not {ruling!r}")
    if ruling == "return":
        return is_flagged()
    # abs() overflows on the minimum int value, so those sales stay flagged.
    return is_flagged() & ~col("quantity").eqNullSafe(_INT_MIN)
