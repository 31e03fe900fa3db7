"""Incrementally update the stored model without a full rebuild.

Each job takes a ``load`` name, such as ``2025-12``. Tables track applied loads by name and content
hash, which makes the jobs idempotent: rerunning a load changes no model rows, even after newer
loads, and overwrites only that load's quarantine partition.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillbook.operators.changes import (
    CHANGE_TYPE,
    compare_with_stored,
    latest_by_key,
    find_stored_matches,
)
from tillbook.operators.cleaning import standardize_for_staging
from tillbook.operators.counting import count_outcomes, observe_metrics, require_balance
from tillbook.operators.frames import counts_as_rows
from tillbook.operators.joins import flag_key_exists
from tillbook.operators.screening import (
    ALREADY_IN_MODEL,
    accepted,
    rejected,
    validate_dimension_rows,
    validate_each_sale,
)
from tillbook.plans.model import LOADED, Outcomes, draft_facts, settle_draft
from tillbook.schema import PRODUCTS, REASON, SALES, STORES, Entity, Layer
from tillbook.session import run_concurrently
from tillbook.sources.lines import is_record, validate_export_lines
from tillbook.sources.published import PublishedTable
from tillbook.sources.scratch import ScratchDir, job_scratch, materialize
from tillbook.sources.warehouse import (
    Warehouse,
    next_version_partition_path,
    load_partition_path,
)

log = logging.getLogger(__name__)

# When a sale has multiple versions, the last one in this order is treated as the correction.
_ARRIVAL_ORDER = ("received_at", "file_id", "line_no")


def update_model(warehouse: Warehouse, staging: Layer, load: str) -> DataFrame:
    """Load a staged period into the model: upsert both dimensions, then append the new sales.

    Dimensions load first so that sales can reference new stores and products. Returns this load's
    partition of the ``model_updates`` audit table, with row counts by table and ``outcome``. Each
    table's counts sum to the number of rows checked; rejected rows are counted under their reason.
    """

    def upsert(entity: Entity, staged: DataFrame) -> Outcomes:
        with job_scratch(warehouse.spark):
            return _merge_dimension(warehouse, entity, staged, load)[1]

    store_outcomes, product_outcomes = run_concurrently(
        warehouse.spark,
        lambda: upsert(STORES, staging.stores),
        lambda: upsert(PRODUCTS, staging.products),
    )
    counts = {
        STORES.model_table: store_outcomes,
        PRODUCTS.model_table: product_outcomes,
        SALES.model_table: append_new_facts(warehouse, staging.sales, load),
    }
    audit_rows = counts_as_rows(
        warehouse.spark, counts, "table_name", "outcome", "row_count"
    )
    return warehouse.audit(load_partition_path("model_updates", load), audit_rows)


def append_new_facts(warehouse: Warehouse, staged: DataFrame, load: str) -> Outcomes:
    """Append valid staged sales whose id is not in the fact table and return the outcome counts.

    Existing sales are skipped even if their values differ, and stored rows are never rewritten.
    Invalid sales are quarantined in ``rejected_new_sales``.
    """
    table = warehouse.model(SALES)
    base_version = table.current()
    model = warehouse.read_model()
    draft = draft_facts(warehouse, staged, *model)
    outcomes = settle_draft(
        warehouse, draft, load_partition_path("rejected_new_sales", load), staged
    )
    appended = outcomes[LOADED]
    skipped = outcomes[ALREADY_IN_MODEL]
    if appended:
        table.append(draft, onto=base_version)
    quarantined = outcomes.total() - appended - skipped
    log.info(
        "%s: %d appended, %d skipped, %d quarantined",
        load,
        appended,
        skipped,
        quarantined,
    )
    return outcomes


def upsert_dimension(
    warehouse: Warehouse, entity: Entity, staged: DataFrame, load: str
) -> DataFrame:
    """Upsert a newer store list or inventory snapshot into its dimension table.

    Incoming rows overwrite all columns, even with nulls. Rows are never deleted, because historical
    sales reference them. Overwritten rows are saved to the ``former_<dimension>`` audit table.
    Returns the accepted incoming rows with their ``change_type``. If the load was already applied,
    rows that a newer load has since changed are marked ``superseded``.
    """
    return _merge_dimension(warehouse, entity, staged, load)[0]


def _merge_dimension(
    warehouse: Warehouse, entity: Entity, staged: DataFrame, load: str
) -> tuple[DataFrame, Outcomes]:
    table = warehouse.model(entity)
    validated = validate_dimension_rows(staged, entity)
    compared, metrics = observe_metrics(
        compare_with_stored(validated, table.read(), entity.key),
        rows=count("*"),
        load_id=_load_id(load, entity.columns),
    )
    compared = materialize(compared)
    load_id = metrics.get["load_id"]
    if load_id in table.current().loads:
        compared = compared.replace(["updated", "inserted"], "superseded", CHANGE_TYPE)
    incoming = accepted(compared)
    rejected_rows = rejected(compared).select(*validated.columns)
    quarantined = warehouse.quarantine(
        load_partition_path(f"rejected_new_{entity.dataset}", load), rejected_rows
    )
    outcomes = count_outcomes(
        incoming.select(CHANGE_TYPE).union(quarantined.select(REASON)), CHANGE_TYPE
    )
    require_balance(entity.model_table, metrics.get["rows"], **outcomes)
    if outcomes["updated"]:
        previous_rows = incoming.filter(col(CHANGE_TYPE) == "updated").select(
            "former.*"
        )
        warehouse.audit(
            next_version_partition_path(f"former_{entity.model_table}", table),
            previous_rows,
        )
    if outcomes["updated"] or outcomes["inserted"]:
        table.upsert(
            incoming.filter(col(CHANGE_TYPE) != "unchanged"), [entity.key], load=load_id
        )
    else:
        table.note_load(load_id)
    log.info("%s into %s: %s", load, entity.model_table, dict(outcomes))
    return incoming.drop("former"), outcomes


def ingest_exports(warehouse: Warehouse, lines: DataFrame, load: str) -> DataFrame:
    """Return well-formed records from raw sales files as strings, with file id and line number.

    Malformed lines are quarantined individually in ``rejected_export_lines``. If a file's header
    is invalid, the entire file is quarantined.
    """
    rejected_text = when(isnotnull(REASON), col("line_text"))
    validated = materialize(
        validate_export_lines(lines).withColumn("line_text", rejected_text)
    )
    _quarantine_lines(warehouse, validated, load)
    return accepted(validated).select("file_id", "line_no", *SALES.raw_columns)


@dataclass(frozen=True)
class PreparedMerge:
    """The latest valid version of each sale in a load (``winners``) and the rows they replace."""

    table: PublishedTable
    load_id: str
    winners: DataFrame
    replaced: DataFrame
    counts: dict[str, int]

    @property
    def is_applied(self) -> bool:
        """Whether a load with the same name and content was already applied to the fact table."""
        return self.load_id in self.table.current().loads

    def apply(self) -> None:
        """Upsert ``winners`` into the fact table, unless the load was already applied."""
        if self.is_applied:
            log.info("%s was merged before and changes nothing", self.load_id)
            return
        self.table.upsert(
            self.winners, [SALES.key], replaced=self.replaced, load=self.load_id
        )
        log.info("%s into %s: %s", self.load_id, SALES.model_table, self.counts)

    def changes(self) -> DataFrame:
        """Return ``winners`` with a ``change_type`` of ``inserted`` or ``replaced``."""
        change_type = (
            when(col("is_held"), "replaced").otherwise("inserted").alias(CHANGE_TYPE)
        )
        with_match_flag = flag_key_exists(
            self.winners, self.replaced, SALES.key, "is_held"
        )
        return with_match_flag.select(*SALES.columns, change_type)


def prepare_merge(warehouse: Warehouse, lines: DataFrame, load: str) -> PreparedMerge:
    """Select the latest valid version of each sale in raw sales files, without changing the model.

    Invalid files, malformed lines and invalid sales are quarantined in ``rejected_export_lines``.
    """
    model = warehouse.read_model()
    validated, metrics = observe_metrics(
        _validate_exported_sales(lines, model),
        valid=count_if(isnull(REASON)),
        quarantined=count_if(isnotnull(REASON) & is_record()),
        load_id=_load_id(load, ["line_no", *SALES.columns]),
    )
    with ScratchDir(warehouse.spark) as scratch:
        validated = scratch.save(validated)
        valid_sales = accepted(validated).select(*SALES.columns, *_ARRIVAL_ORDER)
        replaced, replaced_metrics = observe_metrics(
            find_stored_matches(model.sales, valid_sales, SALES.key), rows=count("*")
        )
        latest, latest_metrics = observe_metrics(
            latest_by_key(valid_sales, SALES.key, _ARRIVAL_ORDER), rows=count("*")
        )
        replaced, latest, _ = run_concurrently(
            warehouse.spark,
            partial(materialize, replaced),
            partial(materialize, latest),
            partial(_quarantine_lines, warehouse, validated, load),
        )
    counts = {
        "inserted": latest_metrics.get["rows"] - replaced_metrics.get["rows"],
        "replaced": replaced_metrics.get["rows"],
        "quarantined": metrics.get["quarantined"],
        "superseded": metrics.get["valid"] - latest_metrics.get["rows"],
    }
    return PreparedMerge(
        warehouse.model(SALES), metrics.get["load_id"], latest, replaced, counts
    )


def merge_exports(warehouse: Warehouse, lines: DataFrame, load: str) -> DataFrame:
    """Upsert the latest valid version of each sale in raw sales files into the fact table.

    Incoming rows always overwrite stored rows, so new loads must be merged in arrival order.
    Returns :meth:`PreparedMerge.changes`, or no rows if the load was already applied.
    """
    merge = prepare_merge(warehouse, lines, load)
    changes = merge.changes().filter(lit(not merge.is_applied))
    merge.apply()
    return changes


def _load_id(load: str, columns: Sequence[str]) -> Column:
    """Build a load id from the load name and an order-independent hash of its rows."""
    digest = F.abs(F.sum(xxhash64(to_json(struct(*columns))).cast("decimal(20,0)")))
    return concat_ws("-", lit(load), digest.cast("string"))


def _validate_exported_sales(lines: DataFrame, model: Layer) -> DataFrame:
    """Parse lines into typed sales with a ``reason``; only rejected rows keep their raw text."""
    records = validate_export_lines(lines).withColumnRenamed(REASON, "line_fault")
    sales = standardize_for_staging(records)
    reason = coalesce("line_fault", REASON)
    return validate_each_sale(sales, model.stores, model.products).withColumns(
        {REASON: reason, "line_text": when(reason.isNotNull(), col("line_text"))}
    )


def _quarantine_lines(
    warehouse: Warehouse, validated: DataFrame, load: str
) -> DataFrame:
    lineage_columns = [
        name for name in ("file_path", *_ARRIVAL_ORDER) if name in validated.columns
    ]
    rejected_lines = rejected(validated).select(*lineage_columns, REASON, "line_text")
    return warehouse.quarantine(
        load_partition_path("rejected_export_lines", load), rejected_lines
    )
