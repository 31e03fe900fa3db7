"""Incrementally refresh the three revenue reports from the sales a merge inserts and updates.

Each edition (version) of the reports has its own directory. A journal records the current edition
and the model versions it reflects. An edition is written before its merge and committed to the
journal afterwards, so an interruption at any point never causes double counting.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillbook.functions.measures import (
    average_sale,
    line_revenue,
    total_count,
    total_money,
)
from tillbook.operators.frames import union_all, with_totals
from tillbook.plans.updates import PreparedMerge, prepare_merge
from tillbook.reports import revenue
from tillbook.schema import ENTITIES, MONEY_TOTAL_TYPE, Layer
from tillbook.session import run_concurrently
from tillbook.sources import folders
from tillbook.sources.journal import Journal
from tillbook.sources.results import store_table
from tillbook.sources.scratch import job_scratch, materialize
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each breakdown to its grouping column.
_BREAKDOWNS = {"store": "store_name", "category": "category", "channel": "channel"}
_GROUP_KEYS = ("breakdown", "group_name", "city")
_DELTA_COLUMNS = ("count_change", "new_revenue", "restated_revenue")


class RevenueReports:
    """A warehouse's persisted revenue reports by store, category and channel."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/reports/revenue"
        self._journal = Journal(self._spark, f"{self._folder}/editions")

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the current edition, e.g. ``revenue_by_store`` or ``reconciliation``."""
        return self._read(self._journal.latest()[1]["edition"], table_name)

    def catch_up(self) -> None:
        """Fully recompute the reports if they are missing or out of date with the model."""
        versions = self._model_versions()
        if self._journal.latest()[1].get("model") != versions:
            model = self._warehouse.read_model()
            edition = f"model-{'-'.join(map(str, versions))}"
            reports = {
                "revenue_by_store": revenue.revenue_by_store(model.sales, model.stores),
                "revenue_by_category": revenue.revenue_by_category(
                    model.sales, model.products
                ),
                "revenue_by_channel": revenue.revenue_by_channel(model.sales),
            }
            self._write(edition, reports)
            self._journal.add({"edition": edition, "model": versions})

    def refresh(self, lines: DataFrame, load_name: str) -> DataFrame:
        """Merge raw sales files into the facts, update the reports and return a change summary.

        The summary has one row per group with usable sales before or after the merge. Its revenue
        delta is split into ``new_revenue`` from inserted sales and ``restated_revenue`` from
        updated ones. Rerunning the same load is a no-op and returns the same summary.
        """
        with job_scratch(self._spark):
            merge = prepare_merge(self._warehouse, lines, load_name)
            edition = f"load-{merge.load_id}"
            if not (merge.is_applied and self._is_written(edition)):
                self.catch_up()
                self._write_edition(edition, merge)
                self._journal.add(self._journal.latest()[1] | {"drafted": edition})
                merge.apply()
        journal_entry, (*dim_versions, fact_version) = (
            self._journal.latest()[1],
            self._model_versions(),
        )
        is_latest_load = merge.table.current().loads[-1] == merge.load_id
        is_next_edition = journal_entry.get("drafted") == edition and journal_entry[
            "model"
        ] == [*dim_versions, fact_version - 1]
        if is_latest_load and is_next_edition:
            self._journal.add(
                {"edition": edition, "model": [*dim_versions, fact_version]}
            )
        self.catch_up()
        return self._read(edition, "changes")

    def _model_versions(self) -> list[int]:
        return [self._warehouse.model(entity).current().number for entity in ENTITIES]

    def _is_written(self, edition: str) -> bool:
        return folders.exists(self._spark, f"{self._folder}/{edition}/changes/_SUCCESS")

    def _read(self, edition: str, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{edition}/{table_name}")

    def _write(self, edition: str, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        edition_dir = f"{self._folder}/{edition}"
        write_tasks = (
            partial(store_table, df, edition_dir, name) for name, df in tables.items()
        )
        return run_concurrently(self._spark, *write_tasks)

    def _write_edition(self, edition: str, merge: PreparedMerge) -> None:
        deltas = materialize(_compute_merge_deltas(merge))
        previous_reports = (
            self.read(f"revenue_by_{name}")
            .withColumnRenamed(column, "group_name")
            .withColumn("breakdown", lit(name))
            for name, column in _BREAKDOWNS.items()
        )
        summary_inputs = [
            *previous_reports,
            *_deltas_by_breakdown(deltas, self._warehouse.read_model()),
        ]
        (changes,) = self._write(
            edition, {"changes": _build_change_summary(union_all(summary_inputs, True))}
        )
        checks = {"reconciliation": _reconcile_deltas(changes, deltas)}
        reconciliation, *_ = self._write(edition, checks | _build_reports(changes))
        for report in reconciliation.filter("NOT balanced").collect():
            log.warning(
                "a report changed otherwise than the usable sales: %s", report.asDict()
            )


def _compute_merge_deltas(merge: PreparedMerge) -> DataFrame:
    """Compute the count and revenue deltas of usable sales by store, product and channel."""
    added = merge.changes().withColumn("sign", lit(1))
    removed = merge.replaced.withColumns(
        {"change_type": lit("replaced"), "sign": lit(-1)}
    )
    sales = revenue.usable_sales(added.unionByName(removed)).filter(
        lit(not merge.is_applied)
    )
    signed_revenue = line_revenue() * col("sign")
    is_new = col("change_type") == "inserted"
    return sales.groupBy("store_id", "product_id", "channel").agg(
        F.sum("sign").alias("count_change"),
        total_money(when(is_new, signed_revenue)).alias("new_revenue"),
        total_money(when(~is_new, signed_revenue)).alias("restated_revenue"),
    )


def _deltas_by_breakdown(deltas: DataFrame, model: Layer) -> list[DataFrame]:
    def sum_deltas_by(key: str) -> DataFrame:
        return deltas.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in _DELTA_COLUMNS)
        )

    stores = sum_deltas_by("store_id").join(model.stores, "store_id")
    products = sum_deltas_by("product_id").join(model.products, "product_id")
    return [
        df.withColumns({"breakdown": lit(name), "group_name": col(column)})
        for df, (name, column) in zip(
            (stores, products, sum_deltas_by("channel")), _BREAKDOWNS.items()
        )
    ]


def _build_change_summary(totals_and_deltas: DataFrame) -> DataFrame:
    groups = totals_and_deltas.groupBy(*_GROUP_KEYS).agg(
        total_count("transaction_count").alias("previous_count"),
        total_money("gross_revenue").alias("previous_revenue"),
        total_money("new_revenue").alias("new_revenue"),
        total_money("restated_revenue").alias("restated_revenue"),
        (total_count("transaction_count") + total_count("count_change")).alias(
            "transaction_count"
        ),
    )
    updated_revenue = (
        col("previous_revenue") + col("new_revenue") + col("restated_revenue")
    )
    groups_with_sales = groups.filter("previous_count > 0 OR transaction_count > 0")
    return groups_with_sales.withColumn(
        "gross_revenue", updated_revenue.cast(MONEY_TOTAL_TYPE)
    )


def _build_reports(changes: DataFrame) -> dict[str, DataFrame]:
    def build_report(breakdown: str, *extra_keys: str) -> DataFrame:
        group_column = _BREAKDOWNS[breakdown]
        groups = changes.filter(
            (col("breakdown") == breakdown) & (col("transaction_count") > 0)
        )
        report = groups.select(
            col("group_name").alias(group_column), *extra_keys, *revenue.MEASURES
        )
        return revenue.order_by_revenue_desc(report, group_column, *extra_keys)

    store_report = build_report("store", "city").withColumn(
        "avg_transaction_value", average_sale()
    )
    other_reports = {
        f"revenue_by_{name}": build_report(name) for name in ("category", "channel")
    }
    return {"revenue_by_store": store_report, **other_reports}


def _reconcile_deltas(changes: DataFrame, deltas: DataFrame) -> DataFrame:
    """Reconcile each report's deltas with those of all usable sales.

    A sale with no matching group in a report causes a mismatch.
    """
    revenue_delta = total_money(col("new_revenue") + col("restated_revenue"))
    report_deltas = changes.groupBy("breakdown").agg(
        F.sum(col("transaction_count") - col("previous_count")).alias("count_change"),
        revenue_delta.alias("revenue_change"),
    )
    usable_deltas = deltas.agg(
        total_count("count_change").alias("usable_count_change"),
        revenue_delta.alias("usable_revenue_change"),
    )
    is_balanced = (
        "count_change = usable_count_change AND revenue_change = usable_revenue_change"
    )
    return with_totals(report_deltas, usable_deltas).withColumn(
        "balanced", expr(is_balanced)
    )
