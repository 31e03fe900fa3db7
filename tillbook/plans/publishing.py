"""Publish the six client reports with control totals for reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tillbook.functions.measures import total_count, total_money
from tillbook.operators.frames import union_all
from tillbook.plans.validation import validate_model
from tillbook.reports import revenue, review, stock
from tillbook.schema import MONEY_TOTAL_TYPE, Layer
from tillbook.session import run_concurrently
from tillbook.sources.results import store_table

log = logging.getLogger(__name__)

_REVENUE_REPORTS = ("revenue_by_store", "revenue_by_category", "revenue_by_channel")


def client_reports(model: Layer) -> dict[str, DataFrame]:
    """Return the six client reports, keyed by name."""
    return {
        "revenue_by_store": revenue.revenue_by_store(model.sales, model.stores),
        "revenue_by_category": revenue.revenue_by_category(model.sales, model.products),
        "revenue_by_channel": revenue.revenue_by_channel(model.sales),
        "negative_quantity_review": review.negative_quantity_review(model.sales),
        "low_stock": stock.low_stock(model.products),
        "count_unusable": review.count_incomplete_sales(model.sales),
    }


def publish_client_reports(model: Layer, out_dir: str) -> DataFrame:
    """Validate the model, overwrite each report's directory in ``out_dir`` and return the manifest.

    The manifest's totals are computed from the written reports. Key violations and revenue reports
    that don't reconcile with the usable sales are logged as warnings; see ``validation`` and
    ``reconciliation`` for details.
    """
    spark = model.sales.sparkSession
    _, usable_totals = run_concurrently(
        spark,
        lambda: validate_model(model, f"{out_dir}/validation"),
        revenue.revenue_by(model.sales).first,
    )
    reports = client_reports(model)
    write_tasks = (
        partial(store_table, df, out_dir, name) for name, df in reports.items()
    )
    written_reports = dict(zip(reports, run_concurrently(spark, *write_tasks)))
    manifest = store_table(_build_manifest(written_reports), out_dir, "manifest")
    totals = manifest.filter(col("report_name").isin(*_REVENUE_REPORTS)).select(
        "report_name",
        "sales_covered",
        "gross_revenue",
        lit(usable_totals.transaction_count).cast("bigint").alias("usable_sales"),
        lit(usable_totals.gross_revenue).cast(MONEY_TOTAL_TYPE).alias("usable_revenue"),
    )
    is_balanced = expr(
        "sales_covered = usable_sales AND gross_revenue = usable_revenue"
    )
    _, unbalanced_reports = run_concurrently(
        spark,
        lambda: store_table(
            totals.withColumn("balanced", is_balanced), out_dir, "reconciliation"
        ),
        totals.filter(~is_balanced).collect,
    )
    for report in unbalanced_reports:
        log.warning("%s covers %d sales worth %s, of %d usable sales worth %s", *report)
    return manifest


def _build_manifest(reports: Mapping[str, DataFrame]) -> DataFrame:
    entries = (
        df.agg(
            lit(name).alias("report_name"),
            count("*").alias("report_rows"),
            *_control_totals(name),
        )
        for name, df in reports.items()
    )
    return union_all(entries, fill_missing=True)


def _control_totals(report_name: str) -> list[Column]:
    if report_name in _REVENUE_REPORTS:
        return [
            total_count("transaction_count").alias("sales_covered"),
            total_money("gross_revenue").alias("gross_revenue"),
        ]
    if report_name == "negative_quantity_review":
        return [count("*").alias("sales_covered")]
    if report_name == "count_unusable":
        return [total_count("unusable_rows").alias("sales_covered")]
    return []
