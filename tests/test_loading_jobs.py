"""Test the side effects of the cleaning, staging and model jobs: persisted output and logs."""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    SALES_HEADER,
    assert_rows_equal,
    make_df,
    make_product,
    products,
    collect_rows,
    make_sale,
    sales,
    make_sales_layer,
    stores,
)
from tillbook.operators.counting import CountMismatch
from tillbook.plans import delivery, publishing, repair
from tillbook.schema import ENTITIES, SALES
from tillbook.sources import catalog
from tillbook.sources.tables import TABLE_SCHEMAS


def load_lines(spark, target_table: str, *records: str):
    rows = [
        (1, line_no, target_table, text)
        for line_no, text in enumerate(["header", *records], start=1)
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["load_lines"])


def test_delivery_reconciles_row_counts_per_file(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic sales files with deliberate data quality issues.
    record = "T1,2025-07-01,s1,P1,2,5,cash,online,member"
    files = {
        "a.csv": [
            SALES_HEADER,
            record,
            '"open',
            "",
            "T2,2025-07-01",
            ",,",
            f"{record},",
        ],
        "b.CSV": [SALES_HEADER, record],
        "c.csv": ["renamed", record],
        "d.xlsx": ["not text"],
        "_e.csv": [SALES_HEADER, record],
    }
    (inbox_dir := tmp_path / "inbox").mkdir()
    for name, lines in files.items():
        (inbox_dir / name).write_text("\n".join(lines))
    delivery.stage_sales_delivery(warehouse, str(inbox_dir))
    audit_df = (
        warehouse.audited("delivery_ledger").orderBy("file_path").drop("file_path")
    )
    assert collect_rows(audit_df) == [
        (5, 2, 2, 1, 0, 2),
        (1, 0, 0, 0, 1, 0),
        (1, 0, 1, 0, 0, 0),
    ]
    skipped_files = collect_rows(warehouse.quarantined("unread_delivery_files"))
    assert sorted(Path(path).name for (path,) in skipped_files) == ["_e.csv", "d.xlsx"]
    assert_rows_equal(
        warehouse.quarantined("rejected_delivery_lines").select(
            "file_id", "line_no", "reason"
        ),
        [
            (1, 3, "malformed"),
            (1, 7, "malformed"),
            (3, 1, "bad_header"),
            (3, 2, "bad_header"),
        ],
    )
    original_read_lines = delivery.read_lines
    monkeypatch.setattr(
        delivery,
        "read_lines",
        lambda *args: original_read_lines(*args).filter("line_no != 5"),
    )
    with pytest.raises(CountMismatch):
        delivery.stage_sales_delivery(warehouse, str(inbox_dir))
    assert_rows_equal(warehouse.staged(SALES).select(SALES.key), [("T1",), ("T2",)])


def test_repair_recovers_excluded_sales_idempotently(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "tillbook")
    rows = [
        make_sale("T1"),
        make_sale("T2", product_id="P2"),
        make_sale("T3", product_id="P3"),
    ]
    for entity, staged_df in zip(ENTITIES, make_sales_layer(spark, *rows)):
        catalog.reload_table(staged_df, warehouse.staging_table(entity))
    lines_df = load_lines(
        spark, "stg_product", "P1,Other,,1,1,1,", "P2,Soap,Home,,5,1.10,"
    )
    recovered_df = repair.repair_and_rebuild_model(warehouse, lines_df)
    assert_rows_equal(recovered_df, [("P2", 1, True, 1, Decimal("10.00"))])
    assert "excluded sales: 2 before the repair, 1 after" in caplog.text
    assert repair.repair_and_rebuild_model(warehouse, lines_df).isEmpty()
    assert_rows_equal(warehouse.model(SALES).read(), rows[:2])


def test_publishing_overwrites_reports_and_warns_on_reconciliation_mismatch(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.WARNING, "tillbook")
    publishing.publish_client_reports(
        make_sales_layer(spark, make_sale("T0", channel="Old")), str(tmp_path)
    )
    assert not caplog.records
    layer_with_orphan = make_sales_layer(
        spark, make_sale("T1"), make_sale("T2", product_id="P9")
    )
    publishing.publish_client_reports(layer_with_orphan, str(tmp_path))
    assert "revenue_by_category covers 1 sales worth 10.00, of 2 usable" in caplog.text
    report_df = spark.read.parquet(f"{tmp_path}/revenue_by_channel")
    assert_rows_equal(report_df, [("Online", 2, Decimal("20.00"))])
    reconciliation_df = spark.read.parquet(f"{tmp_path}/reconciliation")
    assert_rows_equal(
        reconciliation_df.filter("NOT balanced").select("report_name"),
        [("revenue_by_category",)],
    )
