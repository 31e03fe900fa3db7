"""Test micro-batch replay: each stream crashes after writing a batch, before Spark commits it."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.support import (
    DAY,
    SALES_HEADER,
    assert_rows_equal,
    make_df,
    make_sale,
    sales,
    make_sales_layer,
)
from tillbook.plans.quantity_ruling import apply_negative_quantity_ruling
from tillbook.schema import ENTITIES, SALES
from tillbook.sources.keyed import KeyedTable, id_bucket
from tillbook.sources.published import MicroBatch, PublishedTable
from tillbook.streaming.inbox import InboxStream
from tillbook.streaming.monitors import DailyStoreRevenue, ExportQuality
from tillbook.streaming.sales import CleanSales, FactLoad
from tillbook.streaming.sightings import SeenRowsStore
from tillbook.streaming.stock import LowStockAlerts, ProductUpsert


@pytest.fixture
def stored(spark, warehouse):
    for entity, df in zip(ENTITIES, make_sales_layer(spark, make_sale("T0"))):
        warehouse.model(entity).replace(df)
    return warehouse


def run_stream_with_rows(
    stream: InboxStream, *rows: tuple, crash: bool = False
) -> None:
    """Write rows to the inbox and run a new stream instance until all input is processed."""
    make_df(stream.spark, rows, stream.schema).coalesce(1).write.mode("append").parquet(
        stream.inbox
    )

    class CrashingStream(type(stream)):
        def store(self, batch_df, batch):
            super().store(batch_df, batch)
            raise ConnectionError("lost before the commit")

    if crash:
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            CrashingStream(stream.warehouse).start(
                True, state_partitions=2
            ).awaitTermination()
    type(stream)(stream.warehouse).start(True, state_partitions=2).awaitTermination()


def test_late_duplicate_is_dropped_and_counted(warehouse):
    def make_raw_sale(key, customer_type=None):
        return key, "2025-07-01", "S1", "P1", "1", "2", "cash", "online", customer_type

    stream = CleanSales(warehouse)
    run_stream_with_rows(stream, make_raw_sale("T1"), make_raw_sale("T1"), (None,) * 9)
    run_stream_with_rows(
        stream,
        make_raw_sale("T1", "N/A"),
        make_raw_sale("T2"),
        make_raw_sale("T2"),
        crash=True,
    )
    run_stream_with_rows(stream, make_raw_sale("T2"))
    assert_rows_equal(stream.result().select(SALES.key), [("T1",), ("T2",)])
    ledger_df = warehouse.audited("arrival_ledger").drop("load")
    assert ledger_df.columns == [
        "raw_rows",
        "blank_rows",
        "duplicate_rows",
        "clean_rows",
    ]
    assert_rows_equal(ledger_df, [(3, 1, 1, 1), (3, 0, 2, 1), (1, 0, 1, 0)])


def test_failure_before_dedup_state_commit_creates_no_duplicates(
    spark, warehouse, monkeypatch
):
    stream = CleanSales(warehouse)
    raw_df = make_df(spark, [("T1", *[None] * 8)], SALES.raw_schema)
    with monkeypatch.context() as patcher:
        patcher.setattr(KeyedTable, "put", lambda *_: None)
        stream.store(raw_df, MicroBatch("a", 0))
    for batch_id in (0, 1):
        stream.store(raw_df, MicroBatch("a", batch_id))
    assert_rows_equal(stream.result().select(SALES.key), [("T1",)])
    assert_rows_equal(
        warehouse.audited("arrival_ledger").drop("load"), [(1, 0, 0, 1), (1, 0, 1, 0)]
    )


def test_deduplication_uses_one_shuffle_and_keeps_state_small(spark, tmp_path, capsys):
    state_store = SeenRowsStore(spark, str(tmp_path), "id string")
    batch_metrics = []

    def record_metrics(new_df):
        new_df.explain()
        batch_metrics.append(
            (new_df.count(), capsys.readouterr().out.count("Exchange"))
        )

    for batch_id, row_count in enumerate([20_000, 30_000]):
        batch_df = spark.range(row_count, numPartitions=1).select(
            col("id").cast("string")
        )
        state_store.pass_on_new(
            batch_df, "id", MicroBatch("a", batch_id), record_metrics
        )
    assert batch_metrics == [(20_000, 1), (10_000, 1)]
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 16 * 30_000
    )


def test_deduplicates_against_digest_only_state(spark, warehouse):
    stream = CleanSales(warehouse)
    digest = hashlib.sha256(b'["T1"' + b",null" * 8 + b"]").digest()
    raw_df = make_df(
        spark, [(key, *[None] * 8) for key in ("T1", "T2")], SALES.raw_schema
    )
    digest_table = KeyedTable(spark, f"{stream.folder}/seen", "digest binary")
    first_batch = MicroBatch("a", 0)
    seen_df = raw_df.limit(1).select(lit(digest).alias("digest"), id_bucket(SALES.key))
    digest_table.put(digest_table.draft(seen_df, first_batch), first_batch)
    stream.store(raw_df, MicroBatch("a", 1))
    assert_rows_equal(stream.result().select(SALES.key), [("T2",)])


def test_malformed_csv_files_do_not_block_stream(warehouse, tmp_path):
    # Synthetic files, deliberately malformed.
    inbox = tmp_path / "inbox"
    record = "T1,07/01/2025,s1,P1,2,5,cash,online,member"
    inbox.mkdir()
    stream = CleanSales(warehouse, str(inbox))
    reordered_lines = (
        ",".join(reversed(line.split(","))) for line in (SALES_HEADER, record)
    )
    (inbox / "monday.csv").write_text(
        f"{SALES_HEADER.replace('date', 'day')}\n{record}\n"
    )
    (inbox / "tuesday 2.csv").write_text("\n".join(reordered_lines))
    (inbox / "friday.csv").write_text(
        f'{SALES_HEADER}\n"open\n{record}\n{record[:-7]}\n'
    )
    stream.start(True, csv=True).awaitTermination()
    assert_rows_equal(
        stream.result(), [make_sale("T1"), make_sale("T1", customer_type=None)]
    )
    assert_rows_equal(
        warehouse.quarantined("rejected_streamed_lines").select("reason", "line_text"),
        [("invalid_header", record), ("malformed", '"open')],
    )
    with pytest.raises(ValueError):
        FactLoad(warehouse).start(csv=True)


def test_fact_table_and_quarantine_are_consistent_after_replay(stored):
    stream = FactLoad(stored)
    run_stream_with_rows(
        stream, make_sale("T1"), make_sale("T1"), make_sale("T2", store_id="S9")
    )
    run_stream_with_rows(
        stream,
        make_sale("T0"),
        make_sale("T1", quantity=7),
        make_sale("T2"),
        crash=True,
    )
    assert_rows_equal(
        stored.model(SALES).read(), [make_sale("T0"), make_sale("T1"), make_sale("T2")]
    )
    assert_rows_equal(
        stream.result(),
        [
            ("loaded", 2, 2),
            ("repeated_id", 2, 1),
            ("already_in_model", 1, 1),
            ("no_store", 1, 1),
        ],
    )


def test_load_counts_stay_correct_after_external_fact_table_writes(spark, stored):
    stream = FactLoad(stored)
    table = stored.model(SALES)
    run_stream_with_rows(
        stream, make_sale("T1", flag=True, quantity=-1), make_sale("T2")
    )
    apply_negative_quantity_ruling(stored, "return")
    table.append(sales(spark, make_sale("T3")))
    table.compact()
    run_stream_with_rows(stream, make_sale("T1"), make_sale("T3"))
    expected = [("loaded", 2, 2), ("repeated_id", 1, 1), ("already_in_model", 1, 1)]
    assert_rows_equal(stream.result(), expected)


def test_batch_skips_fact_table_scan_and_prunes_id_buckets(stored, monkeypatch, capsys):
    stream = FactLoad(stored)
    original_read = PublishedTable.read
    read_paths = set()
    run_stream_with_rows(stream, make_sale("A-001"), make_sale("B-001"))
    monkeypatch.setattr(
        PublishedTable,
        "read",
        lambda table: read_paths.add(table.path) or original_read(table),
    )
    run_stream_with_rows(stream, make_sale("B-001"), make_sale("B-002"))
    assert (
        stream.taken_ids.log.path in read_paths
        and stored.model(SALES).path not in read_paths
    )
    assert_rows_equal(stream.result(), [("loaded", 3, 3), ("repeated_id", 1, 1)])
    stream.taken_ids.in_blocks([1, 2]).explain("formatted")
    assert "PushedFilters: [In(id_block" in capsys.readouterr().out


def test_late_sale_updates_revenue_for_its_transaction_date(stored):
    stream = DailyStoreRevenue(stored)
    future_date = dt.date(2052, 1, 1)
    run_stream_with_rows(
        stream, make_sale("T1"), make_sale("T2", txn_date=future_date, store_id="S9")
    )
    run_stream_with_rows(
        stream, make_sale("T3"), make_sale("T4", flag=True), crash=True
    )
    assert_rows_equal(
        stream.result(),
        [(DAY, "S1", "Hill Shop", 3, 2, 20), (future_date, "S9", None, 1, 1, 10)],
    )


def test_late_file_with_old_mtime_is_processed(spark, stored):
    stream = DailyStoreRevenue(stored)
    run_stream_with_rows(stream, make_sale("T1"))
    sales(spark, make_sale("T2")).write.parquet(f"{stream.inbox}/found_in_a_drawer")
    for path in Path(stream.inbox, "found_in_a_drawer").iterdir():
        os.utime(path, (10**9, 10**9))
    run_stream_with_rows(stream, make_sale("T3"))
    assert_rows_equal(stream.result().select("all_transactions"), [(3,)])


def test_export_quality_aggregates_files_by_arrival_date(warehouse):
    def make_file_rows(file_id, *lines):
        arrived_at = dt.datetime(2025, 7, 20, 12)
        return [
            (file_id, line_no, arrived_at, line)
            for line_no, line in enumerate(lines, start=1)
        ]

    stream = ExportQuality(warehouse)
    late_return = "T1,2025-07-01,S1,P1,-1,,,,"
    run_stream_with_rows(
        stream, *make_file_rows(1, SALES_HEADER, late_return, ",,,,,,,,")
    )
    run_stream_with_rows(stream, *make_file_rows(2, "wrong", late_return), crash=True)
    assert_rows_equal(stream.result(), [(dt.date(2025, 7, 20), 3, 1, 1, 0, 1, 1, 1)])


def test_product_upsert_detects_conflicts_across_batches(warehouse):
    def make_raw_product(key, stock, category="home"):
        return key, "Soap", category, stock, "5", "1.1", None

    stream = ProductUpsert(warehouse)
    run_stream_with_rows(
        stream, make_raw_product("P1", "4"), make_raw_product("P2", "4")
    )
    run_stream_with_rows(
        stream,
        make_raw_product("P1", "4.0", "HOME"),
        make_raw_product("P2", ""),
        make_raw_product("N/A", "1"),
        crash=True,
    )
    expected_values = ("Soap", "Home", 4, 5, Decimal("1.10"), None, 2)
    assert_rows_equal(
        stream.result(),
        [("P1", *expected_values, False), ("P2", *expected_values, True)],
    )
    assert warehouse.quarantined(stream.quarantine).count() == 1


def test_low_stock_alert_fires_in_same_batch_and_stays_up_to_date(stored):
    stream = LowStockAlerts(stored)
    run_stream_with_rows(
        stream, make_sale("T1", quantity=39), make_sale("T2", flag=True, quantity=5)
    )
    assert stream.result().isEmpty()
    run_stream_with_rows(
        stream, make_sale("T1", quantity=39), make_sale("T3", quantity=1), crash=True
    )
    assert_rows_equal(stream.result(), [("P1", 50, 10, 40, 10)])
    run_stream_with_rows(
        stream, make_sale("T3", quantity=1), make_sale("T4", quantity=15)
    )
    assert_rows_equal(stream.result(), [("P1", 50, 10, 55, -5)])
