"""Test the output, audit records and idempotency of jobs that update a stored model."""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

import pytest

from tests.support import (
    SALES_HEADER,
    STORE,
    assert_rows_equal,
    make_df,
    make_product,
    products,
    collect_rows,
    run_sql,
    make_sale,
    sales,
    make_sales_layer,
    stores,
)
from tillbook.operators.screening import accepted
from tillbook.plans import history, queries, updates
from tillbook.plans.product_rulings import (
    apply_product_rulings,
    apply_rulings_to_staging,
    validate_rulings,
)
from tillbook.plans.quantity_ruling import apply_negative_quantity_ruling
from tillbook.plans.refresh import RevenueReports
from tillbook.schema import ENTITIES, PRODUCTS, RULING_SCHEMA, SALES, Layer
from tillbook.sources.journal import Journal
from tillbook.sources.tables import TABLE_SCHEMAS


@pytest.fixture
def stored(spark, warehouse):
    for entity, df in zip(ENTITIES, make_sales_layer(spark, make_sale("T1"))):
        warehouse.model(entity).replace(df)
    return warehouse


def ruling(staged_id, product_id, price_from=None, **overrides):
    return (
        staged_id,
        *make_product(product_id, **overrides),
        price_from and Decimal(price_from),
    )


def test_append_is_idempotent_for_fact_table_and_quarantine(spark, stored):
    table = stored.model(SALES)
    initial_dirs = set(table.current().folders)
    staged_df = sales(
        spark,
        make_sale("T1", quantity=9),
        make_sale("T2"),
        make_sale("T3", store_id="S9"),
    )
    first_counts = updates.append_new_facts(stored, staged_df, "july")
    version_after_append = table.current()
    second_counts = updates.append_new_facts(stored, staged_df, "july")
    assert first_counts == {"loaded": 1, "already_in_model": 1, "no_store": 1}
    assert second_counts == {"already_in_model": 2, "no_store": 1}
    assert table.current() == version_after_append and initial_dirs < set(
        version_after_append.folders
    )
    assert_rows_equal(table.read(), [make_sale("T1"), make_sale("T2")])
    updates.append_new_facts(stored, sales(spark, make_sale(None)), "august")
    assert_rows_equal(
        stored.quarantined("rejected_new_sales").select(SALES.key, "reason", "load"),
        [("T3", "no_store", "july"), (None, "missing_required", "august")],
    )


def test_append_fails_if_same_id_is_inserted_concurrently(spark, stored, monkeypatch):
    original_settle_draft = updates.settle_draft

    def settle_with_concurrent_append(*args):
        stored.model(SALES).append(sales(spark, make_sale("T2")))
        return original_settle_draft(*args)

    monkeypatch.setattr(updates, "settle_draft", settle_with_concurrent_append)
    with pytest.raises(FileExistsError):
        updates.append_new_facts(stored, sales(spark, make_sale("T2")), "july")
    assert_rows_equal(stored.model(SALES).read(), [make_sale("T1"), make_sale("T2")])


def test_dimension_upsert_audits_previous_values_once_after_failure(
    spark, stored, monkeypatch
):
    def fail_write(*_):
        raise ConnectionError

    staged_df = products(
        spark,
        make_product("P1", stock_on_hand=None),
        make_product("P2"),
        make_product(None),
    )
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(Journal, "write", fail_write)
        updates.upsert_dimension(stored, PRODUCTS, staged_df, "july")
    assert_rows_equal(stored.model(PRODUCTS).read(), [make_product("P1")])
    for expected in (["updated", "inserted"], ["unchanged", "unchanged"]):
        changes_df = updates.upsert_dimension(stored, PRODUCTS, staged_df, "july")
        assert_rows_equal(
            changes_df.select(PRODUCTS.key, "change_type"), zip(["P1", "P2"], expected)
        )
    assert_rows_equal(stored.audited("former_dim_product"), [(*make_product("P1"), 2)])
    assert stored.quarantined("rejected_new_inventory").count() == 1
    assert stored.model(PRODUCTS).current().number == 2


def test_merge_keeps_latest_valid_record(spark, stored, caplog):
    caplog.set_level(logging.INFO, "tillbook")

    def make_csv_line(key, quantity, store="S1"):
        return f"{key},07/01/2025,{store},P1,{quantity},5,cash,online,member"

    # Synthetic files keyed by arrival day, with deliberately invalid lines.
    files = {
        2: [
            SALES_HEADER,
            make_csv_line("T1", 7),
            make_csv_line("T1", 8, store="S9"),
            '"open quote',
        ],
        1: [SALES_HEADER, make_csv_line("T1", 6), make_csv_line("T2", -1)],
        3: ["renamed,header", make_csv_line("T3", 1)],
    }
    rows = [
        (file_id, line_no, dt.datetime(2025, 7, day), line)
        for file_id, (day, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, start=1)
    ]
    for _ in range(2):
        updates.merge_exports(
            stored, make_df(spark, rows, TABLE_SCHEMAS["export_lines"]), "july"
        )
        assert_rows_equal(
            stored.model(SALES).read(),
            [make_sale("T1", quantity=7), make_sale("T2", True, quantity=-1)],
        )
    assert (
        "{'inserted': 1, 'replaced': 1, 'quarantined': 3, 'superseded': 1}"
        in caplog.text
    )
    assert_rows_equal(
        stored.quarantined("rejected_export_lines").select(
            "file_id", "line_no", "reason"
        ),
        [
            (0, 3, "no_store"),
            (0, 4, "malformed"),
            *[(2, line_no, "invalid_header") for line_no in (1, 2)],
        ],
    )


def make_export_df(spark, **quantities: int):
    records = (
        f"{key},2025-07-01,S1,P1,{n},5,cash,online,member"
        for key, n in quantities.items()
    )
    lines = enumerate([SALES_HEADER, *records], start=1)
    rows = [(1, line_no, dt.datetime(2025, 7, 2), line) for line_no, line in lines]
    return make_df(spark, rows, TABLE_SCHEMAS["export_lines"])


def test_replayed_load_does_not_overwrite_newer_load(spark, stored):
    for load_name, quantity in [("a", 6), ("b", 7), ("a", 6)]:
        updates.merge_exports(stored, make_export_df(spark, T1=quantity), load_name)
        inventory_df = products(spark, make_product("P1", stock_on_hand=quantity))
        updates.upsert_dimension(stored, PRODUCTS, inventory_df, load_name)
    assert_rows_equal(stored.model(SALES).read(), [make_sale("T1", quantity=7)])
    assert_rows_equal(
        stored.model(PRODUCTS).read(), [make_product("P1", stock_on_hand=7)]
    )


def test_update_model_counts_every_row_by_outcome(spark, stored):
    staging = Layer(
        stores(
            spark, STORE, ("S2", "A", None, None), ("S2", "B", None, None), (None,) * 4
        ),
        products(
            spark,
            make_product("P1", supplier="New"),
            make_product(None),
            make_product("P" * 11),
        ),
        sales(spark, make_sale("T2"), make_sale("T3", store_id="S2")),
    )
    expected = {
        "dim_store": {"unchanged": 1, "repeated_id": 2, "missing_required": 1},
        "dim_product": {"updated": 1, "missing_required": 1, "too_wide": 1},
        "fact_sales": {"loaded": 1, "no_store": 1},
    }
    assert_rows_equal(
        updates.update_model(stored, staging, "july"),
        [
            (table, *outcome)
            for table, counts in expected.items()
            for outcome in counts.items()
        ],
    )


@pytest.mark.parametrize("merged", [False, True])
def test_retrying_interrupted_refresh_does_not_double_count(
    spark, stored, monkeypatch, merged
):
    reports = RevenueReports(stored)
    export_df = make_export_df(spark, T1=3, T2=4)
    original_apply = updates.PreparedMerge.apply

    def interrupt_merge(merge):
        if merged:
            original_apply(merge)
        raise ConnectionError

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(updates.PreparedMerge, "apply", interrupt_merge)
        reports.refresh(export_df, "july")
    monkeypatch.delattr("tillbook.reports.revenue.revenue_by_channel")
    channel_changes_df = reports.refresh(export_df, "july").filter(
        "breakdown = 'channel'"
    )
    assert_rows_equal(
        channel_changes_df, [("channel", "Online", None, 1, 10, 20, 5, 2, 35)]
    )
    assert_rows_equal(
        reports.read("revenue_by_store"), [("Hill Shop", "Hill", 2, 35, 17.5)]
    )
    reconciliation_df = reports.read("reconciliation").select(
        "revenue_change", "balanced"
    )
    assert_rows_equal(reconciliation_df, [(25, True)] * 3)


def test_scd2_history_adds_version_per_change_and_ignores_stale_snapshot(
    spark, warehouse
):
    snapshots = {
        1: [make_product("P1"), make_product("P2")],
        2: [make_product("P1", supplier=None), make_product("P2", category="C" * 51)],
        3: [make_product("P1"), make_product("P2", stock_on_hand=0)],
    }
    applied = [
        history.apply_inventory_snapshot(
            warehouse, products(spark, *snapshots[snapshot_no]), snapshot_no
        )
        for snapshot_no in (1, 2, 3, 2)
    ]
    assert applied == [True, True, True, False]
    assert_rows_equal(
        history.product_history(warehouse).read().drop(*history.TRACKED_COLUMNS),
        [("P1", 1, 1, 2), ("P1", 2, 2, 3), ("P1", 3, 3, None), ("P2", 1, 1, None)],
    )
    rejected_df = warehouse.quarantined("rejected_count_rows").select("reason", "load")
    assert_rows_equal(rejected_df, [("too_wide", "count-2")])


@pytest.mark.parametrize(
    "answer, units, extreme_stays", [("entry_error", 3, 1), ("return", -3, 0)]
)
def test_quantity_ruling_is_idempotent(spark, warehouse, answer, units, extreme_stays):
    unflagged_rows = [
        make_sale("T3", None, quantity=-1),
        make_sale("T4", False, quantity=-1),
    ]
    flagged_rows = [
        make_sale("T1", True, quantity=-3),
        make_sale("T2", True, quantity=-(2**31)),
    ]
    warehouse.model(SALES).replace(sales(spark, *flagged_rows, *unflagged_rows))
    updated_counts = [
        apply_negative_quantity_ruling(warehouse, answer) for _ in range(2)
    ]
    assert updated_counts == [2 - extreme_stays, 0]
    expected_rows = [
        make_sale("T1", quantity=units),
        make_sale("T2", bool(extreme_stays), quantity=-(2**31)),
    ]
    assert_rows_equal(warehouse.model(SALES).read(), [*expected_rows, *unflagged_rows])
    assert_rows_equal(
        warehouse.audited("negative_quantity_rulings"),
        [
            (*original_row, answer, 2)
            for original_row in flagged_rows[: updated_counts[0]]
        ],
    )


def test_rejects_unknown_quantity_ruling(warehouse):
    with pytest.raises(ValueError):
        apply_negative_quantity_ruling(warehouse, "ignore")


def test_product_rulings_correct_one_id_and_split_another(spark, warehouse):
    staging = make_sales_layer(
        spark,
        make_sale("T1", unit_price="5.00"),
        make_sale("T2", unit_price="20.00"),
        make_sale("T3", unit_price=None),
        make_sale("T4", product_id="P3"),
    )._replace(
        products=products(
            spark,
            *(make_product(key) for key in ("P1", "P2", "P3")),
            make_product("P2", stock_on_hand=4),
        )
    )
    rulings = [
        ruling("P1", "P1"),
        ruling("P1", "P1B", "20.00", product_name="Tea Chest"),
        ruling("P2", "P2", stock_on_hand=4),
        ruling("P9", "P9"),
    ]
    result_df = apply_product_rulings(
        warehouse, staging, make_df(spark, rulings, RULING_SCHEMA)
    )
    assert_rows_equal(
        result_df.select(
            "product_id", "ruling", "stock_on_hand", "all_transactions", "gross_revenue"
        ),
        [
            ("P1", "corrected", 50, 2, 10),
            ("P1B", "split_off", 50, 1, 40),
            ("P2", "corrected", 4, 0, 0),
        ],
    )
    assert [table.count() for table in warehouse.read_model()] == [1, 4, 4]
    assert_rows_equal(
        warehouse.audited("overruled_placeholders"),
        [make_product("P1"), make_product("P2")],
    )
    assert warehouse.quarantined("rejected_rulings").count() == 1


def test_sale_is_assigned_to_product_with_highest_matching_price_threshold(spark):
    expected_product_by_price = {
        "0.50": "P1",
        "1.00": "A",
        "4.99": "A",
        "5.00": "P1",
        "9.00": "C",
        None: "P1",
    }
    staging = make_sales_layer(
        spark,
        *(make_sale(price, unit_price=price) for price in expected_product_by_price),
    )
    price_tiers = [
        ("P1", "5"),
        ("A", "1"),
        ("A", "1"),
        ("B", "5"),
        ("C", "9"),
        ("D", "9"),
        ("E", None),
    ]
    rulings_df = make_df(
        spark, [ruling("P1", *tier) for tier in price_tiers], RULING_SCHEMA
    )
    corrected_staging = apply_rulings_to_staging(
        staging, accepted(validate_rulings(rulings_df, staging.products))
    )
    assert_rows_equal(
        corrected_staging.sales.select(SALES.key, PRODUCTS.key),
        expected_product_by_price.items(),
    )
    assert corrected_staging.products.count() == 6


def test_applies_exactly_the_valid_sample_rulings(spark, sample_dir):
    valid_rulings_sql = """
        WITH judged AS (
            SELECT *, count(*) OVER (PARTITION BY product_id) = 1 AND length(product_id) <= 10
                AND (product_id = staged_id) = (product_id IN (FROM stg_product SELECT product_id)
                    IS TRUE)
                AND (length(product_name) > 150 OR length(category) > 50 OR length(supplier) > 100)
                    IS NOT TRUE AS sound
            FROM (SELECT DISTINCT * FROM product_rulings)
        )
        SELECT product_id, staged_id, * EXCLUDE (product_id, staged_id, price_from, sound)
        FROM judged
        WINDOW ruling AS (PARTITION BY staged_id)
        QUALIFY bool_and(sound IS TRUE) OVER ruling
            AND bool_or(product_id = staged_id) OVER ruling"""
    result_df = queries.apply_product_rulings(spark, sample_dir)
    expected = collect_rows(run_sql(sample_dir, valid_rulings_sql))
    assert expected
    assert_rows_equal(
        result_df.drop("ruling", "all_transactions", "gross_revenue"), expected
    )


def test_rulings_for_same_staged_id_are_accepted_or_rejected_together(spark):
    expected = [
        (ruling("P1", "P1"), "other_ruling_failed"),
        (ruling("P1", "P6", "1"), "id_taken"),
        (ruling("P2", "P2B", "1"), "bad_split"),
        (ruling("P3", "P3"), "repeated_id"),
        (ruling("P3", "P3", category="Home"), "repeated_id"),
        (ruling("P4", "P4", category="C" * 51), "too_wide"),
        (ruling("P5", "P5"), None),
        (ruling(None, "P7"), "unknown_product"),
    ]
    staged_df = products(spark, *(make_product(f"P{i}") for i in range(1, 7)))
    rulings_df = make_df(spark, [row for row, _ in expected], RULING_SCHEMA)
    assert_rows_equal(
        validate_rulings(rulings_df, staged_df),
        [(*row, reason) for row, reason in expected],
    )
