"""Unit tests for the DataFrame operators, using small inputs that are easy to verify."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from tests.support import (
    STORE,
    assert_rows_equal,
    make_df,
    make_product,
    products,
    collect_rows,
    make_sale,
    sales,
    make_session,
    make_sales_layer,
    stores,
)
from tillbook.operators import (
    changes,
    cleaning,
    counting,
    joins,
    keys,
    ordering,
    screening,
)
from tillbook.operators.constraints import constraint_violations
from tillbook.operators.linking import group_by_shared_keys
from tillbook.schema import PRICE_TYPE, SALES
from tillbook.sources.scratch import ScratchDir


@pytest.fixture
def parents(spark):
    return screening.sales_parent_tables(
        stores(spark, STORE), products(spark, make_product("P1"))
    )


def test_deduplication_compares_raw_text_and_treats_missing_values_as_equal(spark):
    def make_raw_sale(channel, customer_type):
        return (
            "T1",
            "2025-07-01",
            "S1",
            "P1",
            "1",
            "2",
            "Cash",
            channel,
            customer_type,
        )

    rows = [
        make_raw_sale("online", None),
        make_raw_sale("online", "N/A"),
        make_raw_sale("ONLINE", None),
        ("",) * 9,
    ]
    clean_df = cleaning.clean_sales(make_df(spark, rows, SALES.raw_schema))
    assert_rows_equal(
        clean_df.select("channel", "customer_type"), [("Online", None)] * 2
    )


def test_negative_flag_is_never_null(spark):
    df = make_df(spark, [(-1,), (0,), (None,)], "units int")
    assert_rows_equal(
        cleaning.flag_negative(df, "units", "flag"), [(-1, 1), (0, 0), (None, 0)]
    )


def test_null_foreign_key_row_is_dropped_and_listed_but_not_counted(spark, parents):
    sales_df = sales(spark, make_sale("T1", store_id=None))
    assert joins.drop_orphan_rows(sales_df, parents).isEmpty()
    assert_rows_equal(joins.count_orphan_rows(sales_df, parents, "excluded"), [(0,)])
    assert_rows_equal(
        joins.orphan_rows(sales_df, parents, SALES.key), [("T1", "store_id", None)]
    )
    assert joins.orphan_keys(sales_df, parents["store_id"], "store_id").isEmpty()


def test_orphans_count_once_and_include_null_keys_when_dimension_is_empty(
    spark, parents
):
    sales_df = sales(
        spark,
        make_sale("T1", store_id="S9", product_id="P9"),
        make_sale("T2", store_id=None),
    )
    assert_rows_equal(joins.count_orphan_rows(sales_df, parents, "excluded"), [(1,)])
    parents_with_empty_stores = parents | {"store_id": stores(spark)}
    assert_rows_equal(
        joins.count_orphan_rows(sales_df, parents_with_empty_stores, "excluded"), [(2,)]
    )


def test_null_safe_join_is_opt_in(spark):
    left_df = make_df(spark, [(None,), ("",)], "id string")
    right_df = make_df(spark, [(None, 1), ("", 2)], "id string, found int")
    assert_rows_equal(joins.skew_safe_join(left_df, right_df, "id"), [("", 2)])
    assert_rows_equal(
        joins.skew_safe_join(left_df, right_df, "id", match_nulls=True),
        [(None, 1), ("", 2)],
    )


def test_collapse_by_key_takes_max_of_each_column(spark):
    rows = [(1, "Alpha", 9), (1, "Beta", 2), (1, None, None)]
    df = make_df(spark, rows, "id int, name string, stock int")
    assert_rows_equal(keys.collapse_by_key(df, ["id"]), [(1, "Beta", 9)])


def test_reports_duplicate_keys_and_conflicting_columns(spark):
    rows = [(1, "a", 5), (1, "a", None), (2, "b", 1), (None, "c", 1), (None, "d", 1)]
    df = make_df(spark, rows, "id int, name string, stock int")
    assert_rows_equal(keys.duplicate_keys(df, ["id"]), [(1, 2), (None, 2)])
    assert_rows_equal(
        keys.duplicate_key_rows(df, ["id"]), [(*row, 2) for row in rows if row[0] != 2]
    )
    assert_rows_equal(keys.conflicting_columns(df, ["id"]), [(1, "stock", 2, 2)])


def test_row_is_counted_for_each_violated_constraint(spark, parents):
    sales_df = sales(
        spark,
        make_sale("T1"),
        make_sale("T1", txn_date=None, store_id="S" * 11),
        make_sale("T2"),
    )
    assert_rows_equal(
        constraint_violations(sales_df, SALES, parents),
        [
            ("T1", "primary_key", "transaction_id", 2),
            ("T1", "not_null", "txn_date", 1),
            ("T1", "max_length", "store_id", 1),
            ("T1", "foreign_key", "store_id", 1),
        ],
    )


def test_duplicate_id_check_ignores_orphan_sales(spark):
    staging = make_sales_layer(
        spark,
        make_sale("T1"),
        make_sale("T1", product_id="P9"),
        make_sale("T2"),
        make_sale("T2", txn_date=None),
    )
    assert_rows_equal(
        screening.validate_staging(staging).sales.select(SALES.key, "reason"),
        [
            ("T1", None),
            ("T1", "no_product"),
            ("T2", "repeated_id"),
            ("T2", "missing_required"),
        ],
    )


def test_latest_by_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark, [(1, 1, "old"), (1, 2, None), (2, 1, "only")], "id int, at int, v string"
    )
    assert_rows_equal(changes.latest_by_key(df, "id", ["at"]), [(1, None), (2, "only")])


def test_reconciles_row_counts(spark):
    checks = {
        "whole": (spark.range(3), spark.range(3)),
        "lossy": (spark.range(3), spark.range(0)),
    }
    assert_rows_equal(
        counting.reconcile_counts(checks),
        [("whole", 3, 3, True), ("lossy", 3, 0, False)],
    )
    with pytest.raises(counting.CountMismatch):
        counting.require_balance("load", 3, loaded=1, rejected=1)


def test_rows_are_numbered_across_partitions(spark):
    uncoalesced_session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = ordering.number_rows(
        uncoalesced_session.range(1000), [desc("id")], "place"
    )
    assert_rows_equal(numbered_df, [(value, 1000 - value) for value in range(1000)])


def test_lower_median_is_exact_across_price_buckets(spark):
    rng = random.Random(2)
    cents = [1, 250, 99_999, 100_000, 100_001, 500_000, 9_999_999_999]
    prices = {
        key: [Decimal(value) / 100 for value in rng.choices(cents, k=key)]
        for key in range(1, 40)
    }
    rows = [(key, price) for key in prices for price in prices[key]]
    prices_df = make_df(spark, rows, f"id int, price {PRICE_TYPE}")
    assert_rows_equal(
        ordering.lower_median_price(prices_df, "id", "price", "median"),
        [(key, statistics.median_low(values)) for key, values in prices.items()],
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(300), 300)
    rows = [
        (item, key) for index, item in enumerate(chain) for key in (index, index + 1)
    ]
    rows += [(500, 900), (501, 900), (502, 901)]
    groups_df = group_by_shared_keys(
        make_df(spark, rows, "item int, key int"), "item", "key"
    )
    assert dict(collect_rows(groups_df)) == dict.fromkeys(chain, 0) | {
        500: 500,
        501: 500,
    }


def test_running_total_accumulates_across_range_partitions(spark):
    uncoalesced_session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with ScratchDir(uncoalesced_session) as scratch:
        totals_df = ordering.running_total(
            uncoalesced_session.range(500), ["id"], "id", "total", scratch
        )
        assert_rows_equal(totals_df, enumerate(accumulate(range(500))))
