"""Test queries against their specification: report sort order and documentation coverage."""

from __future__ import annotations
from pathlib import Path

import pytest
from tillbook.catalogue import QUERIES
from tillbook.operators.cleaning import clean_sales
from tillbook.sources.tables import read_table


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("revenue_by_store", "gross_revenue", True),
        ("revenue_by_category", "gross_revenue", True),
        ("negative_quantity_review", "txn_date", False),
        ("low_stock", "stock_on_hand", False),
    ],
)
def test_report_is_sorted(spark, sample_dir, name, column, descending):
    values = QUERIES[name](spark, sample_dir).toArrow()[column].to_pylist()
    assert values == sorted(values, reverse=descending)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
