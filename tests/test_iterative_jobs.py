"""Test iterative jobs against brute-force reference implementations in pure Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import pytest

from tests.support import (
    assert_rows_equal,
    make_product,
    products,
    collect_rows,
    run_sql,
)
from tillbook.analysis import queries, spellings


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def brute_force_components(
    nodes: Iterable[str], has_edge: Callable[[str, str], bool]
) -> dict[str, set[str]]:
    components = {node: {node} for node in nodes}
    for left, right in itertools.combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_spelling_groups(suppliers: Iterable[str | None]) -> list[tuple]:
    counts = Counter(name for name in suppliers if name is not None)
    normalized_names = {
        name: "".join(filter(str.isalnum, name.lower())) for name in counts
    }

    def is_within_one_edit(left: str, right: str) -> bool:
        short, long = sorted((normalized_names[left], normalized_names[right]), key=len)
        if len(short) == len(long):
            return bool(short) and sum(a != b for a, b in zip(short, long)) <= 1
        return bool(short) and any(
            long[:i] + long[i + 1 :] == short for i in range(len(long))
        )

    return [
        (
            name,
            counts[name],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for name, group in brute_force_components(counts, is_within_one_edit).items()
    ]


def reference_raked_revenue(data_dir: str, iterations: int) -> list[tuple]:
    sql = """SELECT *, quantity * unit_price::DECIMAL(21, 2) AS value, 1.0::DOUBLE AS weight
        FROM fact_sales WHERE NOT flag_negative_quantity"""
    population = run_sql(data_dir, sql).to_pylist()
    usable_rows = [row for row in population if row["value"] is not None]
    for column in ("payment_method", "channel", "store_id") * iterations:
        target_totals = Counter(row[column] for row in population)
        weighted_totals = Counter()
        for row in usable_rows:
            weighted_totals[row[column]] += row["weight"]
        for row in usable_rows:
            row["weight"] *= target_totals[row[column]] / weighted_totals[row[column]]
    results = []
    for store, count in Counter(row["store_id"] for row in population).items():
        store_rows = [row for row in usable_rows if row["store_id"] == store]
        estimate = (
            sum(float(row["value"]) * row["weight"] for row in store_rows)
            if store_rows
            else None
        )
        results.append(
            (
                store,
                count,
                len(store_rows),
                sum(row["value"] for row in store_rows),
                estimate,
            )
        )
    return results


def test_supplier_spellings(spark, data_dir):
    suppliers = run_sql(data_dir, "FROM stg_product")["supplier"].to_pylist()
    assert_rows_equal(
        queries.supplier_spelling_groups(spark, data_dir),
        reference_spelling_groups(suppliers),
    )


def test_supplier_spellings_with_many_near_duplicates(spark):
    # Synthetic names within a small edit distance of each other.
    rng = random.Random(4)
    names = [
        "".join(rng.choices("abÉé𐐀*. 1", k=rng.randrange(4, 9))) for _ in range(200)
    ]
    names += ["", "...", "* *"]
    staged_df = products(spark, *(make_product("P1", supplier=name) for name in names))
    assert_rows_equal(
        spellings.supplier_spelling_groups(staged_df), reference_spelling_groups(names)
    )


def test_linked_products(spark, data_dir):
    names = defaultdict(set)
    for product_id, name, *_ in collect_rows(run_sql(data_dir, "FROM stg_product")):
        if product_id is not None and name and name.split():
            names[product_id].add(" ".join(name.lower().split()))
    groups = brute_force_components(
        names, lambda left, right: bool(names[left] & names[right])
    )
    assert_rows_equal(
        queries.linked_product_groups(spark, data_dir),
        [
            (
                product_id,
                min(group),
                len(group),
                len(set().union(*(names[member] for member in group))),
            )
            for product_id, group in groups.items()
            if len(group) > 1
        ],
    )


def test_reweighted_revenue(spark, data_dir):
    assert_rows_equal(
        queries.reweighted_store_revenue(spark, data_dir),
        reference_raked_revenue(data_dir, 10),
    )
