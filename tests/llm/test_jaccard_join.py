"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import (
    brute_force_components,
    assert_matches_sql,
    substitute_words,
    make_df,
    max_text_by_id,
    generate_words,
    split_words,
)
from tillbook.llm import queries, statements
from tillbook.llm.jaccard_join import drop_near_duplicates, jaccard_groups


def shingles(text: str, length: int) -> set[tuple]:
    words = split_words(text.encode().lower().decode())
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {tuple(words[start : start + length]) for start in starts}


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)
    template = generate_words(rng, 150)
    boilerplate = generate_words(rng, 60)
    long_doc = generate_words(rng, 60_000)
    chain_words = generate_words(rng, 400)
    boundary_doc = generate_words(rng, 104)
    texts = [
        substitute_words(rng, template, rng.randrange(6), choices=3) for _ in range(120)
    ]
    texts += [[*template[:70], f"only{i}", *template[71:]] for i in range(20)]
    texts += [
        boilerplate + generate_words(rng, rng.choice([1, 6, 7, 8, 14, 15, 90]))
        for _ in range(50)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
        long_doc,
        substitute_words(rng, long_doc, 50),
    ]
    texts += [["a"] * count for count in (4, 5, 6, 90)]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " ",
        "One\ttwo",
        "one TWO",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    return [*rows, *rows[:9], (30, "zzz"), (None, " ".join(template))]


def brute_force_jaccard_groups(
    rows: list[tuple], length: int, percent: int
) -> list[tuple]:
    """Return each document's id, shingle count, group id and link count."""
    shingle_sets = {
        doc_id: shingles(text, length) for doc_id, text in max_text_by_id(rows).items()
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    groups = brute_force_components(shingle_sets, is_similar)
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, degree)
        for doc_id, (degree, group_id) in groups.items()
    ]


@pytest.mark.parametrize(
    ("length", "percent", "block", "counted"),
    [(5, 80, 1 << 17, True), (3, 55, 6000, True), (5, 80, 2000, False)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, length, percent, block, counted
):
    rows = make_edge_case_rows()
    expected = [
        row[: 3 + counted] for row in brute_force_jaccard_groups(rows, length, percent)
    ]
    result = jaccard_groups(make_df(spark, rows), length, percent, block, counted)
    assert sorted(result.collect()) == expected


def test_dedup_keeps_smallest_id_per_group(spark):
    rows = make_edge_case_rows()
    expected_ids = {
        group_id for _, _, group_id, _ in brute_force_jaccard_groups(rows, 5, 80)
    }
    deduped_df = drop_near_duplicates(make_df(spark, rows), block_shingles=2000)
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected_ids)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_df(
        spark, [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "c")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4]


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(result, statements.NEAR_DUPLICATES, sample_dir)
