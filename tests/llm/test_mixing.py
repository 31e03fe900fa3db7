"""Test per-source word targets and weighted fair queuing in data mixing."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import make_df
from tillbook.llm import queries
from tillbook.llm.mixing import apply_mix, mix_sources

DOCUMENT_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 20,000, 100, 3,000, 0 and 4,000 words, with weights 1, 2, 3, 1 and 2."""
    records = (
        [("w " * 20, "B")] * 1000 + [("w\t" * 10, "a")] * 10 + [("w\n" * 15, "c")] * 200
    )
    records += [(None, "é"), ("", "é"), (" ", "B")] + [("w " * 25, None)] * 160
    random.Random(4).shuffle(records)
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    return make_df(spark, [*rows, *rows[:5], (None, "w w", "A")], **DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def plan(docs):
    return queries.build_mix_plan(docs)


def test_redistributes_excess_budget_from_capped_sources(plan):
    targets = {row.source: row.target for row in plan.collect()}
    share = (27_100 - 300 - 9000) / 3
    assert targets == pytest.approx(
        {"B": share, "a": 300, "c": 9000, "é": 0, None: 2 * share}
    )


def test_each_source_is_within_one_document_of_target(plan):
    rows, sampled_words = plan.collect(), Counter()
    assert len(rows) == 1373
    for row in rows:
        assert row.taken == row.size * len(row.offsets) <= 3 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(word_count - target) < 25
        for (_, target), word_count in sampled_words.items()
    )


def test_mix_is_contiguous_and_first_half_preserves_proportions(plan):
    stream = sorted(
        (offset, row.size, row.target)
        for row in plan.collect()
        for offset in row.offsets
    )
    end_offsets = [offset + size for offset, size, _ in stream]
    assert [offset for offset, _, _ in stream] == [
        0,
        *end_offsets[:-1],
    ] and end_offsets[-1] <= 27_100
    first_half_counts = Counter()
    for offset, size, target in stream:
        first_half_counts[target] += size * (offset < 27_100 / 2)
    assert all(
        abs(word_count - target / 2) < 50
        for target, word_count in first_half_counts.items()
    )


def test_mix_is_independent_of_partitioning(docs, plan):
    assert sorted(queries.build_mix_plan(docs.repartition(3)).collect()) == sorted(
        plan.collect()
    )


def test_apply_mix_repeats_and_drops_rows(docs, plan):
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    repeat_counts = {
        row.doc_id: len(row.offsets) for row in plan.collect() if row.offsets
    }
    assert Counter(row.doc_id for row in mixed_df.collect()) == repeat_counts


def test_long_text_is_not_truncated_and_unweighted_source_is_excluded(spark):
    docs = make_df(
        spark, [(1, "w " * 10**6, "a"), (2, "w " * 10**6, "b")], **DOCUMENT_SCHEMA
    )
    weights = spark.createDataFrame([("a", 0.5)], "source string, weight double")
    sampled_words = {
        row.doc_id: row.taken for row in mix_sources(docs, weights).collect()
    }
    assert sampled_words == {1: 2 * 10**6, 2: 0}


def test_empty_input_returns_empty_plan(spark):
    assert queries.build_mix_plan(make_df(spark, [], **DOCUMENT_SCHEMA)).collect() == []
