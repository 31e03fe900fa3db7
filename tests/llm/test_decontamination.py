"""Test benchmark overlap detection against a brute-force sliding-window comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import substitute_words, make_df, generate_words
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
    find_seed_matches,
)
from tillbook.sources.scratch import ScratchDir

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def reference_overlap_positions(
    doc_text: str | None, item_text: str | None
) -> set[int]:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    window, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return {
        doc_start + offset
        for doc_start in range(len(doc_words) - window + 1 if window >= 6 else 0)
        for item_start in range(len(item_words) - window + 1)
        if sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + window], item_words[item_start:]
            )
        )
        <= max_mismatches
        for offset in range(window)
    }


@pytest.mark.parametrize("most_contexts", [128, 1, 0], ids=["none", "some", "all"])
def test_overlaps_match_brute_force_regardless_of_hot_seeds(
    spark, monkeypatch, most_contexts
):
    monkeypatch.setattr(decontamination, "_MOST_CONTEXTS", most_contexts)
    rng = random.Random(5)
    question = generate_words(rng, 30)
    short_item = generate_words(rng, 8)
    tiny_item = generate_words(rng, 5)
    similar_items = (
        question[:9] + ["y"] * 6,
        question[8:24] + ["y"],
        short_item + ["y"] * 9,
        short_item + ["on"],
    )
    items = [
        *map(
            " ".join,
            (*similar_items, question, short_item, tiny_item, question, ["é"] * 20),
        ),
        None,
        "",
    ]
    texts = [
        generate_words(rng, 3)
        + ["x" if i in edit_positions else question[i] for i in range(4, 17)]
        for edit_positions in combinations(range(4, 17), 2)
    ]
    texts += [
        substitute_words(rng, question, rng.randrange(12)) + generate_words(rng, 9)
        for _ in range(60)
    ]
    texts += [question[:12], question[:13], short_item, ["so", *short_item, "on"]]
    texts += [short_item[:7], tiny_item, ["É"] * 30]
    texts = [*map(" ".join, texts), "“, \n".join(question).upper(), None, ""]
    expected = []
    for doc_id, text in enumerate(texts):
        overlaps = {
            i: positions
            for i, item in enumerate(items)
            if (positions := reference_overlap_positions(text, item))
        }
        overlap_size = len(set().union(*overlaps.values()))
        expected.append(
            (doc_id, overlap_size > 0, overlap_size, min(overlaps, default=None))
        )
    rows = list(enumerate(texts))
    docs = make_df(spark, [*rows, *rows[:5], (None, items[0])])
    result = contamination_report(
        docs, make_df(spark, enumerate(items), **BENCHMARK_SCHEMA)
    ).collect()
    assert sorted(result) == expected
    assert all(row[1] for row in expected[:78])


def test_shared_template_does_not_cause_join_explosion(spark):
    rng = random.Random(7)
    template = "which of the following statements is true"
    items = [f"{template} {' '.join(generate_words(rng, 12))}" for _ in range(1000)]
    texts = [f"{template} {' '.join(generate_words(rng, 40))}" for _ in range(200)]
    docs = make_df(spark, enumerate([items[900], *texts]))
    benchmark = make_df(spark, enumerate(items), **BENCHMARK_SCHEMA)
    with ScratchDir(spark) as scratch:
        num_matches = find_seed_matches(docs, benchmark, OverlapRule(), scratch).count()
    assert num_matches < len(items) * len(texts) / 100
    assert find_overlaps(docs, benchmark).collect() == [(0, 900, 19)]


def test_overlap_at_end_of_long_text_drops_only_that_document(spark):
    rng = random.Random(6)
    question = " ".join(generate_words(rng, 15))
    long_text = " ".join(generate_words(rng, 300_000))
    docs = make_df(
        spark,
        [
            (1, f"{long_text} {question}"),
            (2, long_text),
            (3, None),
            (3, None),
            (None, "a"),
        ],
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, [(None, question)], **BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 3]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a " * 20)]), ([(1, "a " * 20)], [])]
)
def test_no_overlaps_when_either_input_is_empty(spark, docs, items):
    assert (
        find_overlaps(
            make_df(spark, docs), make_df(spark, items, **BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="masks miss"):
        OverlapRule(masks=("######",))
