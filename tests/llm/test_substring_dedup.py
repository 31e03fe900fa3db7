"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_matches_sql,
    substitute_words,
    make_df,
    max_text_by_id,
    generate_words,
    split_words,
)
from tillbook.llm import queries, repeats, statements
from tillbook.llm.substring_dedup import (
    COVER,
    DifferenceCover,
    remove_repeated_passages,
)


def reference_substring_dedup(texts: dict[int, str], window: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in texts.items():
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id] = (
            len(words),
            len(removed_positions),
            deduped_text,
            removed_positions,
        )
    return result


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_words(rng, 120)
    long_doc = generate_words(rng, 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "one",
        "a " * 300,
        "a " * 51,
        "a b " * 90,
        "b a\n" * 40,
    ]
    for offset in range(35):
        start = rng.randrange(60)
        length = rng.choice([49, 50, 51, 60])
        excerpt = passage[start : start + length]
        texts.append(
            " ".join(
                generate_words(rng, offset) + excerpt + generate_words(rng, offset % 3)
            )
        )
        shared_suffix = generate_words(rng, 50)
        texts += [
            " ".join(generate_words(rng, prefix_length) + shared_suffix)
            for prefix_length in (offset, 3)
        ]
    texts += [" ".join(substitute_words(rng, passage, 2)) for _ in range(10)]
    texts += [" é ".join(passage)] * 3 + [
        " ".join(passage).upper(),
        " ".join(passage * 2),
    ]
    texts += [" ".join(long_doc), "\r\n".join(long_doc[-70:]), " ".join(long_doc[:55])]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, *rows[:9], (20, "zzz"), (21, None), (None, " ".join(passage))]


@pytest.mark.parametrize(
    ("window", "cover"), [(50, COVER), (9, DifferenceCover(7, (1, 2, 4)))]
)
def test_substring_dedup_matches_brute_force(spark, window, cover):
    rows = make_edge_case_rows()
    result = remove_repeated_passages(make_df(spark, rows), window, cover).collect()
    actual = {
        row.doc_id: (
            *row[1:4],
            {i for span in row.removed for i in range(span.start, span.end)},
        )
        for row in result
    }
    assert len(actual) == len(result)
    assert actual == reference_substring_dedup(max_text_by_id(rows), window)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result = remove_repeated_passages(make_df(spark, rows)).collect()
    assert result == [(1, 0, 0, "", [])] * len(rows)


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))


def test_hot_key_is_emitted_once_per_batch():
    keys = np.array([7] * 1000 + [8])
    columns = repeats.build_occurrence_columns(
        keys, np.arange(1001), np.ones(1001, np.int64)
    )
    assert len(set(columns["key"])) == 1001 and {7, 8} <= set(columns["key"])
    assert columns["settled"].sum() == 1000


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result, statements.REPEATED_PASSAGES, sample_dir)
