"""Test the grid order similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import brute_force_components, assert_matches_sql, make_df
from tillbook.llm import queries, statements
from tillbook.llm.embedding_dedup import GridJoin, embedding_groups
from tillbook.sources.scratch import ScratchDir

EMBEDDING_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def make_edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    centroid = rng.normal(size=300)
    vectors = [(list(rng.normal(size=5)), int(rng.integers(2))) for _ in range(500)]
    vectors += [(list(centroid + 0.27 * rng.normal(size=300)), 0) for _ in range(40)]
    vectors += [([1.0, 2.0], 0)] * 30 + [
        ([2e200, 4e200], 0),
        ([1.0, 2.0, 0.0], 0),
        ([1.0, 2.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors += [(vector, 0) for vector in invalid_vectors] * 2 + [
        ([1.0, 2.0], None)
    ] * 2
    return [vectors[i] for i in rng.permutation(len(vectors))]


def normalize_embedding(vector: list | None, label: int | None) -> tuple | None:
    if (
        label is None
        or not vector
        or None in vector
        or not 0 < math.hypot(*vector) < math.inf
    ):
        return None
    return (label, len(vector)), np.array(vector) / math.hypot(*vector)


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_groups_and_link_counts_match_brute_force(spark, block_rows):
    vectors = make_edge_case_vectors()
    rows = [(vec_id, *vector) for vec_id, vector in enumerate(vectors)]
    embeddings_df = make_df(
        spark, [*rows, *rows[:9], (None, [1.0, 2.0], 0)], **EMBEDDING_SCHEMA
    )
    groups = brute_force_components(
        {vec_id: normalize_embedding(*vector) for vec_id, vector in enumerate(vectors)},
        lambda left, right: left
        and right
        and left[0] == right[0]
        and left[1] @ right[1] >= 0.93,
    )
    expected = [
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, (degree, group_id) in groups.items()
    ]
    assert (
        sorted(embedding_groups(embeddings_df, block_rows=block_rows).collect())
        == expected
    )


def test_prunes_distant_block_pairs(spark):
    unit_circle_rows = [
        (i, [math.cos(i / 100), math.sin(i / 100)], 0) for i in range(600)
    ]
    join = GridJoin(cosine=0.93, dimensions=2, block_rows=20)
    with ScratchDir(spark) as scratch:
        ordered_df = join.in_grid_order(
            make_df(spark, unit_circle_rows, **EMBEDDING_SCHEMA), scratch
        )
        assert 30 <= join.close_blocks(ordered_df, scratch).count() < 30 * 31 / 2 / 2


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(make_df(spark, [], **EMBEDDING_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.embedding_duplicates(spark, sample_dir)
    assert_matches_sql(result, statements.EMBEDDING_DUPLICATES, sample_dir)


def test_no_links_are_lost_when_block_exceeds_task_link_limit(spark):
    similar_vectors = 1 + np.random.default_rng(3).normal(size=(1500, 8)) / 100
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(similar_vectors.tolist())
    ]
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    groups = embedding_groups(make_df(spark, rows, **schema)).collect()
    assert sorted(map(tuple, groups)) == [
        (vec_id, 1499, 0, vec_id == 0) for vec_id in range(1500)
    ]


@pytest.mark.parametrize(("margin", "links"), [(-1e-12, 1), (1e-12, 0)])
def test_float32_vectors_are_compared_in_double_precision(spark, margin, links):
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    embeddings_df = make_df(spark, [(1, [3.0, 1.0], 1), (2, [1.0, 0.0], 1)], **schema)
    groups_df = embedding_groups(embeddings_df, cosine=3 / 10**0.5 + margin)
    assert [row.n_links for row in groups_df.collect()] == [links, links]
