"""Test that selecting documents by id returns the same rows under every join strategy."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import make_df
from tillbook.llm import documents
from tillbook.session import temporary_settings

BOUNDARY_IDS = [-(2**63), 2**63 - 1]
IDS = [*range(-130, 130), *BOUNDARY_IDS, 63, None]
# These ids pack into eight bitmasks; each additional repeat needs at most eight more.
REPEAT_COUNTS = {
    doc_id: 1 + doc_id % 3 for doc_id in [*range(-129, 130, 2), 0, -64, *BOUNDARY_IDS]
}


@pytest.mark.parametrize(
    ("bound", "packed", "shuffled"),
    [(1000, False, False), (30, True, False), (3, False, True)],
)
@pytest.mark.parametrize("how", ["left_semi", "left_anti", "inner"])
def test_join_shuffles_only_when_bitmasks_exceed_broadcast_limit(
    spark, monkeypatch, how, bound, packed, shuffled
):
    monkeypatch.setattr(documents, "BROADCAST_ROWS", bound)
    docs = make_df(spark, [(doc_id, "text") for doc_id in IDS])
    id_rows = [
        (doc_id, repeat)
        for doc_id, count in REPEAT_COUNTS.items()
        for repeat in range(count)
    ]
    ids_df = make_df(spark, [*id_rows, (None, 0)], doc_id=pa.int64(), repeat=pa.int32())
    expected = {
        "left_semi": [doc_id for doc_id in IDS if doc_id in REPEAT_COUNTS],
        "left_anti": [doc_id for doc_id in IDS if doc_id not in REPEAT_COUNTS],
        "inner": [
            doc_id for doc_id in IDS for _ in range(REPEAT_COUNTS.get(doc_id, 0))
        ],
    }
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = documents.join_ids(
            docs, ids_df, how, *(["repeat"] if how == "inner" else [])
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert Counter(row.doc_id for row in joined_df.collect()) == Counter(
            expected[how]
        )
    assert joined_df.columns == docs.columns
    assert ("bit_or" in plan, "BroadcastHashJoin" not in plan) == (packed, shuffled)
