"""Test the document-to-token pipeline, checking each stage's output against its input."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import substitute_words, make_df, generate_words
from tillbook.sources.scratch import materialize


def write_corpus(spark, data_dir, documents, labels, benchmark) -> str:
    id_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": make_df(
            spark, documents, doc_id=id_type, text=string_type, source=string_type
        ),
        "labels": make_df(spark, labels, doc_id=id_type, quality=pa.int32()),
        "benchmark": make_df(spark, benchmark, item_id=id_type, text=string_type),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path) -> str:
    """Write a synthetic corpus and return its directory.

    Ids 0-59 are clean, 60-99 are low quality, 100 and 101 are exact and near duplicates
    respectively, and 102 contains a benchmark item.
    """
    rng = random.Random(17)
    words = [generate_words(rng, 150) for _ in range(100)]
    question = generate_words(rng, 20)
    texts = [
        (" " if i < 60 else "### ").join(doc_words) for i, doc_words in enumerate(words)
    ]
    texts += [
        texts[0],
        " ".join(substitute_words(rng, words[1], 1)),
        " ".join(words[99] + question),
    ]
    rows = [
        (doc_id, text, ["a", "a", "a", "b", None][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[2], (None, texts[3], "a")]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(100)]
    return write_corpus(spark, tmp_path, rows, labels, [(1, " ".join(question))])


def test_each_stage_drops_only_expected_rows(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, planted))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert id_counts["quality"] == Counter([*range(60), 100, 101, 102, 2, None])
    assert id_counts["near_duplicates"] == Counter([*range(60), 102])
    assert id_counts["decontamination"] == Counter(range(60))
    assert set(id_counts["mixing"]) < set(range(60)) and set(
        id_counts["mixing"].values()
    ) == {1, 2, 3}
    assert id_counts["token_output"] == id_counts["mixing"]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.collect() == []
