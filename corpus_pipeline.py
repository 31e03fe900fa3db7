"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory, from
which it reads only the labels or benchmark table. All but the last stage return input rows
unchanged, preserving any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.mixing import apply_mix
from tillbook.llm.quality import filter_by_quality
from tillbook.sources.scratch import ScratchDir, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, scoring each full text independently.

    Null text is scored as an empty string. If no documents are labelled, all rows are kept.
    """
    return filter_by_quality(
        docs, queries.fit_quality_network(docs, sf_dir), queries.QUALITY.threshold
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact and near duplicates, choosing the smallest id.

    Null and empty texts never count as duplicates and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for document ids whose text overlaps a benchmark item.

    Null texts, empty texts and clean duplicate rows are kept. Rows with a null id are dropped.
    """
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times.

    Null is treated as its own source. Rows sharing an id count once. Rows with no words or a
    null id are dropped.
    """
    return apply_mix(docs, queries.build_mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids, including duplicates, and return their offsets and checksums.

    Null or empty text encodes to just the end-of-text token. Rows with a null id come last.
    """
    return queries.write_and_list_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving intermediate results to shared storage as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
