"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``,
``embedding``, ``label``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillbook.llm.byte_network import ByteNetwork
from tillbook.llm.decontamination import contamination_report
from tillbook.llm.embedding_dedup import embedding_groups
from tillbook.llm.jaccard_join import jaccard_groups
from tillbook.llm.mixing import assign_cyclic_weights, mix_sources
from tillbook.llm.pieces import get_tokenizer_path
from tillbook.llm.pii import find_personal_data
from tillbook.llm.pii_parsers import BASE_DETECTORS
from tillbook.llm.quality import score_quality, train_quality_network
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_files import write_tokens
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import table_path

CONTEXT_TOKENS = 1024
END_ID = 2
WEIGHT_CYCLE = (1, 2, 3)


@dataclass(frozen=True)
class LabelConfig:
    """The label column, held-out fold and decision threshold for a classifier."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return a predicate that is true when ``doc_id`` is in the held-out fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the labels, excluding the held-out fold."""
        labels = read_corpus_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scores: DataFrame) -> DataFrame:
        """Add the held-out flag and predicted label to each score."""
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


QUALITY = LabelConfig("quality", folds=3, held_out_fold=1, threshold=0.5)
TOXICITY = LabelConfig("toxic", folds=4, held_out_fold=2, threshold=0.3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four corpus tables from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality_network(docs: DataFrame, data_dir: str) -> ByteNetwork:
    """Train a quality network on the documents that have a training label."""
    return train_quality_network(
        docs, QUALITY.training_labels(docs.sparkSession, data_dir)
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix the size of ``docs``, with source weights cycling through 1, 2, 3."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), budget_share=1.0, max_epochs=3
    )


def write_and_list_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token ids to the shared scratch directory and list the stored documents."""
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    stored_docs = write_tokens(
        docs, output_dir, get_tokenizer_path("word_bpe_49k.json"), END_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and count removed words per document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a weighted source mix samples from each document."""
    plan = build_mix_plan(read_corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents sharing a word 13-gram with a benchmark item, allowing two substitutions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(score_toxicity(docs, model))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_groups(docs, shingle_words=5, percent=80)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base kinds."""
    kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token shards and return each document's offset and token id checksum."""
    return write_and_list_tokens(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return QUALITY.report(score_quality(docs, fit_quality_network(docs, data_dir)))


def _filter_spans_by_kind(kinds: list[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(kinds))


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
