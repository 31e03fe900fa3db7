"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are then
shipped to every task, which scores full texts without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tillbook.llm.byte_network import ByteNetwork
from tillbook.llm.documents import (
    clean_labels,
    sample_texts,
    select_texts,
    valid_utf8_text,
)
from tillbook.llm.tasks import score_texts, make_text_udf, working_tables


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on ``labels`` (``doc_id``, ``label`` of 1 for good and 0 for bad).

    Only the training sample is collected: at most ``max_rows`` full texts totalling at most
    ``max_bytes``. Null, conflicting and unmatched labels are ignored. With no labels, the network
    scores every text 0.5. Training is deterministic for a given input and seed.
    """
    sample = sample_texts(
        select_texts(docs), clean_labels(labels), max_rows, seed
    ).fillna({"text": ""})
    with working_tables(docs.sparkSession) as scratch:
        sample = scratch.save(sample.withColumn("size", octet_length("text")))
        cumulative_bytes = F.sum("size").over(
            Window.orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        )
        sizes = sample.filter(col("size") <= max_bytes).select(
            "doc_id", cumulative_bytes.alias("so_far")
        )
        train_docs = sample.join(
            broadcast(sizes.filter(col("so_far") <= max_bytes)), "doc_id"
        )
        train_table = train_docs.toArrow().sort_by("doc_id")
    network = ByteNetwork(seed)
    network.fit(_as_bytes(train_table["text"]), np.asarray(train_table["label"]), steps)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    The score depends only on the full text; null is treated as empty. Rows are scored
    independently, even if their id is null or duplicated. Empty input gives empty output.
    """
    return score_texts(select_texts(docs), partial(_score_texts, network))


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose :func:`score_quality` score is at least ``threshold``."""
    score_udf = make_text_udf(
        docs.sparkSession, partial(_score_texts, network), "double"
    )
    return docs.filter(score_udf(valid_utf8_text()) >= threshold)


def _score_texts(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    return network.score(_as_bytes(texts))


def _as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
