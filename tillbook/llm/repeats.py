"""Find duplicate hashes in a corpus with a single shuffle and no hot keys.

Each batch first flags its own duplicates. Only one occurrence of each hash then needs to be
compared across batches; the rest are salted to avoid skew. This makes a row's key depend on its
batch, so a retried task must see the same batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from tillbook.llm.arrays import GOLDEN_RATIO_64, mix64, run_starts


def sort_within_partitions(docs: DataFrame) -> DataFrame:
    """Sort each partition by id so that batches are deterministic regardless of shuffle order."""
    return docs.sortWithinPartitions("doc_id")


def salted_position_keys(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (document id, position) pair into its own salted key."""
    return mix64(
        doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + positions.view(np.uint64)
    ).view(np.int64)


def build_occurrence_columns(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Build one batch's input columns for :func:`filter_repeated_occurrences`.

    Returns ``key``, ``doc_id``, ``place`` (position) and ``settled`` (duplicated within the batch).
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    doc_ids = doc_ids[order]
    positions = positions[order]
    is_first = run_starts(keys)
    is_duplicate = ~is_first
    is_duplicate[:-1] |= ~is_first[1:]
    keys = np.where(is_first, keys, salted_position_keys(doc_ids, positions))
    return {"key": keys, "doc_id": doc_ids, "place": positions, "settled": is_duplicate}


def filter_repeated_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep the rows from :func:`build_occurrence_columns` whose hash repeats in the corpus."""
    with_counts = occurrences.withColumn(
        "times", count("*").over(Window.partitionBy("key"))
    )
    return with_counts.filter(col("settled") | (col("times") > 1)).drop(
        "key", "settled", "times"
    )
