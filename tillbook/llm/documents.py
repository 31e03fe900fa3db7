"""Utilities for filtering documents by id and drawing bounded training samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.operators.keys import duplicate_keys
from tillbook.operators.ordering import top_n_per_group

# Broadcast threshold: about 64 MB as a hash table of ids or bitmasks.
BROADCAST_ROWS = 2_000_000


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as valid UTF-8."""
    return docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))


def deduplicate_by_key(rows: DataFrame, key: str, *tiebreak_cols: str) -> DataFrame:
    """Keep the first row per non-null ``key``, by ``tiebreak_cols`` descending with nulls last.

    Duplicates are rare, so the keys are checked first and full rows are shuffled only if needed.
    """
    rows = rows.filter(isnotnull(key))
    if duplicate_keys(rows.select(key), [key]).count() == 0:
        return rows
    rank_col = temp_column_name()
    return top_n_per_group(
        rows, [key], [desc(name) for name in tiebreak_cols], 1, rank_col
    ).drop(rank_col)


def join_ids(docs: DataFrame, ids: DataFrame, how: str, *repeat: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents in the materialized ``ids``.

    An ``inner`` join returns a document once per matching row of ``ids``. Those rows must differ
    in the ``repeat`` columns.

    A small id list is broadcast to avoid shuffling the texts. A larger one is packed into bitmasks
    of 64 consecutive ids. Texts are shuffled only if the bitmasks also exceed ``BROADCAST_ROWS``.
    """
    key_col = temp_column_name()
    mask_col = temp_column_name()
    doc_id = col("doc_id").cast("long")
    lookup = ids.select(doc_id.alias(key_col))
    condition = doc_id == col(key_col)
    if lookup.count() <= BROADCAST_ROWS:
        return docs.join(broadcast(lookup), condition, how).drop(key_col)
    word_index = shiftright(doc_id, 6)
    bit = expr("shiftleft(1L, int(bigint(doc_id) & 63))")
    masks = (
        ids.groupBy(word_index.alias(key_col), *repeat)
        .agg(bit_or(bit).alias(mask_col))
        .select(key_col, mask_col)
    )
    if masks.count() <= BROADCAST_ROWS:
        lookup = broadcast(masks)
        condition = (word_index == col(key_col)) & (col(mask_col).bitwiseAND(bit) != 0)
    return docs.join(lookup, condition, how).drop(key_col, mask_col)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping invalid labels and ids with conflicts."""
    valid_labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    valid_labels = valid_labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return mean_labels.filter(col("label").isin(0, 1))


def sample_texts(
    texts: DataFrame, candidates: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``candidates`` and join them to their texts.

    ``candidates`` must be unique by ``doc_id``. Sampling uses a hash of the id, so it doesn't
    depend on partitioning. If an id has several texts, the maximum is used.
    """
    eligible = candidates.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2**53
    # Without this prefilter, every partition would send its own top rows to the final limit task.
    prefiltered = eligible.filter(sample_key * eligible.count() < 2 * max_rows + 100)
    sampled = prefiltered.orderBy(sample_key, "doc_id").limit(max_rows)
    sampled_texts = texts.join(broadcast(sampled), "doc_id")
    return sampled_texts.groupBy(*candidates.columns).agg(F.max("text").alias("text"))
