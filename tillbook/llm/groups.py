"""Build connected components from similarity links without materializing all pairs in a component.

Exact duplicates are first collapsed into one weighted representative (``leader``). A task that
compares two blocks of representatives emits one row per linked representative, not one per link.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from tillbook.operators.frames import union_all
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.linking import connected_components
from tillbook.sources.scratch import ScratchDir

LINK_SUMMARY_SCHEMA = "high long, low long, linked long"


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the column values."""
    hashes = (xxhash64(lit(salt), *columns).alias(f"half_{salt}") for salt in (0, 1))
    return struct(*hashes)


def assign_representatives(df: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Add ``leader``: the minimum ``id_col`` per ``key_col``, or the row's id if its key is null."""
    groups = df.groupBy(key_col).agg(
        F.min(id_col).alias("leader"), count("*").alias("members")
    )
    joined = skew_safe_join(
        df, groups.filter("members > 1").drop("members"), key_col, "left"
    )
    return joined.withColumn("leader", coalesce("leader", id_col)).drop(key_col)


def summarize_links(
    ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Aggregate the links between indices ``left`` and ``right`` into ``LINK_SUMMARY_SCHEMA``.

    Returns one row per linked item: ``high`` is its id, ``low`` is the minimum id in its connected
    component over these links, and ``linked`` is the total weight of its neighbours.
    """
    endpoints = np.concatenate([left, right])
    neighbours = np.concatenate([right, left])
    weighted_degrees = np.bincount(endpoints, weights[neighbours], len(ids)).astype(
        np.int64
    )
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    has_links = weighted_degrees > 0
    return {
        "high": ids[has_links],
        "low": min_ids[roots[has_links]],
        "linked": weighted_degrees[has_links],
    }


def with_components(
    members: DataFrame, summaries: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Replace the ``leader`` column with ``n_links`` and ``component_id``.

    Members that share a representative count as linked to each other and inherit all its links.
    """
    summaries = scratch.save(summaries)
    roots = connected_components(summaries.select("high", "low"), scratch)
    partial_stats = union_all(
        [
            members.select("leader", lit(1).alias("linked")),
            summaries.select(col("high").alias("leader"), "linked"),
            roots.select(col("high").alias("leader"), "low"),
        ],
        fill_missing=True,
    )
    representative_stats = partial_stats.groupBy("leader").agg(
        (F.sum("linked") - 1).alias("n_links"),
        coalesce(F.min("low"), "leader").alias("component_id"),
    )
    return skew_safe_join(members, representative_stats, "leader").drop("leader")
