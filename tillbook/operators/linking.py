"""Find the connected components of items linked by shared keys.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each iteration shortens every path by a constant factor
without increasing the edge count, and no component is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode, when

from tillbook.operators.joins import skew_safe_join
from tillbook.sources.scratch import ScratchDir, materialize


def group_by_shared_keys(
    memberships_df: DataFrame, item_column: str, key: str
) -> DataFrame:
    """Assign each item the smallest item in its connected component as ``group_id``.

    Items that share no key are omitted. Items with the same key are linked to the smallest of them
    rather than pairwise, so the edge count is linear in the row count instead of quadratic.
    """
    key_bounds_df = memberships_df.groupBy(key).agg(
        F.min(item_column).alias("low"), F.max(item_column).alias("last")
    )
    shared_keys_df = key_bounds_df.filter(col("low") != col("last")).drop("last")
    edges_df = skew_safe_join(memberships_df, shared_keys_df, key).select(
        col(item_column).alias("high"), "low"
    )
    with ScratchDir(memberships_df.sparkSession) as scratch:
        components_df = connected_components(edges_df, scratch).select(
            explode(array("high", "low")).alias(item_column),
            col("low").alias("group_id"),
        )
        return materialize(components_df.distinct())


def connected_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Reduce ``high`` to ``low`` edges to one edge per node, pointing to its component's root.

    The root is the smallest node and has no row of its own. The result is stored in ``scratch``.
    """
    edges_df = scratch.save(edges_df.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = scratch.save(_small_star(_large_star(edges_df)))
    return edges_df


def _with_min_neighbour(edges_df: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of each edge's ``endpoint``."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    return skew_safe_join(
        edges_df,
        min_neighbours_df.withColumnRenamed("high", endpoint),
        endpoint,
        "left",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    joined_df = _with_min_neighbour(edges_df, "low")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = _with_min_neighbour(edges_df, "high")
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "item")
    has_outgoing_edge = bool_or(col("end") == "high")
    nodes_df = endpoints_df.groupBy("item").agg(
        (has_outgoing_edge & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
