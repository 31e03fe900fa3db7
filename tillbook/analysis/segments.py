"""Cluster stores by category mix so that each store can be compared with its peers."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tillbook.operators.counting import value_counts
from tillbook.operators.frames import with_totals
from tillbook.operators.joins import join_dimension, skew_safe_join
from tillbook.operators.ordering import number_rows
from tillbook.session import run_concurrently
from tillbook.sources.results import store_table
from tillbook.sources.scratch import ScratchDir, materialize

# A single k-means run converges to a poor local optimum about one time in six.
_NUM_INITIALIZATIONS = 6


def store_segments(
    fact: DataFrame, dim_product: DataFrame, model_dir: str, num_segments: int = 4
) -> DataFrame:
    """Cluster stores with k-means on the share of their sales in each category.

    Segments are numbered from 1, ordered by their smallest store id. Centroids are saved as
    ``segment_profiles``, and ``squared_distance`` is measured from each store to its centroid.
    """
    sales = join_dimension(fact, dim_product, "product_id")
    with ScratchDir(fact.sparkSession) as scratch:
        counts = scratch.save(value_counts(sales, ["store_id", "category"]))
        category_index = number_rows(
            counts.select("category").distinct(), [asc("category")], "axis"
        )
        profiles = scratch.save(_build_feature_vectors(counts, category_index))
        stores = materialize(
            _assign_segment_ids(_assign_clusters(profiles, num_segments))
        )
    shares = stores.select("*", posexplode("profile").alias("place", "share"))
    shares = shares.withColumn("axis", col("place").cast("bigint") + 1)
    centroids = shares.groupBy("segment", "axis").agg(avg("share").alias("mean_share"))
    centroids = store_table(
        skew_safe_join(centroids, category_index, "axis"), model_dir, "segment_profiles"
    )
    return (
        skew_safe_join(shares, centroids, ["segment", "axis"])
        .groupBy("store_id", "transaction_count", "segment")
        .agg(F.sum((col("share") - col("mean_share")) ** 2).alias("squared_distance"))
    )


def _build_feature_vectors(counts: DataFrame, category_index: DataFrame) -> DataFrame:
    """Build a dense array of sales shares for each store, with one element per category."""
    stores = (
        skew_safe_join(counts, category_index, "category", match_nulls=True)
        .groupBy("store_id")
        .agg(
            F.sum("row_count").alias("transaction_count"),
            map_from_entries(collect_list(struct("axis", "row_count"))).alias("sales"),
        )
    )
    profile = transform(
        sequence(lit(1), "axes"),
        lambda index: coalesce(try_element_at("sales", index), lit(0))
        / col("transaction_count"),
    )
    return with_totals(stores, category_index.agg(count("*").alias("axes"))).select(
        "store_id", "transaction_count", profile.alias("profile")
    )


def _assign_clusters(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add ``cluster``, with ``num_segments`` values unless there are fewer distinct profiles."""
    features = profiles.withColumn("features", array_to_vector("profile"))
    distinct_features = features.dropDuplicates(["profile"])
    if distinct_features.count() <= num_segments:
        return profiles.withColumn("cluster", col("profile"))
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed).fit, features)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    valid_models = [model for model in models if min(model.summary.clusterSizes) > 0]
    if valid_models:
        best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
    else:
        # Use distinct profiles as fixed centroids (maxIter=0) so that no cluster is empty.
        best_model = KMeans(k=num_segments, seed=0, initMode="random", maxIter=0).fit(
            distinct_features
        )
    return best_model.transform(features).select(
        *profiles.columns, col("prediction").alias("cluster")
    )


def _assign_segment_ids(stores: DataFrame) -> DataFrame:
    min_store_ids = stores.groupBy("cluster").agg(
        F.min("store_id").alias("first_store")
    )
    sorted_clusters = sort_array(collect_list(struct("first_store", "cluster")))
    cluster_order = min_store_ids.agg(sorted_clusters["cluster"].alias("clusters"))
    segment = array_position("clusters", col("cluster")).cast("int")
    return with_totals(stores, cluster_order).select(
        "store_id", "transaction_count", "profile", segment.alias("segment")
    )
