"""Find likely duplicate suppliers and products by name for client review. Nothing is merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    left,
    length,
    lit,
    md5,
    min_by,
    sequence,
    struct,
    substr,
    unhex,
)

from tillbook.functions.text import normalize_case_and_whitespace, normalize_spelling
from tillbook.operators.joins import skew_safe_join
from tillbook.operators.linking import group_by_shared_keys
from tillbook.session import SHUFFLE_PARTITIONS


def supplier_spelling_groups(products: DataFrame) -> DataFrame:
    """Transitively group supplier spellings within edit distance 1 and propose the most frequent.

    Case, whitespace and punctuation are ignored. A spelling with no letters or digits forms its
    own group.
    """
    spellings = (
        products.filter(isnotnull("supplier"))
        .groupBy("supplier")
        .agg(count("*").alias("product_rows"))
        .withColumn("spelling_id", _digest(col("supplier")))
    )
    groups = group_by_shared_keys(
        _build_wildcard_patterns(spellings), "spelling_id", "pattern"
    )
    grouped = skew_safe_join(spellings, groups, "spelling_id", "left").withColumn(
        "group_id", coalesce("group_id", "spelling_id")
    )
    most_frequent = min_by("supplier", struct(-col("product_rows"), "supplier"))
    proposals = grouped.groupBy("group_id").agg(
        most_frequent.alias("proposed_supplier"), count("*").alias("group_spellings")
    )
    return skew_safe_join(grouped, proposals, "group_id").select(
        "supplier", "product_rows", "proposed_supplier", "group_spellings"
    )


def linked_product_groups(products: DataFrame) -> DataFrame:
    """Group product ids into connected components by shared name, ignoring case and whitespace."""
    names = (
        products.select(
            "product_id",
            normalize_case_and_whitespace(col("product_name")).alias("name"),
        )
        .filter(isnotnull("product_id") & (col("name") != ""))
        .distinct()
    )
    groups = group_by_shared_keys(names, "product_id", "name")
    group_sizes = (
        skew_safe_join(names, groups, "product_id")
        .groupBy("group_id")
        .agg(
            count_distinct("product_id").alias("group_products"),
            count_distinct("name").alias("group_names"),
        )
    )
    return skew_safe_join(groups, group_sizes, "group_id")


def _build_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Insert or substitute a wildcard at each position of each normalized spelling.

    Two spellings share a pattern if and only if their Levenshtein distance is at most 1, which
    avoids pairwise comparison. Patterns are hashed so that long names don't inflate the shuffle.
    """
    normalized = col("fold")
    position = col("place")
    suffix = substr(normalized, position + col("covered") + 1)
    pattern = _digest(concat(left(normalized, position), lit("*"), suffix))
    # Set the partition count explicitly, or Spark would size partitions on the pre-explode data.
    num_partitions = int(spellings.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        spellings.repartition(num_partitions, "spelling_id")
        .withColumn("fold", normalize_spelling(col("supplier")))
        .filter(normalized != "")
        .withColumn("place", explode(sequence(lit(0), length(normalized))))
        .withColumn("covered", explode(lit([0, 1])))
        .select("spelling_id", pattern.alias("pattern"))
    )


def _digest(text: Column) -> Column:
    return unhex(md5(text))
