"""Many-to-one joins to stores, products and other parent tables.

No join here forces a broadcast. Spark broadcasts a side only if it is smaller than the
session's threshold, and shuffles it otherwise.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tillbook.functions.missing import any_null


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a hot key across tasks only if neither of the join's shuffles
    is shared. A plain join shares them with any aggregation on the same key directly before or
    after it, leaving the hot key on one task. Null-safe equality partitions by different
    expressions than ``groupBy``, so this join can still be split. Two consecutive lookups on the
    same keys would share a shuffle again, so join the two lookup tables first.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        lookup_df = lookup_df.filter(~any_null(keys))
        if how in ("inner", "left_semi"):
            df = df.filter(~any_null(keys))
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(lookup_keys), join_conditions, how
    ).drop(*lookup_keys.values())


def join_dimension(fact_df: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    """Inner join facts to a dimension, adding its attributes and dropping unmatched rows."""
    return skew_safe_join(fact_df, dimension_df, key)


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a Boolean flag for whether the key exists in ``lookup_df``, whose keys must be unique."""
    joined_df = skew_safe_join(
        df, lookup_df.select(key, lit(True).alias(flag_column)), key, "left"
    )
    return joined_df.withColumn(flag_column, isnotnull(flag_column))


def flag_foreign_key_matches(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``<key>_listed`` match flag for each foreign key. Parent keys must be unique."""
    for key, parent_df in parents.items():
        df = flag_key_exists(df, parent_df, key, f"{key}_listed")
    return df


def drop_orphan_rows(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Keep the rows whose foreign keys all exist in their parent tables. Null keys never match."""
    for key, parent_df in parents.items():
        df = skew_safe_join(df, parent_df.select(key), key, "left_semi")
    return df


def orphan_rows(
    df: DataFrame, parents: Mapping[str, DataFrame], id_column: str
) -> DataFrame:
    """Return ``id_column, key_column, key_value`` for each null or unmatched foreign key."""
    violations = [
        when(
            ~col(f"{key}_listed"),
            struct(lit(key).alias("key_column"), col(key).alias("key_value")),
        )
        for key in parents
    ]
    violations_df = flag_foreign_key_matches(df, parents).select(
        id_column, explode(array(*violations)).alias("failure")
    )
    return violations_df.filter(isnotnull("failure")).select(id_column, "failure.*")


def orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null child keys missing from the parent, with their ``row_count``."""
    key_counts_df = (
        child_df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("row_count"))
    )
    # Avoid an anti-join: Spark would push it below the aggregation, onto the skewed rows.
    flagged_df = flag_key_exists(
        key_counts_df, parent_df.select(key).distinct(), key, "listed"
    )
    return flagged_df.filter(~col("listed")).drop("listed")


def count_orphan_rows(
    df: DataFrame, parents: Mapping[str, DataFrame], alias: str
) -> DataFrame:
    """Count the rows with at least one foreign key that is ``NOT IN`` its parent table.

    As in SQL, a null key counts only if the parent is empty. Spark would plan ``NOT IN ... OR``
    as nested loop joins, so the check uses equi-joins instead.
    """
    orphan_conditions = [
        ~col(f"{key}_listed")
        & (isnotnull(key) | parent_df.select(lit(1)).limit(1).scalar().isNull())
        for key, parent_df in parents.items()
    ]
    orphans_df = flag_foreign_key_matches(df, parents).filter(
        reduce(operator.or_, orphan_conditions)
    )
    return orphans_df.agg(count("*").alias(alias))
