"""Detect, diagnose and merge rows with duplicate keys.

Duplicates are found by aggregation, never by a window over the key: even a placeholder id on a
third of all rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.operators.joins import skew_safe_join, flag_key_exists


def lookup_by_key(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value``. The filter is pushed down to the scan."""
    return df.filter(col(column) == lit(value))


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], alias: str = "row_count"
) -> DataFrame:
    """Return each duplicate key with its row count. Null keys form one group."""
    return df.groupBy(*keys).agg(count("*").alias(alias)).filter(col(alias) > 1)


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count as ``id_rows``."""
    return skew_safe_join(
        df, duplicate_keys(df, keys, "id_rows"), keys, match_nulls=True
    )


def flag_duplicate_keys(df: DataFrame, key: str, among: DataFrame) -> DataFrame:
    """Add ``key_repeats``, which is true if the key is non-null and duplicated in ``among``."""
    return flag_key_exists(df, duplicate_keys(among, [key]), key, "key_repeats")


def conflicting_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """List the columns with conflicting values for each non-null key. Null counts as a value."""
    value_columns = [name for name in df.columns if name not in keys]
    duplicates_df = duplicate_key_rows(df.dropna(subset=list(keys)), keys)
    strings_df = duplicates_df.withColumns(
        {name: col(name).cast("string") for name in value_columns}
    )
    values_df = strings_df.unpivot(
        [*keys, "id_rows"], value_columns, "column_name", "_value"
    ).distinct()
    conflicts_df = duplicate_keys(
        values_df, [*keys, "column_name", "id_rows"], "distinct_values"
    )
    return conflicts_df.select(*keys, "column_name", "distinct_values", "id_rows")


def distinct_dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and deduplicate. Conflicting rows for a key remain for later checks."""
    return df.select(*columns).distinct()


def collapse_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key, taking the maximum non-null value of each other column.

    The result may mix values from different rows. It is a placeholder until the conflict is
    resolved manually.
    """
    max_exprs = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*max_exprs)
