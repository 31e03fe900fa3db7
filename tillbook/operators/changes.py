"""Detect changes by comparing incoming rows with stored rows that have the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct, when

from tillbook.operators.joins import skew_safe_join

CHANGE_TYPE = "change_type"


def latest_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, dropping the ordering columns.

    Partial aggregation deduplicates within each task first, so a hot key shuffles one row per task.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    latest_row = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(key).agg(latest_row.alias("winner")).select(key, "winner.*")


def find_stored_matches(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose key appears in ``incoming_df``.

    When there are few incoming keys, Spark broadcasts them and only scans the large stored table.
    An outer join from the incoming rows would shuffle the whole table.
    """
    return skew_safe_join(stored_df, incoming_df.select(key).distinct(), key)


def compare_with_stored(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Add the matching stored row as ``former`` and classify each incoming row.

    ``change_type`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    row_struct = struct(*stored_df.columns)
    change_type = (
        when(isnull("former"), "inserted")
        .when(col("former").eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )
    previous_df = stored_df.select(key, row_struct.alias("former"))
    return skew_safe_join(incoming_df, previous_df, key, "left").withColumn(
        CHANGE_TYPE, change_type
    )


def label_changes(merged_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Add ``change_type`` to a merged table, using ``retained`` for keys with no incoming row."""
    return skew_safe_join(
        merged_df, changes_df.select(key, CHANGE_TYPE), key, "left"
    ).fillna({CHANGE_TYPE: "retained"})
