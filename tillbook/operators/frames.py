"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression by its key."""
    return [column.alias(name) for name, column in columns.items()]


def create_labels_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create one row per value, for results that must include labels that have no data."""
    return create_single_row_df(spark, **{column: explode(lit(list(values)))})


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame of literals, for storing job metrics."""
    return spark.range(0, 1, numPartitions=1).select(*alias_columns(columns))


def counts_as_rows(
    spark: SparkSession, counts: Mapping[str, Mapping[str, int]], *columns: str
) -> DataFrame:
    """Flatten nested job counts into (subject, metric, count) rows with the given ``columns``."""
    entries = [
        struct(lit(subject), lit(name), lit(total))
        for subject, totals in counts.items()
        for name, total in totals.items()
    ]
    entries_array = array(*entries).cast(
        "array<struct<subject: string, name: string, total: bigint>>"
    )
    return (
        create_single_row_df(spark, entries=entries_array)
        .select(inline("entries"))
        .toDF(*columns)
    )


def with_totals(rows: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals_df`` to every row using a scalar subquery."""
    totals_struct = totals_df.select(struct(*totals_df.columns)).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters don't recompute them.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    Spark never does this for the output of a generator.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_columns, inline(array(struct(*alias_columns(columns))))
    )
