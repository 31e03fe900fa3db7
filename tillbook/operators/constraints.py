"""Primary key, not-null, foreign key and length constraints, which Parquet doesn't enforce."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillbook.functions.missing import any_null
from tillbook.operators.counting import value_counts
from tillbook.operators.joins import flag_foreign_key_matches
from tillbook.operators.keys import duplicate_keys
from tillbook.schema import Entity, Field


def is_missing_required(entity: Entity) -> Column:
    """Check whether any required column is null. Empty strings do not count as missing."""
    return any_null(field.name for field in entity.fields if field.required)


def exceeds_max_length(entity: Entity) -> Column:
    """Check whether any string exceeds its column's maximum length in code points."""
    return reduce(
        operator.or_,
        (_field_exceeds_max_length(field) for field in entity.fields if field.width),
    )


def constraint_violations(
    df: DataFrame, entity: Entity, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count constraint violations by ``row_key``, ``rule_name`` and ``column_name``.

    The rules are ``primary_key``, ``not_null``, ``max_length`` and, for every key column in
    ``parents``, ``foreign_key``. A row may violate several, but a null violates only ``not_null``.
    """
    parent_keys = {
        key: parent_df.select(key).distinct()
        for key, parent_df in (parents or {}).items()
    }
    rules = {
        ("foreign_key", key): isnotnull(key) & ~col(f"{key}_listed")
        for key in parent_keys
    }
    for field in entity.fields:
        if field.required:
            rules["not_null", field.name] = isnull(field.name)
        if field.width:
            rules["max_length", field.name] = _field_exceeds_max_length(field)
    violations = array(
        *(
            when(is_violated, _violation_struct(*rule))
            for rule, is_violated in rules.items()
        )
    )
    row_violations_df = (
        flag_foreign_key_matches(df, parent_keys)
        .filter(reduce(operator.or_, rules.values()))
        .select(entity.key, explode(array_compact(violations)).alias("breach"))
    )
    duplicates_df = duplicate_keys(df.filter(isnotnull(entity.key)), [entity.key])
    key_violations_df = duplicates_df.withColumn(
        "breach", _violation_struct("primary_key", entity.key)
    )
    counts_df = value_counts(row_violations_df, row_violations_df.columns).unionByName(
        key_violations_df
    )
    return counts_df.select(col(entity.key).alias("row_key"), "breach.*", "row_count")


def _violation_struct(rule: str, column: str) -> Column:
    return struct(lit(rule).alias("rule_name"), lit(column).alias("column_name"))


def _field_exceeds_max_length(field: Field) -> Column:
    return length(field.name) > field.width
