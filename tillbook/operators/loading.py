"""Parse CSV records into columns and tag unparseable records with a reject reason."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.functions.csv_fields import split_fields
from tillbook.functions.dates import ISO, parse_dates
from tillbook.functions.missing import blank_to_null
from tillbook.functions.numbers import coerce_numeric, parse_flag
from tillbook.operators.frames import evaluate_once
from tillbook.schema import REASON, Entity, Field


def parse_raw_records(
    records_df: DataFrame, entity: Entity, pad_short: bool
) -> DataFrame:
    """Split ``line_text`` into the entity's raw columns, using the field indices in ``positions``.

    A record is ``malformed`` if it has invalid quoting or the wrong number of fields. With
    ``pad_short``, a short record is ``padded`` with nulls instead. ``reason`` is ``invalid_header``
    if ``positions`` is null, or ``malformed``. In both cases all raw columns are null.
    """
    split_df = evaluate_once(records_df, fields=_split_line_text())
    error_columns, value_columns = _raw_columns(entity, pad_short)
    return (
        split_df.withColumns(error_columns)
        .withColumns(value_columns)
        .drop("fields", "positions")
    )


def parse_typed_records(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Split the ``line_text`` of a clean file into the entity's typed columns, by position.

    An empty field becomes null and never causes a rejection. ``reason`` is ``malformed`` for
    invalid quoting or the wrong number of fields, and ``bad_value`` for an unparseable field.
    ``column_name`` identifies the first unparseable field.
    """
    complete_fields = when(array_size("fields") == len(entity.fields), col("fields"))
    split_df = evaluate_once(records_df, fields=_split_line_text()).withColumn(
        "fields", complete_fields
    )
    value_columns, first_invalid_column = _typed_columns(entity)
    parsed_df = evaluate_once(split_df, **value_columns).withColumn(
        "column_name", first_invalid_column
    )
    reason = when(isnull("fields"), "malformed").when(
        isnotnull("column_name"), "bad_value"
    )
    return parsed_df.withColumn(REASON, reason).drop("fields")


@cache
def _split_line_text() -> Column:
    return split_fields(col("line_text"))


@cache
def _raw_columns(
    entity: Entity, pad_short: bool
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the error columns and the value columns for a split raw record."""
    field_count = array_size("fields")
    expected_count = len(entity.raw_columns)
    is_malformed = isnull("fields") | (
        (field_count > expected_count) if pad_short else (field_count != expected_count)
    )
    reason = when(isnull("positions"), "invalid_header").when(is_malformed, "malformed")
    value_columns = {
        name: when(isnull(REASON), get("fields", get("positions", index)))
        for index, name in enumerate(entity.raw_columns)
    }
    is_padded = isnull(REASON) & (field_count < expected_count)
    return {"malformed": is_malformed, REASON: reason}, {
        "padded": is_padded,
        **value_columns,
    }


@cache
def _typed_columns(entity: Entity) -> tuple[dict[str, Column], Column]:
    """Build a split clean record's typed columns and the name of its first unparseable column."""
    raw_values = {
        field: get("fields", index) for index, field in enumerate(entity.fields)
    }
    invalid_columns = [
        when((raw_value != "") & isnull(field.name), field.name)
        for field, raw_value in raw_values.items()
        if field.dtype != "string"
    ]
    value_columns = {
        field.name: _cast_field(raw_value, field)
        for field, raw_value in raw_values.items()
    }
    return value_columns, coalesce(*invalid_columns, lit(None).cast("string"))


def _cast_field(raw_value: Column, field: Field) -> Column:
    if field.dtype == "string":
        return blank_to_null(raw_value)
    if field.dtype == "date":
        return parse_dates(raw_value, [ISO])
    if field.dtype == "boolean":
        return parse_flag(raw_value)
    return coerce_numeric(raw_value, field.dtype)
