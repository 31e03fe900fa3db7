"""Strict CSV line parsing.

Spark's CSV parser silently repairs malformed quoting. These expressions reject the line instead,
so it can be quarantined with its raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    transform,
    when,
)

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_VALID_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_QUOTED_EMPTY_PATTERN = r'""(?<![^,]"")(?![^,])'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings, or return null if its quoting is malformed.

    A field that starts with a double quote may contain commas and doubled quotes, and must close
    before a comma or the end of the line. Other quotes and backslashes are treated as literals.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    unquoted_fields = transform(fields, _unquote)
    # Fast path: CSV writers quote empty strings. If those are the only quotes, a plain split works.
    stripped_line = regexp_replace(line, _QUOTED_EMPTY_PATTERN, "")
    return (
        when(~line.contains('"'), split(line, ","))
        .when(~stripped_line.contains('"'), split(stripped_line, ","))
        .when(line.rlike(_VALID_RECORD_PATTERN), unquoted_fields)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise valid line ends in an unterminated quoted field."""
    unterminated_field = r'"[^"]*+(?:""[^"]*+)*+'
    return line.contains('"') & line.rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),)*+{unterminated_field}\z"
    )


def split_records(file_text: Column, num_fields: int) -> Column:
    """Split a multiline CSV file into records, skipping the header line.

    Lines are joined only if they form a correctly quoted record of exactly ``num_fields`` fields.
    Any other line becomes its own record, so an unmatched quote never consumes subsequent lines.
    """
    field_pattern = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+)'
    record_pattern = (
        rf"{field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}(?![^\r\n])"
    )
    return regexp_extract_all(file_text, lit(rf"[\r\n]({record_pattern}|[^\r\n]++)"), 1)


def header_positions(header: Column, expected: Sequence[str]) -> Column:
    """Return each ``expected`` column's index, or null unless the header has exactly those names."""

    def find_positions(names: Column) -> Column:
        indices = array(
            *((array_position(names, name) - 1).cast("int") for name in expected)
        )
        return when(sort_array(names) == lit(sorted(expected)), indices)

    return transform(array(split_fields(header)), find_positions)[0]


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
