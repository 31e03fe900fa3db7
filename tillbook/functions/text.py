"""Standardize IDs and labels, and normalize names for comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    create_map,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    upper,
    when,
)

_SURROUNDING_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_NON_WHITESPACE_PATTERN = r"(?U)\S"
_UNCASED_PATTERN = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_ASCII_WORDS_PATTERN = r"\A *+[A-Za-z][A-Za-z -]*+\z"


def normalize_key(text: Column) -> Column:
    """Uppercase an ID. Whitespace is preserved so that padded IDs surface as orphan keys."""
    return upper(text)


def normalize_label(text: Column, common_labels: Sequence[str] = ()) -> Column:
    """Trim Unicode whitespace and convert to title case, returning null if the result is empty.

    ``walk-in`` becomes ``Walk-In`` and ``o'neil`` becomes ``O'Neil``. ``common_labels`` lists
    ASCII labels to resolve through a map lookup, which is several times faster.
    """
    if not common_labels:
        return _title_case(text)
    pairs = (
        lit(value)
        for label in common_labels
        for value in (label.lower(), label.title())
    )
    return coalesce(try_element_at(create_map(*pairs), lower(text)), _title_case(text))


def remap_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving others unchanged."""
    remapped = text
    for old, new in mapping.items():
        remapped = when(text == old, new).otherwise(remapped)
    return remapped


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase and trim a name, collapsing consecutive whitespace to a single space."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def normalize_spelling(text: Column) -> Column:
    """Lowercase a name and remove non-alphanumeric characters."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def distinct_words(text: Column) -> Column:
    """Extract the distinct case-folded alphanumeric tokens from a string."""
    casefolded = upper(lower(text))
    return array_distinct(
        regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )


def _title_case(text: Column) -> Column:
    """Title-case a string, temporarily padding separators since ``initcap`` splits only on spaces.

    Most labels are ASCII words with hyphens, which take a much faster path using literal replaces.
    """
    hyphen, spaced_hyphen = lit("-"), lit("- ")
    ascii_title = initcap(replace(trim(text), hyphen, spaced_hyphen))
    stripped = regexp_replace(text, _SURROUNDING_WHITESPACE_PATTERN, "")
    unicode_title = initcap(regexp_replace(stripped, _UNCASED_PATTERN, "$0 "))
    return when(
        text.rlike(_ASCII_WORDS_PATTERN), replace(ascii_title, spaced_hyphen, hyphen)
    ).when(
        text.rlike(_NON_WHITESPACE_PATTERN),
        regexp_replace(unicode_title, f"({_UNCASED_PATTERN}) ", "$1"),
    )
