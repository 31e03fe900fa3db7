"""Detect missing values and normalize them to null. Values are never imputed."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnull, when

# Placeholder strings that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def missing_to_null(
    text: Column, markers: Sequence[Column | str] = MISSING_MARKERS
) -> Column:
    """Replace exact matches of ``markers`` with null. Whitespace is not trimmed first."""
    return when(~text.isin(*markers), text)


def blank_to_null(text: Column) -> Column:
    """Replace empty strings, which represent missing values in cleaned files, with null."""
    return when(text != "", text)


def all_null(columns: Iterable[str]) -> Column:
    """Match rows where all of ``columns`` are null."""
    return reduce(operator.and_, (isnull(name) for name in columns))


def any_null(columns: Iterable[str]) -> Column:
    """Match rows where at least one of ``columns`` is null."""
    return reduce(operator.or_, (isnull(name) for name in columns))
