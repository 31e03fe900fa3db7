"""Parse point-of-sale date columns that contain a mix of formats."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, trunc, try_to_date, when


class DateFormat(NamedTuple):
    """A date format, defined by a regex (``shape``) and a Spark datetime ``pattern``."""

    name: str
    shape: str
    pattern: str


_YEAR = r"(?!0000)\d{4}"

ISO = DateFormat("iso", rf"{_YEAR}-\d\d?-\d\d?", "yyyy-M-d")
SLASH = DateFormat("slash", rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy")
MONTH_NAME = DateFormat("month_name", rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}", "d-MMM-yyyy")
DATE_FORMATS = (ISO, SLASH, MONTH_NAME)


def parse_dates(text: Column, formats: Sequence[DateFormat] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that matches the entire string, or return null.

    The regex is checked first because Spark throws an internal exception for every failed parse.
    """
    return coalesce(
        *(when(text.rlike(rf"\A{fmt.shape}\z"), _parse(text, fmt)) for fmt in formats)
    )


def format_iso_date(day: Column) -> Column:
    """Format a date as an ISO string such as ``2026-03-04``, preserving nulls."""
    return day.cast("string")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def _parse(text: Column, fmt: DateFormat) -> Column:
    # Casting parses ISO dates without a formatter, which is much cheaper.
    return text.try_cast("date") if fmt == ISO else try_to_date(text, fmt.pattern)
