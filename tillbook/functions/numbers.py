"""Parse numbers and flags from strings. Invalid input yields null, never zero or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"\A *+{_DIGITS} *+\z"
_SCIENTIFIC_PATTERN = rf"\A *+{_DIGITS}[eE][+-]?\d++ *+\z"
_NEGATIVE_PATTERN = r"\A *+-[0.]*+[1-9]"

# Beyond these magnitudes every decimal type rounds to zero or overflows.
_VANISHING, _OVERFLOWING = 1e-40, 1e40


def coerce_numeric(text: Column, dtype: str) -> Column:
    """Cast strings such as ``4``, ``4.0``, ``.5`` or ``1e2`` to an integer or decimal type.

    The exact value is rounded once, half away from zero, and becomes null on overflow. The
    magnitude is checked before an exponent is expanded, so ``1e-999999999`` can't stall a task.
    """
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < _VANISHING, "0").when(magnitude < _OVERFLOWING, text)
    number = when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )
    if dtype.startswith("decimal"):
        return number.try_cast(dtype)
    return number.try_cast("decimal(19,0)").try_cast(dtype)


def is_negative_number(text: Column, dtype: str) -> Column:
    """Check whether a string parses as negative before rounding (e.g. ``-0.4``). Never null."""
    is_parseable = coerce_numeric(text, dtype).isNotNull()
    return when(
        text.contains("-") & text.rlike(_NEGATIVE_PATTERN), is_parseable
    ).otherwise(False)


def parse_flag(text: Column) -> Column:
    """Parse ``0`` or ``1`` as a boolean. Any other string, including ``True``, yields null."""
    return when(text == "0", False).when(text == "1", True)
