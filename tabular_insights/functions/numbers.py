"""Strict number parsing for text measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one decimal point.
# Exponents, "NaN", "Infinity" and hexadecimal forms are deliberately not numbers here.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal number, allowing surrounding spaces; anything else becomes null.

    Safe under ANSI mode: malformed input never reaches a cast.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.cast("double"))
