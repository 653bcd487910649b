"""Numeric parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign, digits, optionally a point followed by digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def lenient_number(text: Column) -> Column:
    """Read a decimal text as a double; anything else gives null.

    ``""``, ``"NaN"``, ``"-"``, ``"1,5"`` and ``"1d"`` all give null.  The
    pattern guard matters: a bare ``try_cast`` would accept ``"1d"`` and
    ``"NaN"``.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """NaN becomes null so that ``NaN > 0`` can never pass a validity filter."""
    return F.when(~F.isnan(value), value)


def ratio_minus_one(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator - 1``; null when either is null or the divisor is 0."""
    return F.try_divide(numerator, denominator) - F.lit(1.0)


def two_decimals(value: Column) -> Column:
    """Exactly two decimals with thousands separators, e.g. ``'1,234.50'``.

    Rounds from the exact binary value with ties to even, so 0.125 gives
    ``'0.12'`` and 2.675 gives ``'2.67'``.  Null stays null.
    """
    return F.when(value.isNotNull(), F.format_number(value, 2))


def thousands(value: Column) -> Column:
    """Whole number with a comma every three digits, e.g. ``'1,234'``."""
    return F.when(value.isNotNull(), F.format_number(value, 0))
