"""Strict parsing of numbers and booleans from strings. Each parser returns null for invalid input.

Spark's casts alone are too lenient: they accept ``NaN``, ``1d``, ``0x1p3`` and ``yes``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tillstar.schemas import MONEY

# Accepted boolean literals in CSV files.
TRUE_VALUES = ("T", "TRUE", "True", "true")
FALSE_VALUES = ("F", "FALSE", "False", "false")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_numeric_string(text: Column) -> Column:
    """Check whether the text is a decimal number, with an optional sign, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_flag(text: Column) -> Column:
    """Parse a boolean from one of ``TRUE_VALUES`` or ``FALSE_VALUES``."""
    return when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def parse_whole_number(text: Column) -> Column:
    """Parse an optionally signed integer that fits in a bigint."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number to the nearest double."""
    return when(is_numeric_string(text), text.try_cast("double"))


def parse_money(text: Column) -> Column:
    """Parse a decimal number as ``MONEY``, rounding to the cent with ties away from zero. Return null on overflow."""
    # Check the magnitude as a double first, since a decimal cast would expand extreme exponents digit by digit.
    magnitude = F.abs(parse_double(text))
    return when(magnitude < 1e-3, lit(0).cast(MONEY)).when(
        magnitude < 1e17, text.try_cast(MONEY)
    )
