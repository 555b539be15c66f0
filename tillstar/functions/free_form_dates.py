"""Heuristic parsing of date strings that match none of the accepted formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    concat,
    length,
    lit,
    regexp_instr,
    regexp_replace,
    split,
    substring,
    when,
)

from tillstar.functions.dates import try_make_date

# English month names in calendar order. Each has a unique three-letter prefix.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
# Two-digit years at or above this value map to the 1900s, as in POSIX.
TWO_DIGIT_YEAR_PIVOT = 69

YEAR_FIRST = "year-month-day"
MONTH_FIRST = "month-day-year"
DAY_FIRST = "day-month-year"
MONTH_ONLY = "month only"

_MONTH_ABBREVIATIONS = [month[:3] for month in MONTHS]
_DATE_PART = (
    "([0-9]{1,4}|"
    + "|".join([*MONTHS, "sept", *_MONTH_ABBREVIATIONS])
    + ")(?:(?<=[0-9])(?:st|nd|rd|th))?"
)
_SEPARATOR = "( of |[ ,./-]+|(?<=[0-9])(?=[a-z])|(?<=[a-z])(?=[0-9]))"
_WEEKDAY = r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*[ ,.]+)?"
_TIME = r"(?:(?:,? +(?:at )?|T)[0-9]{1,2}(?::[0-9]{2}| ?[ap]m).*)?"
_FREE_FORM_PATTERN = rf"(?is)\A\s*{_WEEKDAY}{_DATE_PART}{_SEPARATOR}{_DATE_PART}{_SEPARATOR}{_DATE_PART}\.?{_TIME}\s*\z"
_MONTH_ONLY_PATTERN = rf"(?i)\A\s*(?:([0-9]{{4}}){_SEPARATOR}{_DATE_PART}|{_DATE_PART}{_SEPARATOR}([0-9]{{4}}))\s*\z"


def _is_month_name(part: Column) -> Column:
    return part.rlike("^[A-Za-z]")


def _parse_day(part: Column) -> Column:
    return when(length(part) <= 2, part.try_cast("int"))


def _parse_month(part: Column) -> Column:
    position = regexp_instr(
        lit(" ".join(_MONTH_ABBREVIATIONS)), concat(lit("(?i)"), substring(part, 1, 3))
    )
    return when(_is_month_name(part), ceil(position / 4)).otherwise(_parse_day(part))


def _parse_year(part: Column) -> Column:
    year = part.try_cast("int")
    century = when(year >= TWO_DIGIT_YEAR_PIVOT, 1900).otherwise(2000)
    return when(length(part) == 4, year).when(length(part) == 2, century + year)


def with_guessed_date(df: DataFrame, text: Column) -> DataFrame:
    """Add ``guessed_date``, ``guessed_order`` and ``ambiguous``; all are null if no date can be parsed.

    The text is split into three parts after stripping any weekday, ordinal suffixes and time. Field order is inferred
    from a four-digit year, a month name or a number above 12. Failing that, dots imply day first and other separators
    imply month first. Text with only a month and a four-digit year resolves to the first of that month.

    A result is ambiguous if the text has no day, or if another of the three field orders gives a different valid date.
    """
    parts = when(
        text.rlike(_FREE_FORM_PATTERN),
        regexp_replace(text, _FREE_FORM_PATTERN, "$1;$2;$3;$5"),
    ).when(
        text.rlike(_MONTH_ONLY_PATTERN),
        regexp_replace(text, _MONTH_ONLY_PATTERN, f"$1$6;{MONTH_ONLY};$3$4;1"),
    )
    first, separator, second, third = (col("_date_parts")[index] for index in range(4))
    inferred_order = (
        when(separator == MONTH_ONLY, MONTH_ONLY)
        .when(_is_month_name(first), MONTH_FIRST)
        .when(length(first) == 4, YEAR_FIRST)
        .when(_is_month_name(second), DAY_FIRST)
        .when(
            (_parse_day(first) > 12) & (separator == "-") & (length(third) <= 2),
            YEAR_FIRST,
        )
        .when(
            (_parse_day(first) > 12)
            | separator.contains(".") & (_parse_day(second) <= 12),
            DAY_FIRST,
        )
        .otherwise(MONTH_FIRST)
    )
    orders = [(first, second, third), (third, first, second), (third, second, first)]
    dates = array(
        *[
            try_make_date(_parse_year(year), _parse_month(month), _parse_day(day))
            for year, month, day in orders
        ]
    )
    order_col = col("guessed_order")
    is_parsed = col("guessed_date").isNotNull()
    date_index = (
        when(order_col == MONTH_FIRST, 1).when(order_col == DAY_FIRST, 2).otherwise(0)
    )
    is_ambiguous = (order_col == MONTH_ONLY) | (
        array_min("_days") != array_max("_days")
    )
    return (
        df.withColumn("_date_parts", split(parts, ";"))
        .withColumns({"guessed_order": inferred_order, "_days": dates})
        .withColumn("guessed_date", col("_days")[date_index])
        .withColumns(
            {
                "guessed_order": when(is_parsed, order_col),
                "ambiguous": when(is_parsed, is_ambiguous),
            }
        )
        .drop("_date_parts", "_days")
    )
