"""Sale date parsing, and conversions between dates, date keys and UTC periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_seconds,
    trim,
    try_to_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR = "(?<y>(?!0000)[0-9]{4})"
_MONTH = "(?<m>[0-9]{1,2})"
_DAY = "(?<d>[0-9]{1,2})"
# Matches signed numbers of magnitude 290,000 or more. As years they overflow a timestamp, so even try_to_date fails.
_OVERFLOWING_YEAR = "[+-]0*(?:29|[3-9][0-9]|[1-9][0-9]{2})[0-9]{4}"

# Date formats accepted by a load. Each allows surrounding spaces and a trailing time of day.
ISO_FORMAT = "yyyy-M-d"
DATE_FORMATS = {
    ISO_FORMAT: f"{_YEAR}-{_MONTH}-{_DAY}",
    "yyyy/M/d": f"{_YEAR}/{_MONTH}/{_DAY}",
    "M/d/yyyy": f"{_MONTH}/{_DAY}/{_YEAR}",
    "yyyyMMdd": _YEAR + "(?<m>[0-9]{2})(?<d>[0-9]{2})",
}


def _anchored_pattern(fmt: str) -> str:
    return rf"(?s)\A *{DATE_FORMATS[fmt]}(?:[ T].*)?\z"


def detect_date_format(text: Column) -> Column:
    """Return the name of the accepted format that the text matches, whether or not the date is valid."""
    return coalesce(
        *[when(text.rlike(_anchored_pattern(fmt)), fmt) for fmt in DATE_FORMATS]
    )


def parse_date(text: Column) -> Column:
    """Parse a date in any of ``DATE_FORMATS``, returning null for unrecognised text and invalid dates."""
    # Spark casts the ISO format directly, so most rows need one regex match and no rewriting.
    iso_text = when(text.rlike(_anchored_pattern(ISO_FORMAT)), text)
    for pattern in (
        _anchored_pattern(fmt) for fmt in DATE_FORMATS if fmt != ISO_FORMAT
    ):
        iso_text = iso_text.when(
            text.rlike(pattern), regexp_replace(text, pattern, "${y}-${m}-${d}")
        )
    return iso_text.try_cast("date")


def parse_date_as(text: Column, pattern: str) -> Column:
    """Parse trimmed text with a Spark date pattern, returning null if invalid or outside the years 1 to 9999."""
    parsed_date = try_to_date(when(~text.rlike(_OVERFLOWING_YEAR), trim(text)), pattern)
    return when(F.year(parsed_date).between(1, 9999), parsed_date)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if invalid or outside the years 1 to 9999."""
    iso_text = concat(lpad(year.cast("string"), 4, "0"), lit("-"), month, lit("-"), day)
    return when(year.between(1, 9999), iso_text.try_cast("date"))


def date_key(date: Column) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def key_date(key: Column) -> Column:
    """Convert an integer yyyyMMdd key to a date, returning null if invalid."""
    return try_make_date(floor(key / 10000), floor(key / 100) % 100, key % 100)


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since the start of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def to_month_index(date: Column) -> Column:
    """Convert a date to its ``month_index``."""
    return month_index(F.year(date), F.month(date))


def format_month_index(index: Column) -> Column:
    """Format a ``month_index`` as yyyy-MM."""
    return format_string("%04d-%02d", floor(index / 12), pmod(index, lit(12)) + 1)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
