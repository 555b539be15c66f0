"""Date format profiling for staged sales, and best-effort parsing of rejected dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillstar.functions.dates import detect_date_format, date_key, parse_date
from tillstar.functions.free_form_dates import with_guessed_date
from tillstar.operators.joins import Lookup, join_lookups


def profile_date_formats(staging: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and, if it parses, its format, date and date key."""
    raw_date = col("sale_date")
    parsed_date = col("full_date")
    date_counts = (
        staging.filter(raw_date.isNotNull())
        .groupBy(raw_date)
        .agg(count("*").alias("row_count"))
    )
    calendar_lookup = Lookup(
        calendar.select("full_date", lit(True).alias("listed")), ["full_date"]
    )
    return join_lookups(
        date_counts.withColumn("full_date", parse_date(raw_date)),
        calendar_lookup,
        spread_by=["sale_date"],
    ).select(
        raw_date,
        "row_count",
        when(parsed_date.isNotNull(), detect_date_format(raw_date)).alias("date_form"),
        parsed_date,
        date_key(parsed_date).alias("date_key"),
        col("listed").isNotNull().alias("in_calendar"),
    )


def find_free_form_dates(staging: DataFrame) -> DataFrame:
    """Return staged sales whose date string matches no supported format, with the guessed date, if any.

    A load with ``LoadRules(guess_dates=True)`` assigns these dates to the sales.
    """
    raw_date = col("sale_date")
    guessed = with_guessed_date(
        staging.filter(raw_date.isNotNull() & parse_date(raw_date).isNull()), raw_date
    )
    return guessed.select(
        col("id").alias("staging_id"),
        raw_date,
        "guessed_order",
        col("guessed_date").alias("full_date"),
        date_key(col("guessed_date")).alias("date_key"),
        "ambiguous",
    )
