"""The calendar dimension: one row per day, keyed by the date as yyyyMMdd."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_add,
    date_format,
    explode,
    last_day,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    weekday,
    weekofyear,
    year,
)

from tillstar.functions.dates import date_key, key_date
from tillstar.operators.joins import Lookup, fits_broadcast, join_lookups
from tillstar.schemas import CALENDAR, FACTS
from tillstar.sources.scratch import materialize
from tillstar.warehouse.tables import WarehouseSnapshot, Warehouse

DEFAULT_START_DATE = date(2023, 1, 1)
DEFAULT_END_DATE = date(2024, 12, 31)
# Date keys for earlier years have fewer than eight digits and are treated as invalid.
MIN_VALID_YEAR = 1000

_SATURDAY = 6


def date_attribute_columns(date_col: Column) -> list[Column]:
    """Return the calendar columns for a date. ``week`` is the ISO week, but ``year`` is the calendar year."""
    day_of_week = weekday(date_col) + 1
    return [
        date_key(date_col).alias("date_key"),
        date_col.alias("full_date"),
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        weekofyear(date_col).alias("week"),
        day_of_week.alias("day_of_week"),
        date_format(date_col, "EEEE").alias("day_name"),
        date_format(date_col, "MMMM").alias("month_name"),
        (day_of_week >= _SATURDAY).alias("is_weekend"),
    ]


def build_calendar(
    spark: SparkSession, start: date = DEFAULT_START_DATE, end: date = DEFAULT_END_DATE
) -> DataFrame:
    """Build the calendar from ``start`` to ``end``, inclusive. The result is empty if ``start`` is after ``end``."""
    offsets = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        *date_attribute_columns(
            date_add(lit(start.isoformat()).cast("date"), col("id").cast("int"))
        )
    )


def fill_calendar(
    warehouse: Warehouse, start: date = DEFAULT_START_DATE, end: date = DEFAULT_END_DATE
) -> None:
    """Overwrite the calendar table. Sales outside the range still load, but are excluded from reports by period."""
    with warehouse.transaction() as changes:
        changes.replace(CALENDAR, build_calendar(warehouse.spark, start, end))


def ensure_calendar(warehouse: Warehouse) -> None:
    """Populate the calendar table with the default date range if it is empty."""
    if warehouse.read(CALENDAR).isEmpty():
        fill_calendar(warehouse)


def join_calendar(
    df: DataFrame, calendar: DataFrame, *attributes: str | Column
) -> DataFrame:
    """Inner join ``df`` to the calendar on ``date_key``, adding the given date attributes."""
    dates_df = calendar.select("date_key", *attributes)
    if df.isStreaming:
        return df.join(
            broadcast(dates_df) if fits_broadcast(dates_df) else dates_df, "date_key"
        )
    spread_by = ["sale_id"] if "sale_id" in df.columns else df.columns
    return join_lookups(
        df, Lookup(dates_df, ["date_key"], "inner"), spread_by=spread_by
    )


def extend_calendar(warehouse: Warehouse) -> DataFrame:
    """Backfill every year that has a sale outside the calendar. Return the new dates with their ``fact_count``."""
    with warehouse.transaction() as changes:
        snapshot = WarehouseSnapshot(changes.base)
        fact_counts = (
            snapshot[FACTS].groupBy("date_key").agg(count("*").alias("fact_count"))
        )
        sale_dates = materialize(
            fact_counts.filter(year(key_date(col("date_key"))) >= MIN_VALID_YEAR)
        )
        missing_dates = _find_missing_dates(
            sale_dates, snapshot[CALENDAR].select("date_key")
        )
        if not missing_dates.isEmpty():
            changes.relies_on(CALENDAR)
            changes.append(CALENDAR, missing_dates)
    return (
        changes.added(CALENDAR)
        .join(sale_dates, "date_key", "left")
        .fillna({"fact_count": 0})
    )


def _find_missing_dates(sale_dates: DataFrame, existing_keys: DataFrame) -> DataFrame:
    year_start = trunc(key_date(col("date_key")), "year")
    years = (
        sale_dates.join(existing_keys, "date_key", "anti")
        .select(year_start.alias("new_year"))
        .distinct()
    )
    days = years.select(
        explode(sequence("new_year", last_day(add_months("new_year", 11)))).alias("day")
    )
    return days.select(*date_attribute_columns(col("day"))).join(
        existing_keys, "date_key", "anti"
    )
