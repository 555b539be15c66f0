"""Sales reports by time period. Facts with no matching date in the calendar dimension are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    lit,
    sequence,
    unix_date,
    when,
    year,
)

from tillstar.functions.dates import (
    format_month_index,
    month_index,
    to_month_index,
    to_utc_date,
)
from tillstar.functions.money import revenue, sales_count, sum_money
from tillstar.schemas import MONEY_TOTAL
from tillstar.warehouse.calendar import join_calendar

DAYS_PER_WEEK = 7

_MONDAY_TO_THURSDAY = 3


def weekly_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales by ISO week, with separate weekday and weekend revenue. Weeks are not split at year end."""
    week_start = date_sub("full_date", col("day_of_week") - 1).alias("week_start")
    is_weekend = col("is_weekend")
    weekly_totals = (
        join_calendar(facts, calendar, week_start, "week", is_weekend)
        .groupBy("week_start", "week")
        .agg(
            sales_count(),
            F.sum(when(~is_weekend, col("total_amount"))).alias("weekday_revenue"),
            F.sum(when(is_weekend, col("total_amount"))).alias("weekend_revenue"),
        )
    )
    week_year = year(date_add("week_start", _MONDAY_TO_THURSDAY)).alias("week_year")
    return weekly_totals.select(
        "week_start",
        week_year,
        "week",
        "sales_count",
        "weekday_revenue",
        "weekend_revenue",
    )


def daily_revenue(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return revenue, its 7-day moving average and year-to-date total for every calendar date, even without sales."""
    totals = facts.groupBy("date_key").agg(sales_count(), revenue())
    daily = calendar.join(totals, "date_key", "left").select(
        "full_date",
        coalesce("sales_count", lit(0)).alias("sales_count"),
        coalesce("revenue", lit(0).cast(MONEY_TOTAL)).alias("revenue"),
    )
    # Windows are partitioned by year, so copy each year's last days into the next partition for its moving average.
    calendar_year = year("full_date")
    partition_years = sequence(
        calendar_year, year(date_add("full_date", DAYS_PER_WEEK - 1))
    )
    ytd_window = Window.partitionBy("year").orderBy(unix_date("full_date"))
    rolling_window = ytd_window.rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    is_in_partition_year = col("year") == calendar_year
    return (
        daily.withColumn("year", explode(partition_years))
        .withColumn(
            "avg_revenue_7d",
            F.sum("revenue").over(rolling_window).cast("double")
            / count("*").over(rolling_window),
        )
        .withColumn(
            "revenue_ytd",
            F.sum(when(is_in_partition_year, col("revenue"))).over(ytd_window),
        )
        .filter(is_in_partition_year)
        .drop("year")
    )


def monthly_growth(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth.

    Growth is null unless the comparison month had positive revenue.
    """
    monthly_revenue = (
        join_calendar(facts, calendar, "year", "month")
        .groupBy("product_id", "year", "month")
        .agg(revenue())
        .join(products, "product_id")
        .groupBy("category", "year", "month")
        .agg(sum_money("revenue"))
    )
    return monthly_revenue.withColumns(
        {
            "month_growth": _growth_rate(months_back=1),
            "year_growth": _growth_rate(months_back=12),
        }
    )


def late_arrivals(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the sales count, revenue and load lag in days, grouped by load month and sale month."""
    load_date = to_utc_date(col("created_date"))
    lag_days = date_diff(load_date, "full_date")
    sale_month = to_month_index(col("full_date")).alias("sale_month")
    return (
        join_calendar(
            facts.filter(col("created_date").isNotNull()),
            calendar,
            "full_date",
            sale_month,
        )
        .groupBy(to_month_index(load_date).alias("load_month"), "sale_month")
        .agg(
            sales_count(),
            revenue(),
            F.max(lag_days).alias("max_lag_days"),
            avg(lag_days).alias("avg_lag_days"),
        )
        .withColumns(
            {
                col_name: format_month_index(col(col_name))
                for col_name in ("load_month", "sale_month")
            }
        )
    )


def _growth_rate(months_back: int) -> Column:
    category_window = Window.partitionBy("category").orderBy(
        month_index(col("year"), col("month"))
    )
    prior_revenue = F.max("revenue").over(
        category_window.rangeBetween(-months_back, -months_back)
    )
    return when(
        prior_revenue > 0,
        (col("revenue") - prior_revenue).cast("double") / prior_revenue.cast("double"),
    )
