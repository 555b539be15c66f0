"""Statistics per product category: sale amount distribution, revenue correlation and revenue forecast."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from tillstar.functions.columns import array_literal
from tillstar.functions.money import revenue
from tillstar.operators.quantiles import SUMMARY_STATS, compute_group_quantiles
from tillstar.operators.series import correlate_series
from tillstar.reports.periods import DAYS_PER_WEEK
from tillstar.schemas import DOUBLE, MONEY_TOTAL
from tillstar.warehouse.calendar import join_calendar
from tillstar.warehouse.dimensions import PRODUCT, join_dimensions


def amount_summary(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the exact min, quartiles, mean and max of sale amounts per category, including the null category."""
    amount_counts = (
        join_dimensions(facts, PRODUCT.attributes(products, "category"))
        .groupBy("category", col("total_amount").alias("value"))
        .agg(count("*").alias("weight"))
    )
    return compute_group_quantiles(amount_counts, ["category"]).select(
        "category", *SUMMARY_STATS
    )


def revenue_correlation(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the pairwise correlation of daily category revenue, over days with sales in any category."""
    daily = _daily_revenue(facts, products, calendar)
    series = daily.select("category", "full_date", col("revenue").cast("double")).toDF(
        "name", "step", "value"
    )
    return correlate_series(series).toDF(
        "category_a", "category_b", "day_count", "correlation"
    )


def revenue_forecast(
    facts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    train_start: date,
    train_end: date,
    days_ahead: int,
) -> DataFrame:
    """Forecast each category's daily revenue after ``train_end``, alongside the actual revenue.

    The model is a linear trend with a separate intercept per weekday, fitted by least squares from ``train_start``
    to ``train_end``. All categories share the same training dates, so each fit needs only eight revenue sums, to
    which days without sales contribute zero. The calendar must cover both the training and forecast periods.
    """
    train_days = (train_end - train_start).days + 1
    if train_days <= DAYS_PER_WEEK or days_ahead < 1:
        raise ValueError(
            "a forecast needs more than a week to learn from and at least a day ahead"
        )
    days_by_weekday = [
        range(weekday, train_days, DAYS_PER_WEEK) for weekday in range(DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_day) ** 2
        for days, mean_day in zip(days_by_weekday, mean_days)
        for day in days
    )

    day = col("day")
    weekday = day % DAYS_PER_WEEK
    is_training = day < train_days
    centred_day = day - array_literal(mean_days, DOUBLE)[weekday]
    models = (
        _daily_revenue(facts, products, calendar)
        .withColumn("day", date_diff("full_date", lit(train_start)))
        .filter(day.between(0, train_days + days_ahead - 1))
        .groupBy("category")
        .agg(
            (
                F.sum(when(is_training, centred_day * col("revenue"))) / sum_of_squares
            ).alias("slope"),
            array(
                *[
                    _sum_revenue_where(is_training & (weekday == i))
                    for i in range(DAYS_PER_WEEK)
                ]
            ).alias("totals"),
            map_from_entries(
                collect_list(when(~is_training, struct(day, "revenue")))
            ).alias("sold_ahead"),
        )
        .filter(col("slope").isNotNull())
    )
    weekday_mean_revenue = (
        col("totals")[weekday]
        / array_literal(map(len, days_by_weekday), DOUBLE)[weekday]
    )
    return models.withColumn(
        "day", explode(sequence(lit(train_days), lit(train_days + days_ahead - 1)))
    ).select(
        "category",
        date_add(lit(train_start), day).alias("full_date"),
        (weekday_mean_revenue + col("slope") * centred_day).alias("forecast"),
        coalesce(col("sold_ahead")[day], lit(0).cast(MONEY_TOTAL)).alias("actual"),
    )


def _sum_revenue_where(condition: Column) -> Column:
    return F.sum(when(condition, col("revenue")).otherwise(0)).cast("double")


def _daily_revenue(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate revenue by category and calendar date, excluding null categories and null amounts."""
    dated_facts = join_calendar(
        facts.filter(col("total_amount").isNotNull()), calendar, "full_date"
    )
    categories = PRODUCT.attributes(
        products.filter(col("category").isNotNull()), "category"
    )
    return (
        join_dimensions(dated_facts, categories)
        .groupBy("category", "full_date")
        .agg(revenue())
    )
