"""Product-level reports: top sellers, margins and revenue trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    regr_intercept,
    regr_slope,
    row_number,
)

from tillstar.functions.dates import to_month_index
from tillstar.functions.money import revenue, sales_count
from tillstar.reports.standard import TOP_PRODUCTS, with_product_details
from tillstar.warehouse.calendar import join_calendar


def top_products_per_month(
    facts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    top_n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each month, breaking ties by lowest ``product_id``."""
    grouped = join_calendar(facts, calendar, "year", "month").groupBy(
        "product_id", "year", "month"
    )
    rank_window = Window.partitionBy("year", "month").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        with_product_details(grouped.agg(sales_count(), revenue()), products)
        .withColumn("place", row_number().over(rank_window))
        # Spark applies this limit per task before the shuffle, so each month's window only receives top-N candidates.
        .filter(col("place") <= top_n)
        .select(
            "year",
            "month",
            "place",
            "product_id",
            "product_name",
            "category",
            "sales_count",
            "revenue",
        )
    )


def product_margin(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the cost-based margin alongside the booked flat-rate profit for each product with a unit cost.

    Facts with a null quantity or amount are excluded.
    """
    totals = (
        facts.dropna(subset=["quantity", "total_amount"])
        .groupBy("product_id")
        .agg(
            sales_count(),
            revenue(),
            F.sum("quantity").alias("items_sold"),
            F.sum("profit").alias("booked_profit"),
        )
    )
    cost_of_sales = col("cost") * col("items_sold").cast("decimal(19,0)")
    return totals.join(products.filter(col("cost").isNotNull()), "product_id").select(
        "product_id",
        "product_name",
        "sales_count",
        "revenue",
        cost_of_sales.alias("cost_of_sales"),
        (col("revenue") - cost_of_sales).alias("margin"),
        "booked_profit",
    )


def revenue_trends(
    facts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Fit a linear regression of each product's monthly revenue on months since the start of the calendar.

    Months without sales are omitted from the fit. Products with a single data point get a null slope and intercept.
    """
    month = to_month_index(col("full_date"))
    months_elapsed = (month - calendar.agg(F.min(month)).scalar()).alias("elapsed")
    x = col("elapsed")
    y = col("revenue").cast("double")
    return (
        join_calendar(
            facts.filter(col("total_amount").isNotNull()), calendar, months_elapsed
        )
        .groupBy("product_id", x)
        .agg(revenue())
        .groupBy("product_id")
        .agg(
            count("*").alias("month_count"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
        )
        .join(products, "product_id", "semi")
    )
