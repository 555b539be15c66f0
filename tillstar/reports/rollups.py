"""Sales down the product and location hierarchies, with subtotals.

``grain`` names a row's level, which tells a subtotal from a group whose stored value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    rank,
    row_number,
    when,
)

from tillstar.functions.money import revenue, sales_count, sum_money
from tillstar.warehouse.calendar import join_calendar
from tillstar.warehouse.dimensions import PRODUCT, join_dimensions


def category_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, exact distinct buyers, items, revenue and profit per subcategory, per category and in total."""
    hierarchy = ["category", "subcategory"]
    sales = join_dimensions(facts, PRODUCT.attributes(products, *hierarchy))
    grouped = _totals_and_buyers(sales, *hierarchy)
    totals = [
        F.sum("sales_count").alias("sales_count"),
        F.sum("items_sold").alias("items_sold"),
        sum_money("revenue"),
        F.sum("profit").cast(grouped.schema["profit"].dataType).alias("profit"),
    ]
    # A buyer has one row per subcategory. Counting only their first row in a category, or their first of all, gives
    # numbers that add up to the distinct buyers of that level, so the rollup needs no customer ids.
    by_category = Window.partitionBy("customer_id").orderBy("category")
    placed = grouped.withColumns(
        {"place": row_number().over(by_category), "first": rank().over(by_category)}
    )
    is_buyer = col("customer_id").isNotNull()
    per_subcategory = placed.groupBy(*hierarchy).agg(
        *totals,
        count_if(is_buyer).alias("buyers"),
        count_if(is_buyer & (col("place") == col("first"))).alias("first_in_category"),
        count_if(is_buyer & (col("place") == 1)).alias("first_of_all"),
    )
    customer_count = (
        when(grouping("subcategory") == 0, F.sum("buyers"))
        .when(grouping("category") == 0, F.sum("first_in_category"))
        .otherwise(F.sum("first_of_all"))
    )
    return (
        per_subcategory.rollup(*hierarchy)
        .agg(
            _rollup_level("subcategory", "category").otherwise("total").alias("grain"),
            customer_count.alias("customer_count"),
            *totals,
        )
        .select(
            "grain",
            *hierarchy,
            "sales_count",
            "customer_count",
            "items_sold",
            "revenue",
            "profit",
        )
    )


def geography_rollup(
    facts: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Each quarter's sales, exact distinct buyers and revenue per city, per state and per country."""
    period = ["year", "quarter"]
    place = ["country", "state", "city"]
    per_buyer = (
        join_calendar(facts, calendar, *period)
        .groupBy("customer_id", *period)
        .agg(sales_count(), revenue())
    )
    grains = [[*period, *place[:depth]] for depth in (1, 2, 3)]
    return (
        per_buyer.join(customers, "customer_id")
        .groupingSets(grains, *period, *place)
        .agg(
            _rollup_level("city", "state", "country").alias("grain"),
            F.sum("sales_count").alias("sales_count"),
            # A customer lives in one place and has one row per quarter, so counting rows counts buyers.
            count("*").alias("customer_count"),
            sum_money("revenue"),
        )
        .select(*period, "grain", *place, "sales_count", "customer_count", "revenue")
    )


def _totals_and_buyers(sales: DataFrame, *group: str) -> DataFrame:
    """Per group, one row with its totals and a null ``customer_id``, and one row without totals for each buyer.

    Kept apart like this, the amounts are summed within each task instead of being shuffled once per buyer.
    """
    for_totals = col("for_totals")
    return (
        sales.withColumn("for_totals", explode(lit([True, False])))
        .groupBy(*group, when(~for_totals, col("customer_id")).alias("customer_id"))
        .agg(
            count_if(for_totals).alias("sales_count"),
            F.sum(when(for_totals, col("quantity"))).alias("items_sold"),
            F.sum(when(for_totals, col("total_amount"))).alias("revenue"),
            F.sum(when(for_totals, col("profit"))).alias("profit"),
        )
    )


def _rollup_level(finest: str, *coarser: str) -> Column:
    level = when(grouping(finest) == 0, finest)
    for name in coarser:
        level = level.when(grouping(name) == 0, name)
    return level
