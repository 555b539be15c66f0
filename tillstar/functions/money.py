"""Sales aggregations shared across reports, and currency formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, count, format_number, lit, try_divide

from tillstar.schemas import MONEY_TOTAL


def sales_count() -> Column:
    """Count fact rows, including those with a null amount."""
    return count("*").alias("sales_count")


def revenue() -> Column:
    """Return the exact sum of ``total_amount``, or null if there are no non-null amounts."""
    return F.sum("total_amount").alias("revenue")


def sum_money(col_name: str) -> Column:
    """Sum a column of monetary subtotals, preserving its name and type."""
    return F.sum(col_name).cast(MONEY_TOTAL).alias(col_name)


def avg_order_value() -> Column:
    """Return the mean order amount, computed from the exact sum so that it does not depend on row order."""
    return try_divide(
        F.sum("total_amount").cast("double"), count("total_amount")
    ).alias("avg_order_value")


def format_money(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``, using half-even rounding."""
    return concat(lit("$"), format_number(bround(amount, 2), 2))
