"""The standard report: sales summary, top products, monthly sales and top customers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, try_divide, when
from pyspark.sql.types import StructType

from tillstar.functions.columns import (
    conform_to_schema,
    explode_structs,
    record,
    concat_text,
    union_all,
)
from tillstar.functions.dates import format_month_index, month_index
from tillstar.functions.money import (
    avg_order_value,
    format_money,
    revenue,
    sales_count,
    sum_money,
)
from tillstar.operators.ordering import get_top_n
from tillstar.schemas import (
    BIGINT,
    CALENDAR,
    CUSTOMERS,
    DOUBLE,
    FACTS,
    INT,
    MONEY_TOTAL,
    PRODUCTS,
    TEXT,
    schema_of,
)
from tillstar.warehouse.calendar import join_calendar

TOP_PRODUCTS = 5
TOP_CUSTOMERS = 10
MONTH_COLUMNS = ("year", "month", "month_name")

_LINES_SCHEMA = schema_of(section=TEXT, place=INT, line_text=TEXT)
_REPORT_SCHEMA = schema_of(
    section=TEXT,
    place=INT,
    label=TEXT,
    detail=TEXT,
    sales_count=BIGINT,
    revenue=MONEY_TOTAL,
    avg_order_value=DOUBLE,
    items_sold=BIGINT,
)
# Maps section-specific column names to the columns of the combined report table.
_COLUMN_RENAMES = {
    "product_name": "label",
    "customer_name": "label",
    "category": "detail",
    "month_name": "detail",
    "email": "detail",
    "total_sales": "sales_count",
    "order_count": "sales_count",
    "total_revenue": "revenue",
    "total_spent": "revenue",
    "total_items_sold": "items_sold",
}


def sales_summary(facts: DataFrame) -> DataFrame:
    """Aggregate all facts into one row, regardless of their keys. Empty input yields 0 and three nulls."""
    return facts.agg(
        count("*").alias("total_sales"),
        F.sum("total_amount").alias("total_revenue"),
        avg_order_value(),
        F.sum("quantity").alias("total_items_sold"),
    )


def product_totals(facts: DataFrame) -> DataFrame:
    """Aggregate sales count and revenue per product key. Supports streaming input."""
    return facts.groupBy("product_id").agg(sales_count(), revenue())


def customer_totals(facts: DataFrame) -> DataFrame:
    """Aggregate orders (one per fact), spend and average order value per customer key. Supports streaming input."""
    return facts.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("total_amount").alias("total_spent"),
        avg_order_value(),
    )


def with_product_details(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join product name and category to the totals, dropping totals with no matching dimension row."""
    return products.select("product_id", "product_name", "category").join(
        totals, "product_id"
    )


def with_customer_details(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customer name and email to the totals, dropping totals with no matching dimension row."""
    return customers.select("customer_id", "customer_name", "email").join(
        totals, "customer_id"
    )


def product_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales count and revenue for each product with at least one fact."""
    return with_product_details(product_totals(facts), products)


def customer_spend(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order count, spend and average order value for each customer with at least one fact."""
    return with_customer_details(customer_totals(facts), customers)


def top_products(revenue_df: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``product_revenue`` rows by revenue, breaking ties by lowest ``product_id``."""
    return get_top_n(revenue_df, [desc("revenue"), "product_id"], limit)


def top_customers(spend_df: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``customer_spend`` rows by total spend, breaking ties by lowest ``customer_id``."""
    return get_top_n(spend_df, [desc("total_spent"), "customer_id"], limit)


def monthly_totals(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales count and revenue for each calendar month that has facts. Supports streaming input."""
    return (
        join_calendar(facts, calendar, *MONTH_COLUMNS)
        .groupBy(*MONTH_COLUMNS)
        .agg(sales_count(), revenue())
    )


def monthly_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``monthly_totals`` in chronological order."""
    return monthly_totals(facts, calendar).orderBy("year", "month")


@dataclass(frozen=True)
class StandardReport:
    """The four sections of the standard report, all computed from the same warehouse snapshot."""

    tables: Mapping[str, DataFrame]

    def sections(self) -> dict[str, DataFrame]:
        """Return one DataFrame per section, each with its own schema."""
        return {
            "sales_summary": sales_summary(self.tables[FACTS]),
            "top_products": self._top_products(),
            "monthly_sales": monthly_sales(self.tables[FACTS], self.tables[CALENDAR]),
            "top_customers": self._top_customers(),
        }

    def as_table(self) -> DataFrame:
        """Union all sections into one table keyed by ``section`` and ``place``. Metrics that do not apply are null."""
        totals = conform_to_schema(
            _summary_and_months(self.tables[FACTS], self.tables[CALENDAR]),
            _REPORT_SCHEMA,
        )
        return totals.union(
            _union_sections(
                _REPORT_SCHEMA,
                top_products=self._top_products(),
                top_customers=self._top_customers(),
            )
        )

    def as_lines(self) -> DataFrame:
        """Format the summary and both top-N lists as printable ``line_text``. A null amount yields a null line."""
        category = coalesce("category", lit("None"))
        revenue_text = format_money(col("revenue"))
        spend_text = format_money(col("total_spent"))
        product_line = concat_text(
            col("product_name"), " (", category, "): ", revenue_text
        )
        customer_line = concat_text(
            col("customer_name"), ": ", spend_text, " (", col("order_count"), " orders)"
        )
        return _union_sections(
            _LINES_SCHEMA,
            sales_summary=_summary_lines(self.tables[FACTS]),
            top_products=self._top_products().withColumn("line_text", product_line),
            top_customers=self._top_customers().withColumn("line_text", customer_line),
        )

    def _top_products(self) -> DataFrame:
        return top_products(product_revenue(self.tables[FACTS], self.tables[PRODUCTS]))

    def _top_customers(self) -> DataFrame:
        return top_customers(customer_spend(self.tables[FACTS], self.tables[CUSTOMERS]))


def _union_sections(schema: StructType, **sections: DataFrame) -> DataFrame:
    return union_all(
        conform_to_schema(
            df.withColumnsRenamed(_COLUMN_RENAMES).withColumn("section", lit(name)),
            schema,
        )
        for name, df in sections.items()
    )


def _summary_and_months(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll daily totals up into both sections in one scan. Days not in the calendar count only in the summary."""
    amount_count = count("total_amount").alias("amounts")
    items_sold = F.sum("quantity").alias("items_sold")
    daily_df = facts.groupBy("date_key").agg(
        sales_count(), revenue(), amount_count, items_sold
    )
    # Add a zero-sales placeholder so the summary row exists even when there are no facts.
    daily_df = union_all(
        [daily_df, facts.sparkSession.sql("SELECT 0L AS sales_count")]
    ).join(calendar, "date_key", "left")
    summary_key = record(section="sales_summary", period=None, detail=None)
    month_key = record(
        section="monthly_sales",
        period=month_index(col("year"), col("month")),
        detail=daily_df.month_name,
    )
    period = col("period")
    is_summary = col("section") == "sales_summary"
    row_number = F.row_number().over(Window.partitionBy("section").orderBy(period))
    return (
        daily_df.select("*", explode_structs([summary_key, month_key]))
        .filter(is_summary | period.isNotNull())
        .groupBy("section", "period", "detail")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            sum_money("revenue"),
            when(
                is_summary, try_divide(F.sum("revenue").cast(DOUBLE), F.sum("amounts"))
            ).alias("avg_order_value"),
            when(is_summary, F.sum("items_sold")).alias("items_sold"),
        )
        .withColumns(
            {
                "place": row_number,
                "label": when(~is_summary, format_month_index(period)),
            }
        )
    )


def _summary_lines(facts: DataFrame) -> DataFrame:
    total = F.sum("total_amount")
    # Keep the mean as a decimal: a double cannot represent half a cent exactly, which would affect rounding.
    mean = try_divide(total, count("total_amount"))
    lines = (
        concat_text("Total Sales: ", count("*")),
        concat_text("Total Revenue: ", format_money(total)),
        concat_text("Average Order Value: ", format_money(mean)),
    )
    return facts.agg(
        explode_structs(
            record(place=position, line_text=line)
            for position, line in enumerate(lines, start=1)
        )
    )
