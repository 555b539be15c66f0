"""Reports on sales, products, customers and loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.inputs import tables, load_tables, create_sandbox_warehouse
from tillstar.reports import (
    categories,
    customers,
    loads,
    periods,
    products,
    published,
    rollups,
    standard,
)
from tillstar.schemas import CALENDAR, CUSTOMERS, FACTS, JOBS, PRODUCTS, STAGING
from tillstar.sources.scratch import scratch_path
from tillstar.warehouse.calendar import DEFAULT_START_DATE, ensure_calendar
from tillstar.warehouse.load import run_load

STAR = (FACTS, CUSTOMERS, PRODUCTS, CALENDAR)
FORECAST_CUT_OFF = date(2024, 8, 31)
FORECAST_DAYS = 30


def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard report as one table: summary, top five products, monthly sales and top ten customers."""
    return standard.StandardReport(load_tables(spark, folder, *STAR)).as_table()


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary, top products and top customers as formatted text lines."""
    return standard.StandardReport(
        load_tables(spark, folder, FACTS, CUSTOMERS, PRODUCTS)
    ).as_lines()


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales count, revenue, average order value and items sold."""
    return standard.sales_summary(*tables(spark, folder, FACTS))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and revenue per product."""
    return standard.product_revenue(*tables(spark, folder, FACTS, PRODUCTS))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, total spend and average order value per customer."""
    return standard.customer_spend(*tables(spark, folder, FACTS, CUSTOMERS))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and revenue per month, in chronological order."""
    return standard.monthly_sales(*tables(spark, folder, FACTS, CALENDAR))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue."""
    return standard.top_products(product_revenue(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by spend."""
    return standard.top_customers(customer_spend(spark, folder))


def sales_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export facts with their customer, product and date attributes as a denormalised table, and read it back."""
    export_path = scratch_path(spark, "export")
    published.export_sales(load_tables(spark, folder, *STAR), export_path)
    return published.read_export(spark, export_path)


def monthly_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly report, load the pending sales, and return the incrementally refreshed report."""
    warehouse = create_sandbox_warehouse(spark, folder, FACTS, STAGING, CUSTOMERS)
    ensure_calendar(warehouse)
    published.refresh_monthly_report(warehouse)
    run_load(warehouse)
    return published.refresh_monthly_report(warehouse)


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue for each month."""
    return products.top_products_per_month(
        *tables(spark, folder, FACTS, PRODUCTS, CALENDAR)
    )


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's margin over unit cost alongside its recorded profit."""
    return products.product_margin(*tables(spark, folder, FACTS, PRODUCTS))


def product_revenue_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each product's monthly revenue."""
    return products.revenue_trends(*tables(spark, folder, FACTS, PRODUCTS, CALENDAR))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by subcategory, with category subtotals and a grand total."""
    return rollups.category_rollup(*tables(spark, folder, FACTS, PRODUCTS))


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly sales by customer city, with state and country subtotals."""
    return rollups.geography_rollup(*tables(spark, folder, FACTS, CUSTOMERS, CALENDAR))


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per ISO week, with weekday and weekend revenue."""
    return periods.weekly_sales(*tables(spark, folder, FACTS, CALENDAR))


def daily_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for every calendar day, with a seven-day moving average and a year-to-date total."""
    return periods.daily_revenue(*tables(spark, folder, FACTS, CALENDAR))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category."""
    return periods.monthly_growth(*tables(spark, folder, FACTS, PRODUCTS, CALENDAR))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by load month and sale month, with the lag between the two."""
    return periods.late_arrivals(*tables(spark, folder, FACTS, CALENDAR))


def category_amount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles of sale amounts per category."""
    return categories.amount_summary(*tables(spark, folder, FACTS, PRODUCTS))


def category_revenue_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of daily revenue between categories."""
    return categories.revenue_correlation(
        *tables(spark, folder, FACTS, PRODUCTS, CALENDAR)
    )


def category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual revenue per category for September 2024, using an end-of-August cutoff."""
    input_tables = tables(spark, folder, FACTS, PRODUCTS, CALENDAR)
    return categories.revenue_forecast(
        *input_tables, DEFAULT_START_DATE, FORECAST_CUT_OFF, FORECAST_DAYS
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    return customers.cohorts(*tables(spark, folder, FACTS, CUSTOMERS, CALENDAR))


def customer_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by spend, with their cumulative share of revenue."""
    return customers.revenue_share(*tables(spark, folder, FACTS, CUSTOMERS))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer with purchases to one of five segments by order count and spend."""
    return customers.segment_customers(*tables(spark, folder, FACTS, CUSTOMERS))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active customers per month, per year and overall."""
    return customers.active_customers(*tables(spark, folder, FACTS, CALENDAR))


def job_log_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return run count, rows loaded, rows rejected and duration by day and status."""
    return loads.daily_job_log(*tables(spark, folder, JOBS))


def hourly_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the staging backlog by missed hourly load."""
    return loads.missed_hourly_loads(*tables(spark, folder, STAGING, CUSTOMERS))


def warehouse_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count dimension members, facts, pending rows, and failed and completed runs."""
    return loads.warehouse_status(
        load_tables(spark, folder, STAGING, CUSTOMERS, PRODUCTS, FACTS, JOBS)
    )
