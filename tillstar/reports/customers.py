"""Customer behaviour reports: cohorts, active customers, revenue concentration and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log1p,
    try_divide,
)

from tillstar.functions.dates import format_month_index, month_index, to_month_index
from tillstar.functions.money import revenue, sales_count, sum_money
from tillstar.operators.kmeans import fit_kmeans
from tillstar.operators.ordering import compute_running_totals
from tillstar.operators.sketches import group_by_task_group, distinct_sketch
from tillstar.reports.standard import customer_totals
from tillstar.schemas import MONEY_TOTAL
from tillstar.sources.scratch import materialize
from tillstar.warehouse.calendar import join_calendar

SEGMENTS = 5


def cohorts(facts: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly active customers and revenue for each cohort, defined by month of first purchase."""
    month = to_month_index(col("full_date")).alias("month")
    monthly_activity = (
        join_calendar(facts, calendar, month)
        .groupBy("customer_id", "month")
        .agg(revenue())
    )
    # Both windows have one row per month in each partition, however many facts a customer or cohort has.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        monthly_activity.join(customers, "customer_id", "semi")
        .withColumn("cohort", first_month)
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_customers"), sum_money("revenue"))
        .withColumns(
            {
                "cohort_month": format_month_index(col("cohort")),
                "cohort_size": cohort_size,
            }
        )
        .select(
            "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
        )
    )


def active_customers(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the exact sales count and approximate distinct customers per month, per year and overall (``all``).

    HyperLogLog sketches are built once, by month, and merged for the longer periods.
    """
    customer_id = col("customer_id")
    dated_facts = join_calendar(
        facts.filter(customer_id.isNotNull()), calendar, "year", "month"
    )
    monthly_sketches = group_by_task_group(dated_facts, "year", "month").agg(
        sales_count(), distinct_sketch(customer_id).alias("buyers")
    )
    year = col("year")
    time_spans = array(
        format_month_index(month_index(year, col("month"))),
        year.cast("string"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("time_span", explode(time_spans))
        .groupBy("time_span")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def revenue_share(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers by spend, with the cumulative spend and cumulative revenue share at each rank."""
    spend = (
        _matched_customer_totals(facts, customers)
        .select("customer_id", "total_spent")
        .dropna()
    )
    ranked, totals = compute_running_totals(
        spend,
        [desc("total_spent"), "customer_id"],
        place=lit(1),
        running_spent=col("total_spent"),
    )
    share = try_divide(
        col("running_spent").cast("double"), lit(float(totals["running_spent"]))
    )
    return ranked.select(
        "customer_id",
        "place",
        "total_spent",
        "running_spent",
        share.alias("running_share"),
    )


def segment_customers(
    facts: DataFrame, customers: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Segment customers with purchases using k-means on standardised log order count and log spend.

    Segments are numbered from the smallest buyers to the largest.
    """
    total_spent = coalesce("total_spent", lit(0).cast(MONEY_TOTAL)).alias("total_spent")
    buyers = materialize(
        _matched_customer_totals(facts, customers).select(
            "customer_id", "order_count", total_spent
        )
    )
    log_orders = log1p("order_count")
    log_spend = log1p(greatest(col("total_spent").cast("double"), lit(0.0)))
    return buyers.withColumn(
        "segment", fit_kmeans(buyers, log_orders, log_spend, num_segments, seed)
    )


def _matched_customer_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    return customer_totals(facts).join(customers, "customer_id", "semi")
