"""Operational reports on executed and missed loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
)

from tillstar.functions.columns import explode_structs, record, union_all
from tillstar.functions.dates import parse_date, to_utc_date, truncate_to_utc_hour
from tillstar.operators.joins import Lookup, join_where_needed
from tillstar.operators.ordering import compute_running_totals
from tillstar.schemas import CUSTOMERS, FACTS, JOBS, PRODUCTS, STAGING
from tillstar.warehouse.facts import is_missing_customer_name
from tillstar.warehouse.job_log import COMPLETED, FAILED
from tillstar.warehouse.tables import is_pending

_MICROS_PER_SECOND = 1e6


def warehouse_status(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with counts of customers, products, facts, pending rows, and failed and completed jobs."""
    dfs_by_metric = {
        "customer_rows": tables[CUSTOMERS],
        "product_rows": tables[PRODUCTS],
        "fact_rows": tables[FACTS],
        "pending_rows": tables[STAGING].filter(is_pending()),
        "failed_jobs": tables[JOBS].filter(col("status") == FAILED),
        "completed_jobs": tables[JOBS].filter(col("status") == COMPLETED),
    }
    tagged_rows = union_all(
        df.select(lit(index).alias("tally"))
        for index, df in enumerate(dfs_by_metric.values())
    )
    return tagged_rows.agg(
        *[
            count_if(col("tally") == index).alias(metric)
            for index, metric in enumerate(dfs_by_metric)
        ]
    )


def daily_job_log(jobs: DataFrame) -> DataFrame:
    """Return the run count, rows loaded and mean duration per UTC date and status.

    Rejected rows are recounted in every run, so errors are aggregated with max rather than sum.
    """
    duration_seconds = (
        unix_micros("end_time") - unix_micros("start_time")
    ) / _MICROS_PER_SECOND
    return jobs.groupBy(to_utc_date(col("start_time")).alias("run_day"), "status").agg(
        count("*").alias("run_count"),
        F.sum("records_processed").alias("records_processed"),
        F.max("errors_count").alias("max_errors"),
        avg(duration_seconds).alias("avg_seconds"),
    )


def missed_hourly_loads(staging: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the pending rows that a run at the end of each hour with arrivals would have loaded and rejected.

    The counts are derived without replaying the runs. A valid row loads in the hour it arrives or its email becomes
    known, whichever is later. The reject count is cumulative arrivals minus cumulative loaded rows.
    """
    arrival_hour = truncate_to_utc_hour(
        coalesce("created_at", timestamp_seconds(lit(0)))
    )
    pending = _with_load_hour(
        staging.filter(is_pending()).withColumn("hour", arrival_hour), customers
    )
    row_count = count("*")
    zero = lit(0).cast("bigint")
    events = [
        record(run_hour=col("hour"), arrived=row_count, loaded=zero),
        record(run_hour=col("load_hour"), arrived=zero, loaded=row_count),
    ]
    hourly_counts = (
        pending.groupBy("hour", "load_hour")
        .agg(explode_structs(events))
        .filter(col("run_hour").isNotNull())
        .groupBy("run_hour")
        .agg(
            F.sum("arrived").alias("arrived"),
            F.sum("loaded").alias("records_processed"),
        )
    )
    with_errors, _ = compute_running_totals(
        hourly_counts,
        ["run_hour"],
        errors_count=col("arrived") - col("records_processed"),
    )
    return with_errors


def _with_load_hour(pending: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``load_hour``, the hour in which each row would load, or null if it never would."""
    named_rows = pending.filter(col("customer_name").isNotNull()).select(
        "customer_email", "hour"
    )
    existing_customers = customers.select(
        col("email").alias("customer_email"), "customer_id"
    )
    known_emails = (
        union_all([named_rows, existing_customers])
        .groupBy("customer_email")
        .agg(
            (count("customer_id") > 0).alias("is_stored"),
            F.min("hour").alias("named_at"),
        )
    )
    load_hour = (
        when(col("customer_email").isNull() | col("product_name").isNull(), None)
        .when(parse_date(col("sale_date")).isNull(), None)
        .when(~is_missing_customer_name() | col("is_stored"), col("hour"))
        .when(col("named_at").isNotNull(), greatest("hour", "named_at"))
    )
    joined = join_where_needed(
        pending,
        is_missing_customer_name(),
        Lookup(known_emails, ["customer_email"]),
        spread_by=["id"],
    )
    return joined.withColumn("load_hour", load_hour)
