"""Reconciliation of the fact table against the staging table's processed flags and the job log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillstar.functions.columns import union_all
from tillstar.functions.dates import date_key, parse_date
from tillstar.operators.intervals import count_events_in_intervals
from tillstar.warehouse.dimensions import CUSTOMER, PRODUCT, join_dimensions

_TEXT_COLUMNS = ("email", "product_name")
_NUMERIC_COLUMNS = ("date_key", "quantity", "unit_price", "total_amount")
SALE_MATCH_KEY = (*_TEXT_COLUMNS, *_NUMERIC_COLUMNS)


def reconcile_staging(
    staging: DataFrame, facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find missing, duplicated or altered sales by comparing processed staging row counts with fact counts.

    Sales are matched by value, so this also works for facts without a staging id.
    """
    # sale_id is only used to salt skewed join keys here, so hash it to avoid shuffling the full UUID.
    return find_count_mismatches(
        build_sale_match_keys(
            staging, facts.withColumn("sale_id", F.hash("sale_id")), customers, products
        )
    )


def build_sale_match_keys(
    staging: DataFrame, facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``SALE_MATCH_KEY`` for each processed staging row (with ``staging_id``) and fact (with ``sale_id``).

    Loads with lenient date rules record the resolved ``date_key`` in the row's lineage. When present, it takes
    precedence over the parsed ``sale_date``.
    """
    lineage_date_key = col("date_key") if "date_key" in staging.columns else lit(None)
    staging_keys = (
        staging.filter("processed")
        .withColumns(
            {"email": col("customer_email"), "day": parse_date(col("sale_date"))}
        )
        .withColumn("date_key", coalesce(lineage_date_key, date_key(col("day"))))
        .select(
            *SALE_MATCH_KEY, lit(True).alias("is_staged"), col("id").alias("staging_id")
        )
    )
    fact_keys = join_dimensions(
        facts,
        CUSTOMER.attributes(customers, "email", how="left"),
        PRODUCT.attributes(products, "product_name", how="left"),
    ).select(*SALE_MATCH_KEY, lit(False).alias("is_staged"), "sale_id")
    return union_all([staging_keys, fact_keys])


def find_count_mismatches(match_keys: DataFrame) -> DataFrame:
    """Return each ``SALE_MATCH_KEY`` whose ``staged_count`` and ``fact_count`` differ."""
    # Shuffle data compresses better when the numeric columns precede the string columns.
    return (
        match_keys.groupBy(*_NUMERIC_COLUMNS, *_TEXT_COLUMNS)
        .agg(
            count_if("is_staged").alias("staged_count"),
            count_if(~col("is_staged")).alias("fact_count"),
        )
        .filter(col("staged_count") != col("fact_count"))
        .select(*SALE_MATCH_KEY, "staged_count", "fact_count")
    )


def reconcile_job_log(jobs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return job runs whose logged row count differs from the number of facts created during the run."""
    fact_counts = count_events_in_intervals(
        jobs.select("job_id", "start_time", "end_time").toDF(
            "interval_id", "start", "end"
        ),
        facts.select("sale_id", "created_date").toDF("event_id", "at"),
    )
    return (
        jobs.select("job_id", "status", "records_processed")
        .join(fact_counts.toDF("job_id", "facts_found"), "job_id", "left")
        .fillna({"facts_found": 0})
        .withColumn(
            "difference", col("facts_found") - coalesce("records_processed", lit(0))
        )
        .filter(col("difference") != 0)
    )
