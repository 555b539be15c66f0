"""Quality checks, audits and suggested repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.inputs import tables, load_tables, create_sandbox_warehouse
from tillstar.quality import (
    audits,
    cardinality,
    categories,
    checks,
    duplicates,
    identities,
    reconciliation,
    sale_dates,
)
from tillstar.quality.fact_repair import repair_facts
from tillstar.quality.history import record_quality
from tillstar.quality.repairs import suggest_corrections
from tillstar.schemas import CALENDAR, CUSTOMERS, FACTS, JOBS, PRODUCTS, STAGING
from tillstar.warehouse.dimensions import CUSTOMER, PRODUCT
from tillstar.warehouse.load import run_load
from tillstar.warehouse.tables import is_pending


def staging_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report row, null and potential duplicate counts for staging, with a message for each issue."""
    return checks.check_table(load_tables(spark, folder, STAGING), STAGING)


def quality_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily checks on staging, customers, products and facts; return one row per table with its issues."""
    return checks.quality_sweep(load_tables(spark, folder, *checks.CHECKED_TABLES))


def quality_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Record quality metrics before and after a load, and return the change in each metric."""
    warehouse = create_sandbox_warehouse(spark, folder, *checks.CHECKED_TABLES)
    record_quality(warehouse)
    run_load(warehouse)
    return record_quality(warehouse).drop("check_no", "checked_at")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's data type and null count for all tables except the calendar."""
    return checks.profile_tables(
        load_tables(spark, folder, *checks.CHECKED_TABLES, JOBS)
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of staging rows with the same email, product and raw date string."""
    return duplicates.find_duplicate_groups(*tables(spark, folder, STAGING))


def staging_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine pending rows that duplicate an earlier row, and return each with the original's id."""
    quarantined = duplicates.quarantine_duplicates(
        create_sandbox_warehouse(spark, folder, STAGING)
    )
    return quarantined.select("id", "original_id", "same_values")


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact table foreign keys with no matching customer, product or calendar day."""
    return audits.find_foreign_key_violations(
        *tables(spark, folder, FACTS, CUSTOMERS, PRODUCTS, CALENDAR)
    )


def amount_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged sales whose amount differs from quantity times unit price."""
    return audits.find_amount_mismatches(*tables(spark, folder, STAGING))


def ambiguous_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails and product names that match multiple dimension members."""
    customers, products = tables(spark, folder, CUSTOMERS, PRODUCTS)
    return audits.find_ambiguous_lookups(customers, CUSTOMER).unionByName(
        audits.find_ambiguous_lookups(products, PRODUCT)
    )


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales whose processed staging row count differs from their fact row count."""
    return reconciliation.reconcile_staging(
        *tables(spark, folder, STAGING, FACTS, CUSTOMERS, PRODUCTS)
    )


def fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate and altered facts, requeue sales without a matching fact, and return both sets of rows."""
    return repair_facts(
        create_sandbox_warehouse(spark, folder, STAGING, CUSTOMERS, PRODUCTS, FACTS)
    )


def job_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose logged row count differs from the number of facts timestamped during the run."""
    return reconciliation.reconcile_job_log(*tables(spark, folder, JOBS, FACTS))


def sale_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct date string in staging with the date a load parses from it."""
    return sale_dates.profile_date_formats(*tables(spark, folder, STAGING, CALENDAR))


def sale_date_free_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged sales whose date string a load rejects, with a best-effort parsed date."""
    return sale_dates.find_free_form_dates(*tables(spark, folder, STAGING))


def reject_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest unambiguous corrections for missing emails and unparseable dates in pending rows."""
    staging, customers = tables(spark, folder, STAGING, CUSTOMERS)
    return suggest_corrections(staging.filter(is_pending()), customers)


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of each staging column."""
    return cardinality.estimate_column_cardinality(*tables(spark, folder, STAGING))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails and product names that make up about 1% or more of staging, such as a shared checkout account."""
    return cardinality.find_frequent_values(
        *tables(spark, folder, STAGING), ["customer_email", "product_name"]
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer dimension member to an identity cluster based on shared names and emails."""
    return identities.cluster_identities(*tables(spark, folder, CUSTOMERS))


def product_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each uncategorised product, training on the names of labelled products."""
    return categories.suggest_categories(*tables(spark, folder, PRODUCTS))


def category_prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-category prediction accuracy on a holdout set of products."""
    return categories.evaluate_suggestions(*tables(spark, folder, PRODUCTS))
