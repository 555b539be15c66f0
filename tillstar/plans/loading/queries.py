"""Sandbox runs of the jobs that modify a warehouse. Each query returns what the job wrote."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillstar.build import build_warehouse
from tillstar.functions.columns import create_small_df, union_with_label
from tillstar.operators.joins import bloom_filter_join, materialize_with_stats
from tillstar.plans.inputs import tables, create_sandbox_warehouse
from tillstar.quality.checks import profile_tables
from tillstar.quality.repairs import repair_pending
from tillstar.reports.loads import warehouse_status
from tillstar.schemas import (
    BIGINT,
    CORRECTIONS,
    CUSTOMERS,
    DELIVERIES,
    FACTS,
    INT,
    JOBS,
    PRODUCTS,
    STAGING,
    STORED_TABLES,
    TABLES,
    TEXT,
    schema_of,
)
from tillstar.sources.parquet import read_table
from tillstar.sources.scratch import scratch_path
from tillstar.warehouse.calendar import ensure_calendar, extend_calendar
from tillstar.warehouse.dimensions import (
    CUSTOMER,
    PRODUCT,
    load_dimension,
    with_surrogate_keys,
)
from tillstar.warehouse.job_log import close_abandoned_runs
from tillstar.warehouse.load import get_loaded_sales, run_load, validate_pending
from tillstar.warehouse.maintenance import compact_dimensions
from tillstar.warehouse.staging import correct_pending, stage_sales
from tillstar.warehouse.tables import WarehouseSnapshot, is_pending

_RUNS_SCHEMA = schema_of(
    run_no=INT, job_id=TEXT, new_customers=BIGINT, new_products=BIGINT, fact_rows=BIGINT
)


class SimulatedCrashError(RuntimeError):
    """Raised to abort a load deliberately and test crash recovery."""


def warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new warehouse from the delivered sales and return its report, with customers labelled by email."""
    report = build_warehouse(
        read_table(spark, folder, DELIVERIES), scratch_path(spark, "warehouse")
    ).report
    label = when(col("section") == "top_customers", col("detail")).otherwise(
        col("label")
    )
    return report.as_table().select(
        "section", "place", label.alias("label"), "sales_count", "revenue"
    )


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise a warehouse twice from the folder's tables and return the columns and row counts of all six tables."""
    warehouse = create_sandbox_warehouse(spark, folder, *STORED_TABLES).initialise()
    return (
        profile_tables(warehouse.state())
        .drop("null_count")
        .withColumnRenamed("total_records", "row_count")
    )


def staging_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivered sales to staging and return them with their new ids."""
    staged = stage_sales(
        create_sandbox_warehouse(spark, folder, STAGING),
        read_table(spark, folder, DELIVERIES),
    )
    return staged.select(*TABLES[STAGING].names)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending sales and return the new fact rows with their staging ids."""
    warehouse = create_sandbox_warehouse(spark, folder, *STORED_TABLES)
    last_load_no = warehouse.state().last_load_no
    run_load(warehouse)
    return (
        warehouse.state()
        .facts_loaded_after(last_load_no)
        .select("staging_id", *TABLES[FACTS].names)
    )


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending sales and return each staging row's ``processed`` flag and whether this load set it."""
    warehouse = create_sandbox_warehouse(spark, folder, STAGING, CUSTOMERS)
    result = run_load(warehouse)
    newly_processed = col("job_id").eqNullSafe(result.job_id) & col("processed")
    return (
        warehouse.state()
        .with_lineage(STAGING)
        .select("id", "processed", newly_processed.alias("newly_processed"))
    )


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending rows that fail load validation, with their reject reasons."""
    return validate_pending(create_sandbox_warehouse(spark, folder, STAGING, CUSTOMERS))


def load_rerun_and_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Load twice, stage the delivered sales and load again; return each run's counts.

    The second run sees only rejected rows. The third also loads rejected rows whose customer appears in the delivery.
    """
    warehouse = create_sandbox_warehouse(spark, folder, *STORED_TABLES)

    def load_and_count(run_no: int) -> tuple:
        result = run_load(warehouse)
        return (
            run_no,
            result.job_id,
            result.new_customers,
            result.new_products,
            warehouse.read(FACTS).count(),
        )

    runs = [load_and_count(1), load_and_count(2)]
    stage_sales(warehouse, read_table(spark, folder, DELIVERIES))
    runs.append(load_and_count(3))
    logged_runs = warehouse.read(JOBS).join(
        create_small_df(spark, runs, _RUNS_SCHEMA), "job_id"
    )
    return logged_runs.select(
        "run_no",
        "status",
        "new_customers",
        "new_products",
        "records_processed",
        "errors_count",
        "fact_rows",
    )


def load_with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Load, repair rejected rows where possible and load again; return the recovered sales."""
    warehouse = create_sandbox_warehouse(spark, folder, *STORED_TABLES)
    run_load(warehouse)
    last_load_no = warehouse.state().last_load_no
    repair_pending(warehouse)
    run_load(warehouse)
    return get_loaded_sales(warehouse, last_load_no)


def load_with_clerk_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply manual corrections to pending rows, run a load, and return the outcome of each corrected row."""
    warehouse = create_sandbox_warehouse(spark, folder, *STORED_TABLES)
    corrections = read_table(spark, folder, CORRECTIONS)
    pending_ids = warehouse.state().pending().select("id")
    corrected_ids = materialize_with_stats(
        bloom_filter_join(pending_ids, corrections.select("id").distinct(), ["id"])
    )
    correct_pending(warehouse, corrections)
    run_load(warehouse)
    outcomes = bloom_filter_join(
        warehouse.state().with_lineage(STAGING), corrected_ids, ["id"]
    )
    return outcomes.withColumnRenamed("id", "staging_id").select(
        "staging_id",
        "processed",
        "reject_reason",
        "customer_email",
        "product_name",
        "date_key",
        "total_amount",
    )


def load_crash_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash between a load's writes and its commit, rerun it, and return the status visible at each step."""

    def simulate_crash(_: WarehouseSnapshot) -> None:
        raise SimulatedCrashError("stopped before publishing by a recovery drill")

    warehouse = create_sandbox_warehouse(spark, folder, *STORED_TABLES)
    snapshots = {"before": warehouse.state()}
    with suppress(SimulatedCrashError):
        run_load(warehouse, audit=simulate_crash)
    snapshots["after_failure"] = warehouse.state()
    run_load(warehouse)
    snapshots["after_restart"] = warehouse.state()
    return union_with_label(
        "moment",
        {step: warehouse_status(snapshot) for step, snapshot in snapshots.items()},
    )


def abandoned_run_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Close and return the runs still marked RUNNING after a later run has completed."""
    return close_abandoned_runs(create_sandbox_warehouse(spark, folder, JOBS))


def customer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new customers from the pending sales into the dimension and return them."""
    return load_dimension(
        create_sandbox_warehouse(spark, folder, STAGING, CUSTOMERS), CUSTOMER
    )


def product_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new products from the pending sales into the dimension and return them."""
    return load_dimension(
        create_sandbox_warehouse(spark, folder, STAGING, PRODUCTS), PRODUCT
    )


def pending_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each pending sale's customer and product surrogate keys; null if no dimension member exists yet."""
    staging, customers, products = tables(spark, folder, STAGING, CUSTOMERS, PRODUCTS)
    pending_with_keys = with_surrogate_keys(
        staging.filter(is_pending()), customers, products
    )
    return pending_with_keys.select(
        col("id").alias("staging_id"), "customer_id", "product_id"
    )


def dimension_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate both dimensions and return each removed member with the member its facts now reference."""
    return compact_dimensions(
        create_sandbox_warehouse(spark, folder, CUSTOMERS, PRODUCTS, FACTS)
    )


def calendar_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the calendar to cover missing years that have sales, and return the added days."""
    warehouse = create_sandbox_warehouse(spark, folder, FACTS)
    ensure_calendar(warehouse)
    return extend_calendar(warehouse)
