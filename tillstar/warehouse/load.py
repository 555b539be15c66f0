"""Incrementally load pending staged rows into the dimension and fact tables.

The load reads the backlog and the two dimensions, but not existing facts or the staging archive. Earlier rejects
are retried, but their folder is rewritten only if the validation result of one of its rows changes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillstar.schemas import CUSTOMERS, FACTS, PRODUCTS, STAGING
from tillstar.session import run_concurrently
from tillstar.sources.store import Transaction
from tillstar.warehouse.dimensions import (
    CUSTOMER,
    PRODUCT,
    append_new_members,
    with_surrogate_keys,
    join_dimensions,
)
from tillstar.warehouse.facts import (
    DEFAULT_RULES,
    LoadRules,
    get_emails_after_load,
    find_expected_rejects,
    select_rejects,
    screen,
    build_facts,
)
from tillstar.warehouse.job_log import JobRun, logged_run
from tillstar.warehouse.tables import (
    LAST_LOAD_NO,
    STAGING_ARCHIVE,
    WarehouseSnapshot,
    Warehouse,
    is_pending,
    remove_pending_rows,
)

JOB_NAME = "ETL Process"
EXPECTED_REJECTS = "expected_rejects"
# Once the queue has this many reject folders, the next load with new rows compacts them into one.
MAX_REJECT_FOLDERS = 24

_REJECT_FOLDERS = "reject_folders"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Counts of the rows inserted and rejected by one run."""

    job_id: str
    new_customers: int = 0
    new_products: int = 0
    records_processed: int = 0
    errors_count: int = 0


def run_load(
    warehouse: Warehouse,
    rules: LoadRules = DEFAULT_RULES,
    audit: Callable[[WarehouseSnapshot], None] | None = None,
) -> LoadResult:
    """Load all pending sales. Dimensions, facts, staging flags and the COMPLETED status are committed atomically.

    A row whose customer, product or date cannot be resolved is rejected: it stays pending and is retried by every
    later run. ``audit`` receives a snapshot of the final tables before the commit, and can raise to abort the load.
    """
    with logged_run(warehouse, JOB_NAME) as run, warehouse.transaction() as changes:
        pending = WarehouseSnapshot(changes.base).pending()
        result = (
            LoadResult(run.job_id)
            if pending.isEmpty()
            else _load_pending(changes, pending, run, rules)
        )
        if audit:
            audit(WarehouseSnapshot(changes.preview()))
        run.complete(changes, result.records_processed, result.errors_count)
    log.info(
        "job %s loaded %d sales and rejected %d",
        run.job_id,
        result.records_processed,
        result.errors_count,
    )
    return result


def rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows rejected by the latest load, with their reject reasons."""
    return select_rejects(warehouse.state().pending())


def get_loaded_sales(warehouse: Warehouse, after_load_no: int = 0) -> DataFrame:
    """Return the staging id, email, product name, date key and measures of facts loaded after ``after_load_no``."""
    snapshot = warehouse.state()
    return join_dimensions(
        snapshot.facts_loaded_after(after_load_no),
        CUSTOMER.attributes(snapshot[CUSTOMERS], "email"),
        PRODUCT.attributes(snapshot[PRODUCTS], "product_name"),
    ).select(
        "staging_id",
        "email",
        "product_name",
        "date_key",
        "quantity",
        "total_amount",
        "profit",
    )


def validate_pending(
    warehouse: Warehouse, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Write the rows that the next load would reject to ``expected_rejects`` and return them. They stay pending."""
    with warehouse.transaction() as changes:
        snapshot = WarehouseSnapshot(changes.base)
        changes.replace(
            EXPECTED_REJECTS,
            find_expected_rejects(snapshot.pending(), snapshot[CUSTOMERS], rules),
        )
    return changes.added(EXPECTED_REJECTS)


def _load_pending(
    changes: Transaction, pending: DataFrame, run: JobRun, rules: LoadRules
) -> LoadResult:
    spark = changes.store.spark
    load_date = run.start_time.date()
    new_customers, new_products = run_concurrently(
        spark,
        lambda: append_new_members(changes, CUSTOMER, pending, load_date),
        lambda: append_new_members(changes, PRODUCT, pending, load_date),
    )
    folders = _find_folders_to_process(changes, rules)
    if not folders:
        return LoadResult(
            run.job_id, new_customers, new_products, errors_count=pending.count()
        )

    _route_pending_rows(
        changes, changes.base.read(STAGING, folders).filter(is_pending()), run, rules
    )
    skipped_folders = [
        folder for folder in changes.base.folders[STAGING] if folder not in folders
    ]
    reject_folders = skipped_folders + changes.added_folders(STAGING)
    changes.mark(_REJECT_FOLDERS, reject_folders)
    accepted_df = changes.added(STAGING_ARCHIVE)
    rejected_df = changes.base.read(STAGING, reject_folders)
    records_processed, errors_count, _ = run_concurrently(
        spark,
        lambda: _append_facts(changes, accepted_df, run, rules),
        rejected_df.count,
        lambda: remove_pending_rows(changes, folders),
    )
    return LoadResult(
        run.job_id, new_customers, new_products, records_processed, errors_count
    )


def _find_folders_to_process(changes: Transaction, rules: LoadRules) -> list[str]:
    """Return new queue folders and those with a changed reject reason, or all folders if compaction is due."""
    base = changes.base
    queue_folders = base.folders[STAGING]
    reject_folders = base.marks.get(_REJECT_FOLDERS, [])
    retry_folders = [folder for folder in queue_folders if folder in reject_folders]
    new_folders = [folder for folder in queue_folders if folder not in reject_folders]
    if new_folders and len(retry_folders) >= MAX_REJECT_FOLDERS:
        return queue_folders

    def find_changed_rejects(df: DataFrame) -> DataFrame:
        # The newly inserted customers cover every new email in the backlog, so there is no need to rescan it.
        new_customers = changes.added(CUSTOMERS).withColumnRenamed(
            "email", "customer_email"
        )
        emails = get_emails_after_load(new_customers, base.read(CUSTOMERS))
        validated_df = screen(
            df.withColumn("earlier_reason", col("reject_reason")), emails, rules
        )
        return validated_df.filter(
            ~col("reject_reason").eqNullSafe(col("earlier_reason"))
        )

    return new_folders + base.folders_with(STAGING, find_changed_rejects, retry_folders)


def _route_pending_rows(
    changes: Transaction, pending: DataFrame, run: JobRun, rules: LoadRules
) -> None:
    """Validate rows once, archiving accepted rows and requeuing rejects. Most rows are not shuffled."""
    validated_df = screen(
        pending, changes.preview().read(CUSTOMERS).select("email"), rules
    )
    flagged_df = validated_df.withColumns(
        {"processed": col("reject_reason").isNull(), "job_id": lit(run.job_id)}
    )
    changes.append_either(flagged_df, col("processed"), STAGING_ARCHIVE, STAGING)


def _append_facts(
    changes: Transaction, accepted_df: DataFrame, run: JobRun, rules: LoadRules
) -> int:
    """Append one fact per accepted row, and return the number added."""
    count = accepted_df.count()
    if not count:
        return 0
    snapshot = changes.preview()
    keyed_df = with_surrogate_keys(
        accepted_df, snapshot.read(CUSTOMERS), snapshot.read(PRODUCTS)
    )
    # Sort by date so that date range queries can use Parquet statistics to skip most of a file.
    facts = build_facts(
        keyed_df.sortWithinPartitions("date_key"), run.job_id, run.start_time, rules
    )
    changes.append(FACTS, facts.withColumn("load_no", lit(changes.number)))
    changes.mark(LAST_LOAD_NO, changes.number)
    return count
