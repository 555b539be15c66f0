"""Track data quality check results over time to detect drift.

Some columns always contain nulls, so the same issues are reported every day. An issue needs attention when its
count grows faster than the table, which is only visible by comparing with the previous run.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, min_by, struct, try_divide

from tillstar.quality.checks import CHECKED_TABLES, check_tables, log_issues
from tillstar.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, schema_of
from tillstar.warehouse.tables import WarehouseSnapshot, Warehouse

QUALITY_HISTORY = "quality_history"
LAST_CHECK_KEY = "last_check_no"

_HISTORY_SCHEMA = schema_of(
    check_no=INT,
    checked_at=TIMESTAMP,
    table_name=TEXT,
    ordinal=INT,
    check_name=TEXT,
    column_name=TEXT,
    found=BIGINT,
    issue=TEXT,
    share=DOUBLE,
    found_change=BIGINT,
    share_change=DOUBLE,
)


def record_quality(warehouse: Warehouse) -> DataFrame:
    """Run the daily quality checks, append the results to ``quality_history`` and return them.

    ``share`` is ``found`` divided by the table's row count. ``found_change`` and ``share_change`` are deltas
    from the previous run, and are null on the first run.
    """
    with warehouse.transaction() as txn:
        txn.create(QUALITY_HISTORY, _HISTORY_SCHEMA)
        last_check_no = txn.base.marks.get(LAST_CHECK_KEY, 0)
        previous = (
            txn.preview().read(QUALITY_HISTORY).filter(col("check_no") == last_check_no)
        )
        audit_columns = {
            "check_no": lit(last_check_no + 1),
            "checked_at": lit(datetime.now(UTC)),
        }
        txn.append(
            QUALITY_HISTORY,
            _compare_with_previous(
                check_tables(WarehouseSnapshot(txn.base)), previous
            ).withColumns(audit_columns),
        )
        txn.mark(LAST_CHECK_KEY, last_check_no + 1)
    results = txn.added(QUALITY_HISTORY)
    log_issues(results, CHECKED_TABLES)
    return results


def _compare_with_previous(current: DataFrame, previous: DataFrame) -> DataFrame:
    join_keys = ["table_name", "ordinal"]
    row_count = min_by("found", "ordinal").over(Window.partitionBy("table_name"))
    return (
        current.withColumn("share", try_divide("found", row_count))
        .join(
            previous.select(*join_keys, struct("found", "share").alias("before")),
            join_keys,
            "left",
        )
        .withColumns(
            {
                f"{name}_change": col(name) - col(f"before.{name}")
                for name in ("found", "share")
            }
        )
    )
