"""Outputs persisted for downstream consumers: the monthly report and the denormalised sales export."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstar.functions.money import sum_money
from tillstar.reports.standard import MONTH_COLUMNS, monthly_totals
from tillstar.schemas import CALENDAR, CUSTOMERS, FACTS, PRODUCTS, TABLES
from tillstar.sources import files
from tillstar.warehouse.calendar import join_calendar
from tillstar.warehouse.dimensions import CUSTOMER, PRODUCT, join_dimensions
from tillstar.warehouse.tables import WarehouseSnapshot, Warehouse

MONTHLY_REPORT = "monthly_report"

_EXPORT_MARKER = "_SALES_EXPORT"
_DATE_COLUMNS = (
    "full_date",
    "year",
    "quarter",
    "month",
    "week",
    "day_name",
    "is_weekend",
)
_EXPORT_COLUMNS = (
    "sale_id",
    *CUSTOMER.identity,
    *PRODUCT.identity,
    *_DATE_COLUMNS,
    "quantity",
    "total_amount",
    "profit",
)


def refresh_monthly_report(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the ``monthly_report`` table. ``new_sales`` counts the sales added by the last merge.

    The refresh is incremental: only facts loaded since the last refresh are read, and late-arriving sales restate
    the month of the sale. The first refresh, and the first after a calendar change, is a full rebuild.
    """
    with warehouse.transaction() as txn:
        snapshot = WarehouseSnapshot(txn.base)
        last_watermark = txn.base.marks.get(MONTHLY_REPORT)
        current_watermark = {
            "load_no": snapshot.last_load_no,
            "calendar": txn.base.folders[CALENDAR],
        }
        if last_watermark != current_watermark:
            if (
                last_watermark
                and last_watermark["calendar"] == current_watermark["calendar"]
            ):
                new_totals = monthly_totals(
                    snapshot.facts_loaded_after(last_watermark["load_no"]),
                    snapshot[CALENDAR],
                )
                report = _merge_monthly_totals(
                    txn.base.read(MONTHLY_REPORT), new_totals
                )
            else:
                report = _reset_new_sales(
                    monthly_totals(snapshot[FACTS], snapshot[CALENDAR])
                )
            txn.replace(MONTHLY_REPORT, report)
            txn.mark(MONTHLY_REPORT, current_watermark)
    return txn.preview().read(MONTHLY_REPORT)


def denormalise_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join facts to the customer, product and calendar dimensions, dropping facts unmatched in any of them."""
    enriched_facts = join_dimensions(
        tables[FACTS],
        CUSTOMER.attributes(tables[CUSTOMERS], *CUSTOMER.identity),
        PRODUCT.attributes(tables[PRODUCTS], *PRODUCT.identity),
    )
    # Join the calendar last so its columns do not widen the shuffled rows.
    return join_calendar(enriched_facts, tables[CALENDAR], *_DATE_COLUMNS).select(
        *_EXPORT_COLUMNS
    )


def export_sales(tables: Mapping[str, DataFrame], path: str) -> str | None:
    """Overwrite ``path`` with the output of ``denormalise_sales`` as plain Parquet, partitioned by year.

    The export is written to a temporary sibling path and then renamed, so a failed write leaves the previous export
    in place. Any previous export is moved to a hidden backup path, which is returned. Raises ``FileExistsError`` if
    ``path`` contains anything other than an export.
    """
    spark = tables[FACTS].sparkSession
    path = files.qualify_path(spark, path)
    backup_path = None
    if files.exists(spark, path):
        if files.size_in_bytes(spark, path) and not files.exists(
            spark, f"{path}/{_EXPORT_MARKER}"
        ):
            raise FileExistsError(f"{path} holds something other than an export")
        parent, name = posixpath.split(path)
        backup_path = f"{parent}/_{name}-until-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    temp_path = files.make_temp_path(path)
    denormalise_sales(tables).write.parquet(temp_path, partitionBy="year")
    files.write_text_if_absent(spark, f"{temp_path}/{_EXPORT_MARKER}", "")
    if backup_path:
        files.rename_if_absent(spark, path, backup_path)
    if not files.rename_if_absent(spark, temp_path, path):
        raise OSError(
            f"the finished export at {temp_path} could not be renamed to {path}"
        )
    return backup_path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export in its original column order, using an explicit schema so that empty exports also work."""
    fields_by_name = {
        field.name: field
        for table in (CUSTOMERS, PRODUCTS, CALENDAR, FACTS)
        for field in TABLES[table]
    }
    return (
        spark.read.schema(
            StructType([fields_by_name[name] for name in _EXPORT_COLUMNS])
        )
        .parquet(path)
        .select(*_EXPORT_COLUMNS)
    )


def _reset_new_sales(totals: DataFrame) -> DataFrame:
    return totals.withColumn("new_sales", lit(0).cast("bigint"))


def _merge_monthly_totals(
    existing_totals: DataFrame, new_totals: DataFrame
) -> DataFrame:
    combined = _reset_new_sales(existing_totals).unionByName(
        new_totals.withColumn("new_sales", col("sales_count"))
    )
    return combined.groupBy(*MONTH_COLUMNS).agg(
        F.sum("sales_count").alias("sales_count"),
        sum_money("revenue"),
        F.sum("new_sales").alias("new_sales"),
    )
