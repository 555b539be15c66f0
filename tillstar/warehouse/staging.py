"""Ingest sales into the staging table from DataFrames and CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillstar.operators.joins import bloom_filter_join
from tillstar.operators.ordering import numbered
from tillstar.schemas import ORIGIN_COLUMNS, SALES_COLUMNS, STAGING, TEXT
from tillstar.session import run_concurrently
from tillstar.sources import csv
from tillstar.sources.store import Snapshot, Transaction
from tillstar.warehouse.tables import (
    STAGING_ARCHIVE,
    WarehouseSnapshot,
    Warehouse,
    is_pending,
    replace_pending,
)

CSV_QUARANTINE = "csv_quarantine"
LAST_STAGING_ID = "last_staging_id"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvIngestResult:
    """The staged and quarantined records from one CSV batch."""

    staged: DataFrame
    quarantined: DataFrame


def stage_sales(
    warehouse: Warehouse, sales: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows with the eight sales columns as pending, and return the stored rows with lineage columns.

    No rows are cleaned or dropped. Ids continue from the current maximum, in ``order_by`` order. By
    default, rows are ordered by ``feed_seq`` if present, and otherwise by the sales columns.
    """
    with warehouse.transaction() as changes:
        append_sales(changes, sales, order_by)
    return changes.added(STAGING)


def append_sales(
    changes: Transaction, sales: DataFrame, order_by: Sequence[str] = ()
) -> None:
    """Stage sales within an existing transaction. See ``stage_sales``."""
    origin_columns = [name for name in ORIGIN_COLUMNS if name in sales.columns]
    sort_columns = list(order_by or origin_columns or SALES_COLUMNS)
    df = sales.select(*dict.fromkeys([*SALES_COLUMNS, *origin_columns, *sort_columns]))
    with numbered(df, sort_columns, "number") as (numbered_df, count):
        _append_numbered_sales(changes, numbered_df, count)


def append_staged(changes: Transaction, rows: DataFrame) -> None:
    """Append externally staged rows, preserving their flags and ids. The ids must not already exist.

    A load scans the queue several times, so only pending rows are queued. Rows without a customer name are stored
    separately, so that the load's email lookup can use Parquet statistics to skip all other rows.
    """
    changes.append_either(
        rows,
        ~is_pending(),
        STAGING_ARCHIVE,
        STAGING,
        apart=col("customer_name").isNull(),
    )
    if LAST_STAGING_ID in changes.base.marks:
        added_df = changes.added(STAGING).union(changes.added(STAGING_ARCHIVE))
        changes.mark(
            LAST_STAGING_ID, max(_get_max_id(added_df), last_staging_id(changes.base))
        )


def correct_pending(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Apply corrections to pending rows, such as rejects, so that the next load accepts them.

    ``corrections`` has an ``id`` and any of the sales columns. Its non-null values replace the staged ones, and ids
    that are not pending are ignored. With a ``correction_seq`` column, a row may have several corrections, and the
    latest non-null value of each column is used.
    """
    if "correction_seq" in corrections.columns:
        corrections = _get_latest_corrections(corrections)
    elif not corrections.groupBy("id").count().filter(col("count") > 1).isEmpty():
        raise ValueError("each row can have only one correction")
    with warehouse.transaction() as changes:
        apply_corrections(changes, corrections)


def apply_corrections(changes: Transaction, corrections: DataFrame) -> None:
    """Apply corrections within an existing transaction. Their ids must be unique. See ``correct_pending``."""
    columns = [name for name in SALES_COLUMNS if name in corrections.columns]
    updates = corrections.select("id", struct(*columns).alias("fix"))
    joined_df = bloom_filter_join(
        WarehouseSnapshot(changes.base).pending(), updates, ["id"], keep_unmatched=True
    )
    replace_pending(
        changes,
        joined_df.withColumns(
            {name: coalesce(f"fix.{name}", name) for name in columns}
        ),
    )


def last_staging_id(snapshot: Snapshot) -> int:
    """Return the highest staging id, or 0. Appends record this high-water mark, so the table is scanned only once."""
    if LAST_STAGING_ID in snapshot.marks:
        return snapshot.marks[LAST_STAGING_ID]
    return _get_max_id(WarehouseSnapshot(snapshot)[STAGING])


def stage_csv(warehouse: Warehouse, path: str) -> CsvIngestResult:
    """Stage sales from CSV files, in file and line order, and quarantine malformed records.

    The ``csv_quarantine`` table stores each malformed record's file, line number, text and ``problem``. Every call
    reads all files at the path; use ``streaming.loading.stage_csv_continuously`` to ingest each file only once.
    """
    with warehouse.transaction() as changes:
        append_csv(changes, csv.read_csv_lines(warehouse.spark.read, path))
    return CsvIngestResult(changes.added(STAGING), changes.added(CSV_QUARANTINE))


def append_csv(changes: Transaction, scanned: DataFrame) -> None:
    """Stage the ``read_csv_lines`` output for complete files within an existing transaction. See ``stage_csv``."""
    spark = changes.store.spark
    is_valid = col("is_record") & col("problem").isNull()
    with csv.numbered_lines(
        spark, parse_sales(csv.with_record_flag(scanned)), is_valid
    ) as (lines, count):
        malformed_df = lines.filter(col("problem").isNotNull()).select(
            "file_path", "line_no", "line_text", "problem"
        )
        run_concurrently(
            spark,
            lambda: _append_numbered_sales(changes, lines.filter(is_valid), count),
            lambda: changes.append(CSV_QUARANTINE, malformed_df),
        )


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse CSV lines with an ``is_record`` flag into the sales columns. Only malformed records keep ``line_text``.

    Their ``problem`` is ``bad_field_count``, or ``bad_number`` for a number that is malformed or too large.
    """
    parsed_columns = {}
    problem = when(col("misfit"), "bad_field_count")
    for index, (name, data_type) in enumerate(SALES_COLUMNS.items()):
        parsed_columns[name] = csv.cast_field(index, data_type)
        if data_type != TEXT:
            problem = problem.when(
                (csv.field(index) != "") & col(name).isNull(), "bad_number"
            )
    return (
        csv.with_parsed_fields(lines, len(SALES_COLUMNS))
        .withColumns(parsed_columns)
        .withColumn("problem", when(col("is_record"), problem))
        .withColumn("line_text", when(col("problem").isNotNull(), col("line_text")))
        .select(*lines.columns, "problem", *SALES_COLUMNS)
    )


def _append_numbered_sales(changes: Transaction, sales: DataFrame, count: int) -> None:
    """Stage sales whose ``number`` runs from 1 to ``count``."""
    last_id = last_staging_id(changes.base)
    if count:
        metadata_columns = {
            "id": col("number") + last_id,
            "processed": lit(False),
            "created_at": lit(datetime.now(UTC)),
        }
        changes.append(STAGING, sales.withColumns(metadata_columns))
    changes.mark(LAST_STAGING_ID, last_id + count)
    log.info("staged %d sales", count)


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    sequence = col("correction_seq")
    columns = [name for name in SALES_COLUMNS if name in corrections.columns]
    latest_values = [
        max_by(name, when(col(name).isNotNull(), sequence)).alias(name)
        for name in columns
    ]
    return corrections.groupBy("id").agg(F.max(sequence), *latest_values)


def _get_max_id(rows: DataFrame) -> int:
    return rows.agg(F.max("id")).first()[0] or 0
