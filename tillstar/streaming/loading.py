"""Recurring warehouse jobs that stage deliveries, load staged rows and publish facts downstream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.joins import prefilter_by_keys
from tillstar.quality.duplicates import HELD_SALES
from tillstar.schemas import FACTS, STAGING, TABLES
from tillstar.sources import files
from tillstar.sources.scratch import temporary_table
from tillstar.sources.store import Snapshot, Transaction
from tillstar.streaming.runner import Schedule
from tillstar.warehouse.facts import DEFAULT_RULES, LoadRules
from tillstar.warehouse.load import run_load
from tillstar.warehouse.staging import append_csv, append_sales, append_staged
from tillstar.warehouse.tables import WarehouseSnapshot, Warehouse

# Local property through which Spark exposes the query ID to batch writers. The ID is stable per checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def stage_continuously(
    deliveries: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    then_load: LoadRules | None = None,
) -> StreamingQuery:
    """Stage a stream of deliveries, deduplicating on ``feed_seq`` no matter how late a row is redelivered.

    Rows are checked against staging and held sales, so the query is stateless and replayed batches add nothing.
    If ``then_load`` is set, a load runs with those rules after each micro-batch.
    """

    def stage_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(
            batch_df.distinct(), warehouse.spark
        ) as incoming_df, warehouse.transaction() as txn:
            append_sales(txn, _exclude_staged_rows(incoming_df, txn.base))
        if then_load:
            run_load(warehouse, then_load)

    return schedule.start(deliveries, stage_batch)


def stage_csv_continuously(
    lines: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    then_load: LoadRules | None = None,
) -> StreamingQuery:
    """Stage each new CSV file in a folder exactly once, quarantining malformed records.

    ``lines`` comes from ``read_line_stream``. Files must be written atomically and have unique names. If
    ``then_load`` is set, a load runs with those rules after each micro-batch.
    """
    return schedule.start(
        lines, _make_idempotent_batch_writer(warehouse, append_csv, then_load)
    )


def load_continuously(
    staged: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    rules: LoadRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load a stream of externally staged rows that already have their IDs and flags.

    Each micro-batch is appended to staging and triggers a load of all pending rows, so a row that arrives
    before its customer's name is loaded as soon as the name is available.
    """
    return schedule.start(
        staged, _make_idempotent_batch_writer(warehouse, append_staged, rules)
    )


def publish_facts(warehouse: Warehouse, feed_path: str) -> None:
    """Copy unpublished facts to a feed folder for downstream streams. Call this after each load.

    Streams must not read the warehouse folders directly, as they also contain output from failed loads. Each
    export is atomic and named after its last load number, which is the high-water mark for the next call.
    """
    spark = warehouse.spark
    snapshot = warehouse.state()
    latest_path = files.get_last_glob_match(spark, f"{feed_path}/load-*")
    published_load_no = int(latest_path.rpartition("-")[2]) if latest_path else None
    if published_load_no != snapshot.last_load_no:
        facts = (
            snapshot[FACTS]
            if published_load_no is None
            else snapshot.facts_loaded_after(published_load_no)
        )
        target_path = f"{feed_path}/load-{snapshot.last_load_no:012d}"
        temp_path = files.make_temp_path(target_path)
        facts.select(*TABLES[FACTS].names).write.parquet(temp_path)
        files.rename_if_absent(spark, temp_path, target_path)


def _make_idempotent_batch_writer(
    warehouse: Warehouse,
    append: Callable[[Transaction, DataFrame], None],
    then_load: LoadRules | None,
) -> Callable[[DataFrame, int], None]:
    """Return a writer that commits each batch ID with its rows, so replayed batches are not appended again."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"last_batch_of_{warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"
        with warehouse.transaction() as txn:
            if batch_id > txn.base.marks.get(last_batch_key, -1):
                append(txn, batch_df)
                txn.mark(last_batch_key, batch_id)
        if then_load:
            run_load(warehouse, then_load)

    return write_batch


def _exclude_staged_rows(incoming_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    existing_keys = WarehouseSnapshot(snapshot).with_lineage(STAGING).select("feed_seq")
    if HELD_SALES in snapshot:
        existing_keys = existing_keys.union(
            snapshot.read(HELD_SALES).select("feed_seq")
        )
    min_seq, max_seq = incoming_df.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    # The range filter lets Spark skip older staging data using Parquet min/max statistics.
    keys_in_range = existing_keys.filter(col("feed_seq").between(min_seq, max_seq))
    return incoming_df.join(
        prefilter_by_keys(keys_in_range, incoming_df, ["feed_seq"]).distinct(),
        "feed_seq",
        "anti",
    )
