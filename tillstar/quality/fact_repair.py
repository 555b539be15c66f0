"""Repair discrepancies between the fact table and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillstar.operators.joins import Lookup, join_lookups, materialize_with_stats
from tillstar.operators.ordering import numbered
from tillstar.quality.reconciliation import (
    SALE_MATCH_KEY,
    build_sale_match_keys,
    find_count_mismatches,
)
from tillstar.reports.published import MONTHLY_REPORT
from tillstar.schemas import CUSTOMERS, FACTS, PRODUCTS, STAGING
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, temporary_table
from tillstar.sources.store import Transaction
from tillstar.warehouse.tables import (
    STAGING_ARCHIVE,
    WarehouseSnapshot,
    Warehouse,
    is_pending,
)

REMOVED_FACTS = "removed_facts"
REMOVED, REQUEUED = "removed", "requeued"


def repair_facts(warehouse: Warehouse) -> DataFrame:
    """Move duplicate and altered facts to ``removed_facts``, and requeue sales without a matching fact.

    Both happen in one commit that rewrites only the affected files. Returns the result of ``find_unmatched_rows``.
    The stored monthly report is rebuilt on its next refresh, but facts already published to a feed are not retracted.
    """
    with warehouse.transaction() as txn:
        snapshot = WarehouseSnapshot(txn.base)
        keyed_sales = build_sale_match_keys(
            snapshot.with_lineage(STAGING),
            snapshot[FACTS],
            snapshot[CUSTOMERS],
            snapshot[PRODUCTS],
        )
        actions = find_unmatched_rows(keyed_sales)
        run_concurrently(
            warehouse.spark,
            lambda: _remove_facts(txn, actions.select("sale_id").dropna()),
            lambda: _requeue_sales(
                txn, actions.select(col("staging_id").alias("id")).dropna()
            ),
        )
    return actions


def find_unmatched_rows(keyed_sales: DataFrame) -> DataFrame:
    """Return the facts to be ``removed`` and the processed staging rows to be ``requeued``, with sale date and amount.

    Rows with the same match key are paired in id order, so the highest ids on the larger side are unmatched. Only
    sales with count mismatches are numbered, using range partitioning so no task has to hold all rows of a skewed key.
    """
    count_diff = col("staged_count") - col("fact_count")
    id_columns = ["staging_id", "sale_id"]
    with temporary_table(find_count_mismatches(keyed_sales)) as counts:
        mismatched = join_lookups(
            keyed_sales,
            Lookup(counts, SALE_MATCH_KEY, "inner", nulls_match=True),
            spread_by=id_columns,
        )
        candidates = materialize(
            mismatched.filter(col("is_staged") == (count_diff > 0))
        )
    with numbered(candidates, [*SALE_MATCH_KEY, *id_columns], "number") as (ranked, _):
        max_ranks = materialize_with_stats(
            ranked.groupBy(*SALE_MATCH_KEY).agg(F.max("number").alias("last"))
        )
        with_max_rank = join_lookups(
            ranked,
            Lookup(max_ranks, SALE_MATCH_KEY, "inner", nulls_match=True),
            spread_by=id_columns,
        )
        action = when(col("is_staged"), REQUEUED).otherwise(REMOVED).alias("action")
        unmatched = with_max_rank.filter(
            col("number") > col("last") - F.abs(count_diff)
        )
        return materialize(
            unmatched.select(
                action, "sale_id", "staging_id", "date_key", "total_amount"
            )
        )


def _remove_facts(txn: Transaction, ids: DataFrame) -> None:
    affected = txn.take_out_files(
        FACTS, lambda facts: facts.join(ids, "sale_id", "semi")
    )
    if affected is not None:
        txn.append(REMOVED_FACTS, affected.join(ids, "sale_id", "semi"))
        txn.append(FACTS, affected.join(ids, "sale_id", "anti"))
        txn.mark(MONTHLY_REPORT, None)


def _requeue_sales(txn: Transaction, ids: DataFrame) -> None:
    for table in (STAGING, STAGING_ARCHIVE):
        affected = txn.take_out_files(
            table, lambda df: df.filter("processed").join(ids, "id", "semi")
        )
        if affected is not None:
            current = affected if table == STAGING else affected.filter(~is_pending())
            with_new_flag = current.join(
                ids.withColumn("new_flag", lit(False)), "id", "left"
            )
            updated = with_new_flag.withColumn(
                "processed", coalesce("new_flag", "processed")
            )
            txn.append_either(updated, is_pending(), STAGING, STAGING_ARCHIVE)
