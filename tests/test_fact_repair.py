"""Tests for warehouse state after a fact repair. The reported rows are compared with SQL elsewhere."""

from __future__ import annotations

from pyspark.sql.functions import col, when

from tests.sales import make_delivery, sale
from tests.support import rows
from tillstar import LoadRules, fill_calendar, run_load, stage_sales
from tillstar.plans.inputs import create_sandbox_warehouse
from tillstar.quality.fact_repair import REMOVED_FACTS, repair_facts
from tillstar.reports.published import refresh_monthly_report
from tillstar.schemas import FACTS, STAGING, STORED_TABLES, TABLES


def test_repair_changes_only_reported_rows_and_is_idempotent(spark, folder):
    warehouse = create_sandbox_warehouse(spark, folder, *STORED_TABLES)
    run_load(warehouse)
    before = warehouse.state()
    removed, requeued = map(
        set, zip(*rows(repair_facts(warehouse), "sale_id", "staging_id"))
    )

    facts = rows(before[FACTS])
    assert rows(warehouse.read(FACTS)) == [
        fact for fact in facts if fact[0] not in removed
    ]
    quarantined = rows(warehouse.store.read(REMOVED_FACTS), *TABLES[FACTS].names)
    assert quarantined == [fact for fact in facts if fact[0] in removed]
    expected = [
        (key, *values, flag and key not in requeued, ts)
        for key, *values, flag, ts in rows(before[STAGING])
    ]
    assert rows(warehouse.read(STAGING)) == expected
    assert repair_facts(warehouse).isEmpty()
    assert warehouse.store.snapshot().version == before.snapshot.version + 1


def test_repair_requeues_altered_fact_and_keeps_fact_with_inferred_date(
    spark, warehouse
):
    fill_calendar(warehouse)
    stage_sales(
        warehouse,
        make_delivery(spark, [sale(), sale(day="15 Jan 2024", amount="7.00")]),
    )
    run_load(warehouse, LoadRules(guess_dates=True))
    with warehouse.transaction() as txn:
        altered_amount = (
            when(col("staging_id") == 1, 50)
            .otherwise(col("total_amount"))
            .cast("decimal(18, 2)")
        )
        txn.replace(
            FACTS, txn.base.read(FACTS).withColumn("total_amount", altered_amount)
        )
    assert rows(refresh_monthly_report(warehouse), "revenue") == [(57,)]

    actions = rows(repair_facts(warehouse), "action", "staging_id", "total_amount")
    assert actions == [("removed", None, 50), ("requeued", 1, 5)]
    assert run_load(warehouse).records_processed == 1
    assert rows(refresh_monthly_report(warehouse), "sales_count", "revenue") == [
        (2, 12)
    ]
