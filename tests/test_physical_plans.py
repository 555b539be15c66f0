"""Tests for physical plan properties that determine query scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, md5

from tests.sales import EDGE_CASES, make_delivery
from tests.support import plan_of, rows
from tillstar import stage_sales
from tillstar.plans.catalog import QUERIES
from tillstar.session import changed_settings
from tillstar.sources.scratch import materialize
from tillstar.warehouse.dimensions import (
    CUSTOMER,
    find_new_members,
    with_surrogate_keys,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_pending_lookup_uses_predicate_pushdown_and_column_pruning(
    spark, sample_folder
):
    plan = plan_of(QUERIES["pending_key_lookup"](spark, sample_folder))
    assert "EqualNullSafe(processed,false)" in plan
    assert (
        "ReadSchema: struct<id:bigint,customer_email:string,product_name:string,processed:boolean>"
        in plan
    )


def test_facts_are_aggregated_before_customer_join(spark, sample_folder):
    plan = plan_of(QUERIES["top_customers"](spark, sample_folder))
    assert "ReadSchema: struct<customer_id:bigint,total_amount:decimal(18,2)>" in plan
    assert (
        plan.index("partial_sum")
        < plan.index(") SortMergeJoin")
        < plan.index(") TakeOrderedAndProject")
    )
    assert len(re.findall(r"\) Exchange\n", plan)) == 2


def test_summary_and_monthly_sales_share_fact_scan(spark, sample_folder):
    assert (
        plan_of(QUERIES["analytics_report"](spark, sample_folder)).count(
            "fact_sales.parquet"
        )
        == 3
    )


def test_top_products_per_month_uses_partial_window_group_limit(spark, sample_folder):
    assert "row_number(), 5, Partial" in plan_of(
        QUERIES["top_products_per_month"](spark, sample_folder)
    )


def test_small_backlog_filters_large_dimension_before_shuffle(spark, warehouse):
    # The customer data is synthetic.
    known_df = spark.sql(
        "VALUES (1, 'Bo', NULL), (2, 'Cy', 'c@example.com') t(customer_id, customer_name, email)"
    )
    filler = md5(col("id").cast("string"))
    customers_df = materialize(
        known_df.union(spark.range(3, 50_000).select("id", filler, filler))
    )
    backlog_df = stage_sales(warehouse, make_delivery(spark, EDGE_CASES))

    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        new_members_df = find_new_members(backlog_df, customers_df, CUSTOMER)
        keyed_df = with_surrogate_keys(
            backlog_df, customers_df, warehouse.read("dim_products")
        )
        assert rows(new_members_df, "customer_name") == [("Ana",), ("Ana B",)]
        assert rows(keyed_df, "id", "customer_id") == [
            (key, 2 if key > 6 else None) for key in range(1, 11)
        ]
        for plan in map(plan_of, (new_members_df, keyed_df)):
            assert plan.index("Join type: LeftSemi") < plan.index("partial_min")
