"""Tests for report behaviour not covered by the reference SQL: ordering, estimates and clustering."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import assert_rows_equal, rows, run_sql
from tillstar import StandardReport
from tillstar.functions.columns import conform_to_schema, create_small_df
from tillstar.plans.inputs import tables
from tillstar.plans.reports import queries
from tillstar.plans.statements import statement
from tillstar.reports.categories import revenue_forecast
from tillstar.reports.customers import revenue_share, segment_customers
from tillstar.schemas import (
    BIGINT,
    CUSTOMERS,
    FACTS,
    INT,
    MONEY,
    PRODUCTS,
    TABLES,
    schema_of,
)
from tillstar.warehouse.calendar import build_calendar


def make_star_schema(spark, sales):
    """Build fact and dimension tables from (member ID, date key, amount) tuples. Customer n always buys product n."""
    members_df = spark.range(1, 20).selectExpr("id", "concat('member ', id)", "'group'")
    facts_df = create_small_df(
        spark,
        [
            (member_id, member_id, date_key, amount and Decimal(amount))
            for member_id, date_key, amount in sales
        ],
        schema_of(
            customer_id=BIGINT, product_id=BIGINT, date_key=INT, total_amount=MONEY
        ),
    )
    return {
        FACTS: conform_to_schema(facts_df, TABLES[FACTS]),
        CUSTOMERS: members_df.toDF("customer_id", "customer_name", "email"),
        PRODUCTS: members_df.toDF("product_id", "product_name", "category"),
    }


def test_monthly_sales_are_sorted_chronologically(spark, folder):
    months = [
        (row.year, row.month) for row in queries.monthly_sales(spark, folder).collect()
    ]
    assert len(months) > 12 and months == sorted(months)


def test_ranking_breaks_ties_by_lowest_key_and_sorts_null_revenue_last(spark):
    sales = [
        (1, 0, None),
        (2, 0, "-1999.98"),
        (4, 0, "1000"),
        (3, 0, "1000"),
        (5, 0, "0.08"),
    ]
    lines = rows(StandardReport(make_star_schema(spark, sales)).as_lines())
    assert [text for section, _, text in lines if section == "top_products"] == [
        "member 3 (group): $1,000.00",
        "member 4 (group): $1,000.00",
        "member 5 (group): $0.08",
        "member 2 (group): $-1,999.98",
        None,
    ]
    assert ("sales_summary", 3, "Average Order Value: $0.02") in lines


def test_revenue_share_is_null_when_net_revenue_is_zero(spark):
    dfs = make_star_schema(spark, [(1, 0, "-5"), (2, 0, "5")])
    assert rows(revenue_share(dfs[FACTS], dfs[CUSTOMERS])) == [
        (1, 2, -5, 0, None),
        (2, 1, 5, 5, None),
    ]


def test_forecast_matches_least_squares_including_days_without_sales(spark):
    start_date = date(2024, 1, 3)
    rng = np.random.default_rng(4)
    revenue = rng.integers(1, 500, 50) * (rng.random(50) < 0.7)
    days = [start_date + timedelta(days=offset) for offset in range(50)]
    dfs = make_star_schema(
        spark,
        [
            (1, int(f"{day:%Y%m%d}"), str(amount))
            for day, amount in zip(days, revenue)
            if amount
        ],
    )
    design_matrix = np.column_stack([np.arange(50), np.eye(7)[np.arange(50) % 7]])
    expected = design_matrix[40:] @ np.linalg.lstsq(design_matrix[:40], revenue[:40])[0]

    forecast_df = revenue_forecast(
        dfs[FACTS],
        dfs[PRODUCTS],
        build_calendar(spark),
        start_date,
        days[39],
        days_ahead=10,
    )
    assert_rows_equal(
        rows(forecast_df),
        zip(["group"] * 10, days[40:], expected, revenue[40:].tolist()),
    )
    with pytest.raises(ValueError, match="more than a week"):
        revenue_forecast(
            dfs[FACTS],
            dfs[PRODUCTS],
            build_calendar(spark),
            start_date,
            days[6],
            days_ahead=10,
        )


def test_active_customer_estimates_are_within_tolerance(spark, folder):
    ids_by_period = defaultdict(list)
    for customer_id, day in rows(
        run_sql(statement("dated_facts"), folder), "customer_id", "full_date"
    ):
        for period in (
            (f"{day:%Y-%m}", f"{day:%Y}", "all") if customer_id is not None else ()
        ):
            ids_by_period[period].append(customer_id)
    assert rows(queries.approx_active_customers(spark, folder)) == [
        (period, len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for period, ids in sorted(ids_by_period.items())
    ]


def test_segments_are_compact_converged_and_deterministic(spark, folder):
    actual = rows(queries.customer_segments(spark, folder))
    spend = rows(
        run_sql(statement("customer_spend"), folder),
        "customer_id",
        "order_count",
        "total_spent",
    )
    assert [row[:3] for row in actual] == [
        (key, orders, spent or 0) for key, orders, spent in spend
    ]

    points = np.log1p(np.array([row[1:3] for row in actual], dtype=float).clip(min=0))
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row[3] for row in actual]
    )
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(actual)), labels - 1].sum()
        <= 0.4 * (points**2).sum()
    )

    facts_df, customers_df = tables(spark, folder, FACTS, CUSTOMERS)
    assert (
        rows(segment_customers(facts_df.repartition(5), customers_df.repartition(3)))
        == actual
    )


@pytest.mark.parametrize(
    ("amounts", "used"),
    [
        (["7", "7", "7"], 1),
        (["1", "1", "90", None, "-4"], 3),
        (["1", "9000.01", "9000.02", "9000.03", "9000.04"], 5),
    ],
)
def test_segment_count_is_limited_by_distinct_points(spark, amounts, used):
    dfs = make_star_schema(
        spark,
        [(member_id, 0, amount) for member_id, amount in enumerate(amounts, start=1)],
    )
    actual = rows(segment_customers(dfs[FACTS], dfs[CUSTOMERS]), "segment")
    assert sorted(set(actual)) == [(label,) for label in range(1, used + 1)]
