"""Test the subtotals and shuffle volume of the product hierarchy rollup. All sales data is synthetic."""

from __future__ import annotations

import pytest

from tests.support import max_shuffle_records, rows
from tillstar.functions.columns import conform_to_schema
from tillstar.reports.rollups import category_rollup
from tillstar.schemas import FACTS, TABLES

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_shuffle_does_not_duplicate_customers_per_rollup_level(spark):
    products = spark.range(10).selectExpr(
        "id AS product_id", "string(id) AS category", "'Other' AS subcategory"
    )
    facts = spark.range(1000).selectExpr(
        "string(id) AS sale_id", "id % 10 AS product_id", "id AS customer_id"
    )
    rollup = category_rollup(conform_to_schema(facts, TABLES[FACTS]), products)
    assert rows(rollup, "customer_count") == [(100,)] * 20 + [(1000,)]
    assert max_shuffle_records(rollup) < 1200


def test_handles_nulls_duplicates_and_unmatched_products_at_every_level(spark):
    products = spark.sql(
        """VALUES (1, 'Office', 'Pens'), (2, 'Office', NULL), (3, NULL, 'Pens'), (4, NULL, NULL),
                  (5, '', 'Pens'), (5, '', 'Pens'), (6, 'Toys', 'Kites'), (7, 'Toys', 'Unsold')
           t(product_id, category, subcategory)"""
    )
    sales = spark.sql(
        """VALUES ('a', 1, 1, 1), ('a', 1, 1, 1), ('b', 2, 1, 2), ('c', 2, 2, NULL), ('d', 3, 1, 4), ('e', 4, 1, 8),
                  ('f', 4, NULL, 16), ('g', 5, 2, 32), ('h', 6, NULL, NULL), ('i', 99, 3, 64), ('j', NULL, 4, 64)
           t(sale_id, product_id, customer_id, quantity)"""
    )
    facts = conform_to_schema(
        sales.selectExpr(
            "*", "quantity * 10 AS total_amount", "quantity * 2 AS profit"
        ),
        TABLES[FACTS],
    )
    rollup = category_rollup(facts, products)
    assert rows(rollup) == [
        ("category", None, None, 3, 1, 28, 280, 56),
        ("category", "", None, 2, 1, 64, 640, 128),
        ("category", "Office", None, 4, 2, 4, 40, 8),
        ("category", "Toys", None, 1, 0, None, None, None),
        ("subcategory", None, None, 2, 1, 24, 240, 48),
        ("subcategory", None, "Pens", 1, 1, 4, 40, 8),
        ("subcategory", "", "Pens", 2, 1, 64, 640, 128),
        ("subcategory", "Office", None, 2, 2, 2, 20, 4),
        ("subcategory", "Office", "Pens", 2, 1, 2, 20, 4),
        ("subcategory", "Toys", "Kites", 1, 0, None, None, None),
        ("total", None, None, 10, 2, 96, 960, 192),
    ]
    assert [dtype for _, dtype in rollup.dtypes[3:]] == ["bigint"] * 3 + [
        "decimal(28,2)",
        "decimal(30,3)",
    ]
    assert category_rollup(facts.filter("product_id = 99"), products).isEmpty()
    assert category_rollup(facts.limit(0), products).isEmpty()
