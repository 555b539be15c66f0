"""Tests for reconciling processed staging rows with facts, including shuffle size. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, lpad

from tests.support import collect_plan_metrics, rows
from tillstar.functions.columns import conform_to_schema
from tillstar.quality.reconciliation import reconcile_staging
from tillstar.schemas import FACTS, STAGING, TABLES

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def members(spark):
    return (
        spark.sql(
            "VALUES (1, 'a@example.com'), (2, 'a@example.com'), (3, NULL), (4, '') t(customer_id, email)"
        ),
        spark.sql(
            "VALUES (1, 'Pen'), (2, 'Pen'), (3, 'Ink'), (3, 'Ink') t(product_id, product_name)"
        ),
    )


def test_sale_ids_are_not_shuffled_when_dimension_keys_are_skewed(spark, members):
    staging_df = conform_to_schema(spark.range(0), TABLES[STAGING])

    def measure_shuffle_bytes(id_length):
        sale_id = lpad(col("id").cast("string"), id_length, "0").alias("sale_id")
        facts_df = spark.range(1000).select(
            sale_id, lit(1).alias("customer_id"), lit(1).alias("product_id")
        )
        mismatches_df = reconcile_staging(
            staging_df, conform_to_schema(facts_df, TABLES[FACTS]), *members
        )
        assert mismatches_df.collect() == [
            ("a@example.com", "Pen", None, None, None, None, 0, 1000)
        ]
        return sum(
            collect_plan_metrics(mismatches_df, "ShuffleExchangeExec", "dataSize")
        )

    assert measure_shuffle_bytes(36) == measure_shuffle_bytes(4) > 0


def test_matches_nulls_duplicate_rows_and_duplicate_members_by_value(spark, members):
    staging_df = spark.sql(
        """VALUES (1, 'a@example.com', 'Pen', '2024-01-15', 1, true), (1, 'a@example.com', 'Pen', '1/15/2024', 1, true),
                  (2, NULL, NULL, 'never', NULL, true), (3, '', 'Pen', NULL, 2, true),
                  (4, 'A@example.com', 'Ink', '20240115', 3, true), (5, '', 'Pad', NULL, 4, false),
                  (6, '', 'Pad', NULL, 4, NULL)
           t(id, customer_email, product_name, sale_date, quantity, processed)"""
    )
    facts_df = spark.sql(
        """VALUES ('a', 1, 1, 20240115, 1), ('a', 1, 1, 20240115, 1), (NULL, 2, 2, 20240115, 1),
                  ('b', 3, 99, NULL, NULL), ('c', NULL, NULL, NULL, NULL), ('d', 99, 99, NULL, NULL),
                  ('', 4, 1, NULL, 2), ('e', 1, 3, 20240115, 3)
           t(sale_id, customer_id, product_id, date_key, quantity)"""
    )
    staging_df = conform_to_schema(staging_df, TABLES[STAGING])
    facts_df = conform_to_schema(facts_df, TABLES[FACTS])
    assert rows(reconcile_staging(staging_df, facts_df, *members)) == [
        (None, None, None, None, None, None, 1, 3),
        ("A@example.com", "Ink", 20240115, 3, None, None, 1, 0),
        ("a@example.com", "Ink", 20240115, 3, None, None, 0, 2),
        ("a@example.com", "Pen", 20240115, 1, None, None, 2, 3),
    ]
    assert reconcile_staging(staging_df.limit(0), facts_df.limit(0), *members).isEmpty()
