"""Tests for quality checks, estimates and suggestions with no reference SQL. The customer data is synthetic."""

from __future__ import annotations

import logging
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.sales import EDGE_CASES, make_delivery
from tests.support import rows
from tillstar import check_table, quality_sweep, stage_sales
from tillstar.functions.columns import create_small_df
from tillstar.plans.quality import queries
from tillstar.quality.cardinality import find_frequent_values
from tillstar.quality.categories import suggest_categories
from tillstar.quality.checks import build_quality_report
from tillstar.quality.identities import cluster_identities
from tillstar.schemas import (
    BIGINT,
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    STAGING,
    TEXT,
    schema_of,
)
from tillstar.sources.parquet import read_table

PRODUCT_SCHEMA = schema_of(product_id=BIGINT, product_name=TEXT, category=TEXT)


def make_df_with_ids(spark, records, schema):
    return create_small_df(
        spark, [(row_id, *row) for row_id, row in enumerate(records, start=1)], schema
    )


def brute_force_clusters(customers):
    clusters = []
    for key, *values in customers:
        links = {
            (field, value.strip(" ").lower())
            for field, value in enumerate(values)
            if value and value.strip(" ")
        }
        keys = {key}
        for cluster in [cluster for cluster in clusters if cluster[1] & links]:
            clusters.remove(cluster)
            keys, links = keys | cluster[0], links | cluster[1]
        clusters.append((keys, links))
    return sorted((key, min(keys), len(keys)) for keys, _ in clusters for key in keys)


def test_check_table_accepts_only_warehouse_table_names(warehouse):
    assert check_table(warehouse.state(), CALENDAR).count() == 11
    with pytest.raises(ValueError, match="not a warehouse table"):
        check_table(warehouse.state(), "staging_sales; --")


def test_quality_report_supports_any_table_with_custom_key(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (NULL, ''), (NULL, ''), (1, '') AS t(`a.b`, count)"
    )
    assert rows(build_quality_report(df, ["a.b", "count"])) == [
        (0, "total_records", None, 3, None),
        (1, "null_checks", "a.b", 2, "Column a.b has 2 null values"),
        (2, "null_checks", "count", 0, None),
        (3, "potential_duplicates", None, 1, "Found 1 potential duplicate records"),
    ]


def test_quality_sweep_logs_tables_and_issues_without_modifying_data(
    spark, warehouse, caplog
):
    stage_sales(warehouse, make_delivery(spark, EDGE_CASES))
    before = warehouse.store.snapshot()
    caplog.clear()
    with caplog.at_level(logging.INFO, "tillstar.quality"):
        quality_sweep(warehouse.state())
    assert Counter(record.levelname for record in caplog.records) == {
        "INFO": 4,
        "WARNING": 6,
    }
    assert warehouse.store.snapshot() == before


def test_cardinality_estimates_are_within_tolerance(spark, folder):
    staging_table = read_table(spark, folder, STAGING).toArrow()
    estimates = rows(queries.approx_column_cardinality(spark, folder))
    assert [column for column, *_ in estimates] == sorted(staging_table.column_names)
    for column, count, estimate in estimates:
        values = staging_table[column].drop_null()
        assert count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=2)


def assert_frequency_estimates(actual, values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
        value for _, value, *_ in actual
    }
    for _, value, value_count, estimate in actual:
        assert value_count == total and counts[value] >= 0.005 * total
        assert abs(estimate - counts[value]) <= 0.005 * total


def test_finds_all_frequent_keys(spark, folder):
    staging_table = read_table(spark, folder, STAGING).toArrow()
    actual = rows(queries.approx_frequent_keys(spark, folder))
    for column in ("customer_email", "product_name"):
        assert_frequency_estimates(
            [row for row in actual if row[0] == column],
            staging_table[column].to_pylist(),
        )


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    key = (
        when(col("id") % 100 == 0, "")
        .when(col("id") % 250 == 1, "rare")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(300_000).select(key.alias("key"))
    actual = rows(find_frequent_values(df, ["key"]))
    assert [value for _, value, *_ in actual] == [""]
    assert_frequency_estimates(actual, df.toArrow()["key"].to_pylist())


def test_identity_clusters_match_brute_force(spark, folder):
    customers = rows(
        read_table(spark, folder, CUSTOMERS), "customer_id", "customer_name", "email"
    )
    assert rows(
        queries.customer_identity_clusters(spark, folder)
    ) == brute_force_clusters(customers)


def test_clustering_ignores_case_and_padding_but_never_matches_name_to_email(spark):
    customers = [
        ("Éva", "a@x.example"),
        (" éVA ", "b@x.example"),
        ("Bo", "B@X.example"),
    ]
    customers += [("a@x.example", ""), (" ", ""), ("", None)]
    df = make_df_with_ids(
        spark, customers, schema_of(customer_id=BIGINT, customer_name=TEXT, email=TEXT)
    )
    assert rows(cluster_identities(df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_suggests_categories_from_name_tokens_using_most_common_spelling(spark):
    labelled = [
        ("red rake", "Garden"),
        ("big rake", "Garden"),
        ("hose", " garden"),
        ("rake", ""),
    ]
    labelled += [("pan", "Kitchen")] * 4
    unlabelled = [("RAKE, small", None), ("pan", None), ("novelty", None)]
    suggestions_df = suggest_categories(
        make_df_with_ids(spark, labelled + unlabelled, PRODUCT_SCHEMA)
    )
    assert rows(suggestions_df, "product_id", "suggested_category") == [
        (9, "Garden"),
        (10, "Kitchen"),
        (11, "Kitchen"),
    ]


def test_suggestion_is_null_when_no_categories_exist(spark):
    assert rows(
        suggest_categories(make_df_with_ids(spark, [("pan", None)], PRODUCT_SCHEMA))
    ) == [(1, "pan", None, None)]


def test_each_uncategorised_product_gets_one_suggestion(spark, folder):
    products_df = read_table(spark, folder, PRODUCTS)
    suggestions = rows(queries.product_category_prediction(spark, folder))
    assert [row[:2] for row in suggestions] == rows(
        products_df.filter("category IS NULL"), "product_id", "product_name"
    )
    categories = {category for (category,) in rows(products_df, "category") if category}
    assert all(
        category in categories and 0 < confidence <= 1
        for *_, category, confidence in suggestions
    )


def test_holdout_accuracy_exceeds_overall_and_per_category_thresholds(
    spark, sample_folder
):
    larger_sample_folder = sample_folder.removesuffix("0.01") + "0.1"
    _, held_out, correct, accuracy = zip(
        *rows(queries.category_prediction_accuracy(spark, larger_sample_folder))
    )
    assert accuracy == tuple(
        num_correct / num_held_out
        for num_correct, num_held_out in zip(correct, held_out)
    )
    assert sum(correct) > 0.75 * sum(held_out)
    assert min(accuracy) > 0.5
