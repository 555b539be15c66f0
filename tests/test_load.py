"""Tests for the incremental load: load rules, job logging, reruns, concurrent staging and failure recovery."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal
from uuid import UUID

import pytest

from tests.sales import EDGE_CASES, make_delivery, sale
from tests.support import assert_matches_sql, recorded_writes, rows
from tillstar import LoadRules, build_warehouse, rejected_rows, run_load, stage_sales
from tillstar.plans.loading import queries
from tillstar.plans.statements import statement
from tillstar.quality.reconciliation import reconcile_job_log, reconcile_staging
from tillstar.schemas import CUSTOMERS, FACTS, JOBS, PRODUCTS, STAGING
from tillstar.warehouse.dimensions import CUSTOMER, load_dimension
from tillstar.warehouse.staging import correct_pending
from tillstar.warehouse.tables import STAGING_ARCHIVE


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return build_warehouse(
        make_delivery(spark, EDGE_CASES), str(tmp_path_factory.mktemp("built"))
    )


@pytest.fixture
def staged(spark, warehouse):
    stage_sales(warehouse, make_delivery(spark, EDGE_CASES))
    return warehouse


def get_load_counts(result):
    return (
        result.new_customers,
        result.new_products,
        result.records_processed,
        result.errors_count,
    )


def snapshot_tables(warehouse):
    return {
        name: rows(warehouse.read(name))
        for name in (STAGING, CUSTOMERS, PRODUCTS, FACTS)
    }


def test_dimensions_assign_keys_in_first_seen_order_including_rejected_rows(built):
    assert rows(
        built.warehouse.read(CUSTOMERS), "customer_id", "customer_name", "email"
    ) == [
        (1, "Ana", "a@example.com"),
        (2, "Ana B", "a@example.com"),
        (3, "Bo", None),
        (4, "Cy", "c@example.com"),
    ]
    assert rows(
        built.warehouse.read(PRODUCTS), "product_id", "product_name", "category"
    ) == [
        (1, "Pen", "Office"),
        (2, "Pen", "Gifts"),
        (3, "Ink", "Office"),
        (4, "Pad", None),
    ]


def test_facts_use_first_dimension_match_and_20_percent_profit_margin(built):
    facts_df = built.warehouse.state().with_lineage(FACTS)
    assert rows(
        facts_df, "staging_id", "customer_id", "product_id", "date_key", "profit"
    ) == [
        (1, 1, 1, 20240115, Decimal("2.000")),
        (2, 1, 1, 20240115, Decimal("2.000")),
        (3, 1, 1, 20240115, Decimal("1.000")),
        (5, 1, 3, 20240229, Decimal("1.400")),
        (9, 4, 4, 20250601, Decimal("2.400")),
        (10, 4, 3, 20240305, None),
    ]


def test_rejected_rows_stay_pending_with_first_reject_reason(built):
    reasons = rows(rejected_rows(built.warehouse), "staging_id", "reject_reason")
    assert reasons == [(4, "customer"), (6, "customer"), (7, "product"), (8, "date")]
    assert rows(built.warehouse.read(STAGING), "id", "processed") == [
        (n, n not in (4, 6, 7, 8)) for n in range(1, 11)
    ]


def test_run_is_logged_once_with_loaded_and_rejected_counts(built):
    [(job_id, name, status, start, end, loaded, rejected, error)] = rows(
        built.warehouse.read(JOBS)
    )
    assert (job_id, name, status) == (built.load.job_id, "ETL Process", "COMPLETED")
    assert (loaded, rejected, error) == (6, 4, None)
    assert start < end


def test_quality_issues_are_reported_without_blocking_load(built):
    assert rows(built.quality, "table_name", "total_records", "issue_count") == [
        (STAGING, 10, 6)
    ]


def test_report_aggregates_loaded_facts(built):
    sections = built.report.sections()
    assert rows(sections["sales_summary"]) == [(6, Decimal("44.00"), 8.8, 10)]
    products = rows(sections["top_products"], "place", "product_name", "revenue")
    assert products == [(1, "Pen", 25), (2, "Pad", 12), (3, "Ink", 7)]
    assert rows(sections["monthly_sales"], "month", "sales_count", "revenue") == [
        (1, 3, 25),
        (2, 1, 7),
        (3, 1, None),
    ]
    customers = rows(
        sections["top_customers"], "place", "customer_name", "avg_order_value"
    )
    assert customers == [(1, "Ana", 8), (2, "Cy", 12)]


def test_reconciliation_finds_no_discrepancies_after_load(built):
    state = built.warehouse.state()
    assert reconcile_staging(
        state[STAGING], state[FACTS], state[CUSTOMERS], state[PRODUCTS]
    ).isEmpty()
    assert reconcile_job_log(state[JOBS], state[FACTS]).isEmpty()


def test_reading_pending_rows_does_not_scan_archive(built):
    assert not any(
        "archive" in path for path in built.warehouse.state().pending().inputFiles()
    )


def test_load_is_idempotent_and_resolves_late_arriving_customer(spark, staged):
    before = rows(staged.read(STAGING).drop("processed"))
    assert get_load_counts(run_load(staged)) == (4, 4, 6, 4)
    after_first_load = snapshot_tables(staged)
    assert get_load_counts(run_load(staged)) == (0, 0, 0, 4)
    assert snapshot_tables(staged) == after_first_load
    assert rows(staged.read(STAGING).drop("processed")) == before

    stage_sales(staged, make_delivery(spark, [sale("Zed", "z@example.com")]))
    assert get_load_counts(run_load(staged)) == (1, 0, 2, 3)
    assert staged.read(STAGING).count() == 11
    assert staged.read(FACTS).select("sale_id").distinct().count() == 8


def test_retried_rejects_are_not_duplicated_in_archive(spark, staged):
    run_load(staged)
    stage_sales(staged, make_delivery(spark, [sale()]))
    run_load(staged)
    assert (
        staged.store.read(STAGING_ARCHIVE).count(),
        staged.store.read(STAGING).count(),
    ) == (7, 4)


def test_corrected_rejects_load_in_next_run(spark, staged):
    run_load(staged)
    corrections_df = spark.sql(
        "VALUES (7, 'Ink', NULL), (8, NULL, '2024-03-02'), (1, 'Pad', NULL) t(id, product_name, sale_date)"
    )
    with pytest.raises(ValueError, match="only one correction"):
        correct_pending(staged, corrections_df.union(corrections_df))
    correct_pending(staged, corrections_df)
    assert get_load_counts(run_load(staged)) == (0, 0, 2, 2)
    assert rows(
        staged.read(STAGING).filter("id IN (1, 7, 8)"),
        "id",
        "product_name",
        "sale_date",
    ) == [
        (1, "Pen", "2024-01-15"),
        (7, "Ink", "2024-03-01"),
        (8, "Pad", "2024-03-02"),
    ]


def test_empty_load_is_logged_as_completed(warehouse):
    assert get_load_counts(run_load(warehouse)) == (0, 0, 0, 0)
    assert rows(warehouse.read(JOBS), "status") == [("COMPLETED",)]


def test_failed_load_commits_no_data_and_retry_loads_exactly_once(staged):
    before = snapshot_tables(staged)

    def fail_audit(uncommitted_state):
        assert uncommitted_state[FACTS].count() == 6
        assert rows(staged.read(JOBS), "status", "end_time") == [("RUNNING", None)]
        assert snapshot_tables(staged) == before
        raise OSError("no room left")

    with pytest.raises(OSError, match="no room left"):
        run_load(staged, audit=fail_audit)
    assert snapshot_tables(staged) == before
    [(status, error, end)] = rows(
        staged.read(JOBS), "status", "error_details", "end_time"
    )
    assert (status, error) == ("FAILED", "no room left") and end

    assert get_load_counts(run_load(staged)) == (4, 4, 6, 4)
    assert staged.read(FACTS).count() == 6


def test_rows_staged_during_load_are_deferred_to_next_run(spark, staged):
    first_result = run_load(
        staged, audit=lambda _: stage_sales(staged, make_delivery(spark, [sale()]))
    )
    assert (first_result.records_processed, run_load(staged).records_processed) == (
        6,
        1,
    )
    assert rows(staged.read(STAGING), "id") == [
        (staging_id,) for staging_id in range(1, 12)
    ]


def test_load_rules_enable_date_inference_and_set_profit_margin(spark, warehouse):
    stage_sales(
        warehouse,
        make_delivery(
            spark, [sale(day="5 Mar 2024"), sale(day="3/5/2024"), sale(day="soon")]
        ),
    )
    assert get_load_counts(
        run_load(warehouse, LoadRules(Decimal("0.125"), guess_dates=True))
    ) == (1, 1, 2, 1)
    assert (
        rows(warehouse.read(FACTS), "date_key", "profit")
        == [(20240305, Decimal("0.625"))] * 2
    )


def test_custom_date_formats_apply_only_as_fallback(spark, warehouse):
    date_strings = [
        "3/5/2024",
        " 27/03/2024 ",
        "5.3.2024",
        "30.2.2024",
        "5.3.+999999",
        "5 Mar 2024",
    ]
    stage_sales(
        warehouse, make_delivery(spark, [sale(day=day) for day in date_strings])
    )
    assert (
        run_load(
            warehouse, LoadRules(date_formats=["d/M/yyyy", "d.M.yyyy"])
        ).errors_count
        == 3
    )
    assert rows(warehouse.read(FACTS), "date_key") == [
        (20240305,),
        (20240305,),
        (20240327,),
    ]


def test_load_dimension_is_idempotent(staged):
    assert load_dimension(staged, CUSTOMER).count() == 4
    assert load_dimension(staged, CUSTOMER).isEmpty()
    assert get_load_counts(run_load(staged)) == (0, 4, 6, 4)


def test_dry_run_load_does_not_modify_source_warehouse(spark, staged):
    run_load(staged)
    stage_sales(staged, make_delivery(spark, [sale("Zed", "z@example.com")]))
    before = staged.store.snapshot(), staged.store.unused_folders()
    assert rows(
        queries.incremental_load(spark, staged.store.root), "staging_id", "customer_id"
    ) == [(6, 5), (11, 5)]
    assert (staged.store.snapshot(), staged.store.unused_folders()) == before


def test_new_facts_match_reference_sql(spark, folder):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    facts_df = queries.incremental_load(spark, folder)
    assert_matches_sql(
        facts_df.drop("sale_id", "created_date"), statement("new_facts"), folder
    )
    ids, timestamps = zip(*rows(facts_df, "sale_id", "created_date"))
    assert len(set(ids)) == len(ids) and all(
        str(UUID(sale_id)) == sale_id for sale_id in ids
    )
    assert (
        start_time
        <= min(timestamps)
        <= max(timestamps)
        <= datetime.now(UTC).replace(tzinfo=None)
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.customer_dimension_load, "new_customers"),
        (queries.product_dimension_load, "new_products"),
    ],
)
def test_new_dimension_members_match_reference_sql(spark, folder, query, expected):
    start_date = datetime.now(UTC).date()
    members_df = query(spark, folder)
    assert_matches_sql(
        members_df.select(*members_df.columns[:3]), statement(expected), folder
    )
    [(*manual_attributes, created, updated)] = rows(
        members_df.select(*members_df.columns[3:]).distinct()
    )
    assert (
        manual_attributes == [None] * 3
        and start_date <= created == updated <= datetime.now(UTC).date()
    )


def test_existing_rejects_are_rewritten_only_when_an_outcome_changes(spark, warehouse):
    stage_sales(
        warehouse,
        make_delivery(
            spark, [sale(None, "z@example.com"), sale(day="5 Mar 2024"), sale()]
        ),
    )
    run_load(warehouse)
    initial_folders = warehouse.store.snapshot().folders[STAGING]
    with recorded_writes() as writes:
        assert run_load(warehouse).errors_count == 2
    assert max(size for size, _ in writes) == 1

    stage_sales(warehouse, make_delivery(spark, [sale(), sale(product=None)]))
    assert run_load(warehouse).errors_count == 3
    first_folder, second_folder = warehouse.store.snapshot().folders[STAGING]
    assert [first_folder] == initial_folders

    stage_sales(warehouse, make_delivery(spark, [sale("Zoe", "z@example.com")]))
    assert run_load(warehouse).records_processed == 2
    result = run_load(warehouse, LoadRules(guess_dates=True))
    assert (result.records_processed, result.errors_count) == (1, 1)
    assert warehouse.store.snapshot().folders[STAGING] == [second_folder]


def test_reject_folders_are_compacted_when_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillstar.warehouse.load.MAX_REJECT_FOLDERS", 2)
    for run_number, folder_count in enumerate([1, 2, 1], start=1):
        stage_sales(warehouse, make_delivery(spark, [sale(day="never")]))
        assert run_load(warehouse).errors_count == run_number
        assert len(warehouse.store.snapshot().folders[STAGING]) == folder_count
