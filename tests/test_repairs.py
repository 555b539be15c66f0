"""Tests for suggesting corrections and loading corrected rows. Names, emails and malformed dates are synthetic."""

from __future__ import annotations

from collections import defaultdict

from tests.sales import make_delivery, sale
from tests.support import rows, run_sql
from tillstar import rejected_rows, run_load, stage_sales
from tillstar.plans.catalog import QUERIES
from tillstar.plans.statements import expand_subqueries, statement
from tillstar.quality.repairs import APPLIED_CORRECTIONS, repair_pending
from tillstar.schemas import STAGING
from tillstar.warehouse.staging import correct_pending

PENDING_ROWS_SQL = "SELECT id, customer_name, customer_email, product_name, sale_date FROM staging_sales WHERE NOT processed"


def brute_force_corrections(spark, folder, customers):
    """Yield expected corrections row by row, reusing inferred dates. Date ambiguity is tested explicitly below."""
    emails_by_name = defaultdict(set)
    names_by_email = defaultdict(set)
    pending = rows(run_sql(PENDING_ROWS_SQL, folder))
    for name, email in [*customers, *(row[1:3] for row in pending)]:
        if normalise_text(name) and normalise_text(email):
            emails_by_name[normalise_text(name)].add(email)
            names_by_email[normalise_text(email)].add(normalise_text(name))
    inferred_dates = rows(
        QUERIES["sale_date_free_form"](spark, folder),
        "staging_id",
        "full_date",
        "ambiguous",
    )
    dates_by_id = {
        key: day.isoformat()
        for key, day, ambiguous in inferred_dates
        if day and not ambiguous
    }
    for key, name, email, _, raw_date in pending:
        emails = emails_by_name[normalise_text(name)]
        imputed_email = (
            min(emails)
            if email is None
            and [len(names_by_email[normalise_text(e)]) for e in emails] == [1]
            else None
        )
        if imputed_email or key in dates_by_id:
            yield key, imputed_email, dates_by_id.get(key), (
                raw_date if key in dates_by_id else None
            )


def normalise_text(text):
    return (text or "").strip(" ").lower()


def test_suggested_corrections_match_brute_force(spark, folder):
    customers = rows(run_sql("SELECT customer_name, email FROM dim_customers", folder))
    expected = list(brute_force_corrections(spark, folder, customers))
    assert expected
    assert rows(QUERIES["reject_corrections"](spark, folder)) == expected


def test_loads_exactly_the_fully_corrected_rejects(spark, folder):
    post_load_sql = expand_subqueries(
        "FROM dim_customers UNION ALL BY NAME FROM {{new_customers}}"
    )
    customers = rows(run_sql(post_load_sql, folder), "customer_name", "email")
    known_emails = {email for _, email in customers} - {None}
    date_keys = dict(
        rows(run_sql(statement("parsed_dates"), folder), "sale_date", "date_key")
    )
    pending_by_id = {
        key: values for key, _, *values in rows(run_sql(PENDING_ROWS_SQL, folder))
    }
    expected = []
    for key, imputed_email, corrected_date, _ in brute_force_corrections(
        spark, folder, customers
    ):
        email, product, raw_date = pending_by_id[key]
        date_key = (
            int(corrected_date.replace("-", ""))
            if corrected_date
            else date_keys.get(raw_date)
        )
        if (
            (imputed_email or email) in known_emails
            and product is not None
            and date_key
        ):
            expected.append((key, imputed_email or email, product, date_key))
    recovered_df = QUERIES["load_with_corrections"](spark, folder)
    assert expected
    assert (
        rows(recovered_df, "staging_id", "email", "product_name", "date_key")
        == expected
    )


def test_repair_skips_ambiguous_values(spark, warehouse):
    valid = [
        sale(),
        sale("Bo", "b1@example.com"),
        sale("Bo", "b2@example.com"),
        sale(" ", "blank@example.com"),
    ]
    repairable = [
        sale(email=None),
        sale(day="27/03/2024"),
        sale(email=None, day="5 Mar 2024"),
    ]
    unrepairable = [
        sale("Bo", None),
        sale(" ", None),
        sale("Cy", None),
        sale(day="05.03.2024"),
        sale(day="2024-02-30"),
    ]
    stage_sales(warehouse, make_delivery(spark, valid + repairable + unrepairable))
    assert run_load(warehouse).errors_count == 8

    expected = [
        (5, "a@example.com", None, None),
        (6, None, "2024-03-27", "27/03/2024"),
        (7, "a@example.com", "2024-03-05", "5 Mar 2024"),
    ]
    assert rows(repair_pending(warehouse)) == expected
    assert repair_pending(warehouse).isEmpty()
    assert rows(warehouse.store.read(APPLIED_CORRECTIONS)) == expected
    assert run_load(warehouse).records_processed == 3
    assert rows(rejected_rows(warehouse), "staging_id") == [
        (key,) for key in range(8, 13)
    ]


def test_corrections_skip_shared_names_shared_emails_and_two_digit_years(
    spark, warehouse
):
    valid = [
        sale(),
        sale("Bo", "bo@example.com"),
        sale("Cy", "till@example.com"),
        sale("Di", "Till@example.com"),
    ]
    stage_sales(warehouse, make_delivery(spark, valid))
    run_load(warehouse)
    ambiguous = [
        sale("Bo", None),
        sale("bo ", "another@example.com", None),
        sale("Cy", None),
    ]
    ambiguous += [
        sale(day=raw_date)
        for raw_date in ("24-03-05", "24/03/15", "05-MAR-24", "March 2024")
    ]
    stage_sales(
        warehouse,
        make_delivery(
            spark, [*ambiguous, sale("ANA", None), sale(day="2024.03.05")], first_seq=5
        ),
    )

    suggestions_df = QUERIES["reject_corrections"](spark, warehouse.store.root)
    assert rows(suggestions_df) == [
        (12, "a@example.com", None, None),
        (13, None, "2024-03-05", "2024.03.05"),
    ]
    recovered = rows(
        QUERIES["load_with_corrections"](spark, warehouse.store.root),
        "staging_id",
        "email",
        "date_key",
    )
    assert recovered == [
        (12, "a@example.com", 20240115),
        (13, "a@example.com", 20240305),
    ]


def test_applies_latest_non_null_correction_per_column_to_pending_rows_only(
    spark, warehouse
):
    stage_sales(
        warehouse, make_delivery(spark, [sale(), sale(product=None, day="soon")])
    )
    run_load(warehouse)
    corrections = [
        (3, 2, None, "2024-05-06"),
        (1, 2, "Ink", "later"),
        (4, 2, None, None),
    ]
    corrections += [(2, 1, "Pad", None), (5, None, "", "")]
    schema = "correction_seq bigint, id bigint, product_name string, sale_date string"
    correct_pending(warehouse, spark.createDataFrame(corrections, schema))
    staged_rows = rows(warehouse.read(STAGING), "id", "product_name", "sale_date")
    assert staged_rows == [(1, "Pen", "2024-01-15"), (2, "Ink", "2024-05-06")]


def test_each_manually_corrected_pending_row_has_load_outcome(spark, folder):
    columns = "customer_email, product_name, total_amount"
    backlog_df = run_sql(
        f"SELECT id, {columns} FROM staging_sales WHERE NOT processed", folder
    )
    pending = {key: row for key, *row in rows(backlog_df)}
    corrected = {}
    for _, key, *updates in rows(
        run_sql(
            f"SELECT correction_seq, id, {columns} FROM staging_corrections", folder
        )
    ):
        if key in pending:
            corrected[key] = pending[key] = [
                old if new is None else new for old, new in zip(pending[key], updates)
            ]
    outcomes_df = QUERIES["load_with_clerk_corrections"](spark, folder)
    assert {
        key: row for key, *row in rows(outcomes_df, "staging_id", *columns.split(", "))
    } == corrected
    assert set(rows(outcomes_df.selectExpr("processed", "reject_reason IS NULL"))) == {
        (False, False),
        (True, True),
    }
