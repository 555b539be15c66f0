"""Corrections for rejected rows that can be inferred unambiguously from existing warehouse data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim, when

from tillstar.functions.columns import explode_structs, record
from tillstar.functions.dates import parse_date
from tillstar.functions.free_form_dates import with_guessed_date
from tillstar.operators.joins import Lookup, join_lookups, materialize_with_stats
from tillstar.schemas import CUSTOMERS
from tillstar.sources.scratch import materialize
from tillstar.warehouse.staging import apply_corrections
from tillstar.warehouse.tables import WarehouseSnapshot, Warehouse

APPLIED_CORRECTIONS = "applied_corrections"


def suggest_corrections(pending: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ``id`` of each repairable row with a corrected ``customer_email``, ``sale_date``, or both.

    A missing email is filled in if the row's name maps one-to-one to an email across customers and pending rows.
    Name matching ignores case and surrounding spaces. A rejected date is reformatted as yyyy-MM-dd if it parses
    unambiguously, and the original string is kept in ``replaced_date``. The result can be reviewed and passed to
    ``correct_pending``.
    """
    raw_date = col("sale_date")
    needs_email = col("customer_email").isNull() & col("customer_name").isNotNull()
    has_invalid_date = raw_date.isNotNull() & parse_date(raw_date).isNull()
    repair_inputs = {
        "person": when(needs_email, _normalise_text("customer_name")),
        "free_form": when(has_invalid_date, raw_date),
    }
    invalid_rows = materialize(
        pending.filter(needs_email | has_invalid_date)
        .withColumns(repair_inputs)
        .select("id", *repair_inputs)
    )
    is_unambiguous = ~col("ambiguous")
    correction = record(
        customer_email=col("only_email"),
        sale_date=when(is_unambiguous, col("guessed_date").cast("string")),
        replaced_date=when(is_unambiguous, col("free_form")),
    )
    return (
        with_guessed_date(
            join_lookups(
                invalid_rows,
                _build_unique_email_lookup(customers, pending),
                spread_by=["id"],
            ),
            col("free_form"),
        )
        # A generator evaluates the date guess once per row; a plain expression would be inlined into the filter too.
        .select("id", explode_structs([correction])).dropna(
            how="all", subset=["customer_email", "sale_date"]
        )
    )


def repair_pending(warehouse: Warehouse) -> DataFrame:
    """Apply all suggested corrections, log them to the ``applied_corrections`` table and return them."""
    with warehouse.transaction() as txn:
        snapshot = WarehouseSnapshot(txn.base)
        txn.append(
            APPLIED_CORRECTIONS,
            suggest_corrections(snapshot.pending(), snapshot[CUSTOMERS]),
        )
        corrections = txn.added(APPLIED_CORRECTIONS)
        if not corrections.isEmpty():
            apply_corrections(txn, corrections)
    return corrections


def _build_unique_email_lookup(customers: DataFrame, pending: DataFrame) -> Lookup:
    """Build a lookup from ``person`` to email, keeping only one-to-one mappings and ignoring blank values."""
    contacts = customers.select("customer_name", "email").union(
        pending.select("customer_name", "customer_email")
    )
    pairs = contacts.select(
        _normalise_text("customer_name").alias("person"),
        _normalise_text("email").alias("account"),
        "email",
    )
    pairs = materialize(
        pairs.filter((col("person") != "") & (col("account") != "")).distinct()
    )
    unshared_emails = (
        pairs.groupBy("account")
        .agg((F.min("person") == F.max("person")).alias("private"))
        .filter("private")
    )
    emails_per_person = pairs.groupBy("person").agg(
        F.min("email").alias("only_email"), count("*").alias("emails")
    )
    unique_matches = emails_per_person.filter(col("emails") == 1).join(
        unshared_emails, _normalise_text("only_email") == col("account"), "semi"
    )
    return Lookup(materialize_with_stats(unique_matches.drop("emails")), ["person"])


def _normalise_text(col_name: str) -> Column:
    return lower(trim(col_name))
