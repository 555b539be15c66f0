"""Validate staged rows and transform them into facts.

Dimensions are loaded before facts, so a row that supplies a product or customer name always has a matching
member. Only rows with an email but no customer name need a dimension lookup during validation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillstar.functions.dates import date_key, parse_date, parse_date_as
from tillstar.functions.free_form_dates import with_guessed_date
from tillstar.functions.identifiers import derive_uuid
from tillstar.operators.joins import Lookup, join_where_needed


@dataclass(frozen=True)
class LoadRules:
    """Load settings: the profit margin, and fallback parsing for dates in unsupported formats.

    Such dates are parsed with ``date_formats``, which are Spark patterns such as ``d.M.yyyy``, and then inferred if
    ``guess_dates`` is set. Rows whose date still cannot be parsed are rejected.
    """

    profit_share: Decimal = Decimal("0.2")
    guess_dates: bool = False
    date_formats: Sequence[str] = ()


DEFAULT_RULES = LoadRules()


def is_missing_customer_name() -> Column:
    """Return a predicate for staged rows that have an email but no customer name."""
    return col("customer_email").isNotNull() & col("customer_name").isNull()


def screen(
    pending: DataFrame, known_emails: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Validate rows, setting ``date_key`` and ``reject_reason`` (``customer``, ``product``, ``date`` or null).

    ``known_emails`` has one column: the emails of all customers, including new ones from the pending rows.
    """
    emails = (
        known_emails.toDF("customer_email").distinct().withColumn("is_known", lit(True))
    )
    df = join_where_needed(
        pending,
        is_missing_customer_name(),
        Lookup(emails, ["customer_email"]),
        spread_by=["id"],
    )
    reason = (
        when(
            col("customer_email").isNull()
            | (is_missing_customer_name() & col("is_known").isNull()),
            "customer",
        )
        .when(col("product_name").isNull(), "product")
        .when(col("day").isNull(), "date")
    )
    validated_df = _with_parsed_date(df, rules).withColumns(
        {"date_key": date_key(col("day")), "reject_reason": reason}
    )
    return validated_df.drop("is_known", "day")


def select_rejects(validated_df: DataFrame) -> DataFrame:
    """Return the staging id, reject reason and three validated columns of each rejected row."""
    return validated_df.filter(col("reject_reason").isNotNull()).select(
        col("id").alias("staging_id"),
        "reject_reason",
        "customer_email",
        "product_name",
        "sale_date",
    )


def find_expected_rejects(
    pending: DataFrame, customers: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that the next load would reject, without modifying the dimensions."""
    return select_rejects(
        screen(pending, get_emails_after_load(pending, customers), rules)
    )


def get_emails_after_load(pending: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the emails that the customer dimension will contain after the pending rows are loaded."""
    return (
        pending.filter(col("customer_name").isNotNull())
        .select("customer_email")
        .union(customers.select("email"))
    )


def build_facts(
    keyed_df: DataFrame,
    job_id: str,
    loaded_at: datetime,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one fact per staged row, given its three dimension keys. Duplicate sales and null measures are kept."""
    return keyed_df.select(
        derive_uuid(job_id, col("id")).alias("sale_id"),
        "customer_id",
        "product_id",
        "date_key",
        "quantity",
        "unit_price",
        "total_amount",
        lit(0).alias("discount"),
        (col("total_amount") * lit(rules.profit_share)).alias("profit"),
        lit(loaded_at).alias("created_date"),
        col("id").alias("staging_id"),
        lit(job_id).alias("job_id"),
    )


def _with_parsed_date(df: DataFrame, rules: LoadRules) -> DataFrame:
    raw_date = col("sale_date")
    fallback_dates = [
        parse_date_as(raw_date, pattern) for pattern in rules.date_formats
    ]
    parsed_df = df.withColumn("day", coalesce(parse_date(raw_date), *fallback_dates))
    if not rules.guess_dates:
        return parsed_df
    inferred_df = with_guessed_date(parsed_df, when(col("day").isNull(), raw_date))
    return inferred_df.withColumn("day", coalesce("day", "guessed_date")).select(
        *parsed_df.columns
    )
