"""Hand-written sales records with known expected results. All names and emails are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.columns import create_small_df
from tillstar.schemas import DELIVERY


def sale(
    name: str | None = "Ana",
    email: str | None = "a@example.com",
    product: str | None = "Pen",
    category: str | None = "Office",
    day: str | None = "2024-01-15",
    quantity: int | None = 1,
    amount: str | None = "5.00",
) -> tuple:
    """Return an eight-column sales record with a unit price of 5."""
    return (
        name,
        email,
        product,
        category,
        day,
        quantity,
        Decimal("5.00"),
        amount and Decimal(amount),
    )


def make_delivery(
    spark: SparkSession, sales: Sequence[tuple], first_seq: int = 1
) -> DataFrame:
    """Build a delivery DataFrame from sales records, assigning sequence numbers in input order."""
    return create_small_df(
        spark,
        [(seq, *record) for seq, record in enumerate(sales, start=first_seq)],
        DELIVERY,
    )


EDGE_CASES = [
    sale(quantity=2, amount="10.00"),
    sale(quantity=2, amount="10.00"),
    sale(name="Ana B", category="Gifts"),
    sale("Bo", None, "Ink", day="2024-02-01", amount="7.00"),
    sale(None, "a@example.com", "Ink", day="2024-02-29", amount="7.00"),
    sale(None, "z@example.com", "Ink", day="2024-02-02", amount="7.00"),
    sale("Cy", "c@example.com", None, day="2024-03-01", amount="3.00"),
    sale("Cy", "c@example.com", "Pad", None, "not-a-date", amount="4.00"),
    sale("Cy", "c@example.com", "Pad", None, "2025-06-01", quantity=3, amount="12.00"),
    sale("Cy", "c@example.com", "Ink", day="2024-03-05", amount=None),
]
