"""The customer and product dimensions: member inserts and surrogate key lookups.

A member has a two-column natural key but is looked up by one column, which resolves to the lowest surrogate key.
A renamed customer therefore stays one customer in reports, and a product sold under two categories is reported
under the first. String comparisons are always exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.functions.columns import union_all
from tillstar.operators.joins import Lookup, join_lookups, prefilter_by_keys
from tillstar.operators.ordering import numbered
from tillstar.schemas import CUSTOMERS, PRODUCTS
from tillstar.sources.store import Transaction
from tillstar.warehouse.tables import WarehouseSnapshot, Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key, two natural key columns and lookup column."""

    table: str
    key: str
    name: str
    detail: str
    lookup: str

    @property
    def identity(self) -> list[str]:
        """The natural key columns, used to detect duplicate members."""
        return [self.name, self.detail]

    def attributes(
        self, members: DataFrame, *columns: str | Column, how: str = "inner"
    ) -> Lookup:
        """Build a lookup of the given columns by surrogate key, for use with ``join_dimensions``."""
        return Lookup(members.select(self.key, *columns), [self.key], how)


CUSTOMER = Dimension(
    CUSTOMERS, key="customer_id", name="customer_name", detail="email", lookup="email"
)
PRODUCT = Dimension(
    PRODUCTS,
    key="product_id",
    name="product_name",
    detail="category",
    lookup="product_name",
)


def join_dimensions(facts: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join facts to dimension lookups, handling skewed customer and product keys."""
    return join_lookups(facts, *lookups, spread_by=["sale_id"])


def with_surrogate_keys(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``customer_id`` by email and ``product_id`` by name to staged rows; null where no member matches."""
    lookups = [
        _build_min_key_lookup(customers, CUSTOMER, "customer_email"),
        _build_min_key_lookup(products, PRODUCT, "product_name"),
    ]
    return join_lookups(sales, *lookups, spread_by=["id"])


def find_new_members(
    sales: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return new members with a non-null name from staged rows, with their lowest staging id as ``first_seen``."""
    incoming_df = sales.withColumnRenamed("customer_email", "email").select(
        *dimension.identity, "id"
    )
    existing_df = members.select(*dimension.identity, lit(True).alias("stored"))
    # Aggregating the union is null-safe, and partial aggregation reduces hot keys before the shuffle.
    return (
        union_all(
            [
                incoming_df,
                prefilter_by_keys(existing_df, incoming_df, [dimension.lookup]),
            ]
        )
        .filter(col(dimension.name).isNotNull())
        .groupBy(*dimension.identity)
        .agg(F.min("id").alias("first_seen"), F.count("stored").alias("copies"))
        .filter(col("copies") == 0)
        .drop("copies")
    )


def append_new_members(
    changes: Transaction, dimension: Dimension, sales: DataFrame, load_date: date
) -> int:
    """Append new members from staged rows with consecutive surrogate keys, and return the number added."""
    members = changes.base.read(dimension.table)
    changes.relies_on(dimension.table)
    max_key = members.agg(F.max(dimension.key)).first()[0] or 0
    new_members = find_new_members(sales, members, dimension)
    with numbered(new_members, ["first_seen"], dimension.key, first=max_key + 1) as (
        keyed_df,
        count,
    ):
        if count:
            dated_df = keyed_df.withColumns(
                {"created_date": lit(load_date), "updated_date": lit(load_date)}
            )
            changes.append(dimension.table, dated_df)
    return count


def load_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Insert new members from pending sales into one dimension ahead of the load, and return them."""
    with warehouse.transaction() as changes:
        append_new_members(
            changes,
            dimension,
            WarehouseSnapshot(changes.base).pending(),
            datetime.now(UTC).date(),
        )
    return changes.added(dimension.table)


def _build_min_key_lookup(
    members: DataFrame, dimension: Dimension, join_key: str
) -> Lookup:
    lookup_col = col(dimension.lookup)
    candidates = members.filter(lookup_col.isNotNull()).groupBy(
        lookup_col.alias(join_key)
    )
    return Lookup(candidates.agg(F.min(dimension.key).alias(dimension.key)), [join_key])
