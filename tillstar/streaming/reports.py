"""Reports that are incrementally updated from a stream of facts.

Totals are kept in Spark's streaming state and partially aggregated before the shuffle. Dimensions are joined
after aggregation, so a skewed customer or product key is only one row in the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.reports import standard
from tillstar.sources.scratch import temporary_table
from tillstar.sources.store import TableStore
from tillstar.streaming.live_tables import LiveTable
from tillstar.streaming.runner import Schedule

MONTHLY_SALES = LiveTable("monthly_sales", keys=("year", "month"))
CUSTOMER_SPEND = LiveTable("customer_spend", keys=("customer_id",))
PRODUCT_REVENUE = LiveTable("product_revenue", keys=("product_id",))
TOP_PRODUCTS = "top_products"

# Called for every micro-batch to pick up dimension rows loaded since the stream started.
DimensionProvider = Callable[[], DataFrame]


def start_monthly_sales_stream(
    facts: DataFrame, calendar: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates ``MONTHLY_SALES``. A late-arriving fact updates the month of its sale."""
    return MONTHLY_SALES.follow(
        standard.monthly_totals(facts, calendar), store, schedule
    )


def start_customer_spend_stream(
    facts: DataFrame,
    get_customers: DimensionProvider,
    store: TableStore,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that updates ``CUSTOMER_SPEND``, upserting only the customers in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(batch_df, store.spark) as updates_df:
            CUSTOMER_SPEND.upsert(
                store, standard.with_customer_details(updates_df, get_customers())
            )

    return schedule.start(standard.customer_totals(facts), upsert_batch, mode="update")


def start_top_products_stream(
    facts: DataFrame,
    get_products: DimensionProvider,
    store: TableStore,
    schedule: Schedule,
    limit: int = standard.TOP_PRODUCTS,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's products into ``PRODUCT_REVENUE`` and publishes ``top_products``.

    Product returns can lower a total, so each batch re-ranks all stored totals, letting a product re-enter the top N.
    """

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(batch_df, store.spark) as updates_df:
            PRODUCT_REVENUE.upsert(
                store, standard.with_product_details(updates_df, get_products())
            )
        with store.transaction() as txn:
            txn.replace(
                TOP_PRODUCTS, standard.top_products(PRODUCT_REVENUE.read(store), limit)
            )

    return schedule.start(standard.product_totals(facts), publish_batch, mode="update")
