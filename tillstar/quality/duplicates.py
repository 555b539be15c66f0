"""Detect potential duplicate sales in staging. Duplicates load normally unless they are quarantined first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    min_by,
    struct,
    xxhash64,
)

from tillstar.operators.joins import (
    Lookup,
    fits_broadcast,
    join_lookups,
    materialize_with_stats,
    prefilter_by_keys,
)
from tillstar.schemas import SALES_COLUMNS, STAGING
from tillstar.warehouse.staging import LAST_STAGING_ID, last_staging_id
from tillstar.warehouse.tables import (
    WarehouseSnapshot,
    Warehouse,
    is_pending,
    replace_pending,
)

# Rows that match on these columns are potential duplicates. The comparison uses raw strings and is null-safe.
DEDUP_KEY = ("customer_email", "product_name", "sale_date")
HELD_SALES = "held_sales"


def find_duplicate_groups(staging: DataFrame) -> DataFrame:
    """Return one row per group of potential duplicates, with its id range and counts. Supports streaming input."""
    groups = staging.groupBy(*DEDUP_KEY).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("row_count"),
        count_if(is_pending()).alias("pending_count"),
    )
    return groups.filter(col("row_count") > 1).select(
        "first_id", "last_id", *DEDUP_KEY, "row_count", "pending_count"
    )


def find_duplicate_sales(
    pending: DataFrame, staging: DataFrame, by_feed: bool = False
) -> DataFrame:
    """Return pending rows that duplicate an earlier staging row, with the earliest row's id as ``original_id``.

    Rows are ordered by ``id``, or by ``feed_seq`` (nulls first) and then ``id`` if ``by_feed`` is set.
    ``same_values`` indicates whether the duplicate also matches the original on the other sales columns.
    """
    candidates = get_duplicate_candidates(pending, staging)
    original_id = min_by("id", struct("feed_seq", "id")) if by_feed else F.min("id")
    groups = (
        candidates.groupBy(*DEDUP_KEY)
        .agg(
            original_id.alias("original_id"),
            ((count("*") > 1) & bool_or(is_pending())).alias("contested"),
        )
        .filter("contested")
    )
    # Join the values back afterwards: aggregating string columns would force a sort-based aggregation.
    values = struct(*[name for name in SALES_COLUMNS if name not in DEDUP_KEY])
    values_by_id = candidates.select(
        col("id").alias("original_id"), values.alias("original_values")
    )
    originals = materialize_with_stats(groups).join(values_by_id, "original_id")
    lookup = Lookup(
        materialize_with_stats(originals), DEDUP_KEY, "inner", nulls_match=True
    )
    return (
        join_lookups(pending, lookup, spread_by=["id"])
        .filter(col("id") != col("original_id"))
        .select(
            *pending.columns,
            "original_id",
            (values == col("original_values")).alias("same_values"),
        )
    )


def get_duplicate_candidates(pending: DataFrame, staging: DataFrame) -> DataFrame:
    """Return staging rows that may share a deduplication key with a pending row.

    Keys are broadcast as 8-byte hashes so staging is filtered during the scan. All rows are returned if staging
    is small enough to broadcast or the pending key set is too large to broadcast.
    """
    if fits_broadcast(staging):
        return staging
    key_hash = xxhash64(*DEDUP_KEY).alias("group")
    pending_hashes = materialize_with_stats(pending.select(key_hash).distinct())
    return prefilter_by_keys(
        staging.select("*", key_hash), pending_hashes, ["group"]
    ).drop("group")


def quarantine_duplicates(warehouse: Warehouse, by_feed: bool = False) -> DataFrame:
    """Move the rows found by ``find_duplicate_sales`` from staging to ``held_sales`` and return them."""
    with warehouse.transaction() as txn:
        snapshot = WarehouseSnapshot(txn.base)
        txn.append(
            HELD_SALES,
            find_duplicate_sales(
                snapshot.pending(), snapshot.with_lineage(STAGING), by_feed
            ),
        )
        quarantined = txn.added(HELD_SALES)
        replace_pending(txn, snapshot.pending().join(quarantined, "id", "anti"))
        # Quarantined rows keep their ids, so record the high-water mark to prevent reuse.
        txn.mark(LAST_STAGING_ID, last_staging_id(txn.base))
    return quarantined


def release_held_sales(warehouse: Warehouse, ids: DataFrame | None = None) -> None:
    """Move quarantined rows confirmed as real sales back to staging: those in ``ids``, or all if it is None.

    Load them before quarantining duplicates again, or they will be flagged a second time.
    """
    with warehouse.transaction() as txn:
        quarantined = txn.base.read(HELD_SALES)
        if ids is None:
            txn.append(STAGING, quarantined)
            txn.drop(HELD_SALES, txn.base.folders[HELD_SALES])
        else:
            txn.append(
                STAGING, quarantined.join(ids.select("id").distinct(), "id", "semi")
            )
            txn.replace(
                HELD_SALES, quarantined.join(ids.select("id").distinct(), "id", "anti")
            )
