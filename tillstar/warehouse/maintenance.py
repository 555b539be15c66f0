"""Periodic dimension deduplication and small file compaction. Neither changes the sales summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillstar.functions.columns import union_with_label
from tillstar.operators.joins import Lookup, join_lookups, materialize_with_stats
from tillstar.schemas import CUSTOMERS, FACTS, JOBS, PRODUCTS, STAGING
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.scratch import materialize
from tillstar.sources.store import Transaction, written_by
from tillstar.warehouse.dimensions import CUSTOMER, PRODUCT, Dimension, join_dimensions
from tillstar.warehouse.tables import STAGING_ARCHIVE, Warehouse

SMALL_FOLDER_THRESHOLD_BYTES = 128 * 2**20


def find_duplicate_members(
    members: DataFrame, facts: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each duplicate's key (``removed_id``), lowest matching key (``kept_id``) and ``facts_moved`` count."""
    key = col(dimension.key)
    canonical_keys = (
        members.groupBy(*dimension.identity)
        .agg(F.min(key).alias("kept_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    lookup = Lookup(
        materialize_with_stats(canonical_keys),
        dimension.identity,
        "inner",
        nulls_match=True,
    )
    duplicates = join_lookups(members, lookup, spread_by=[dimension.key]).filter(
        key != col("kept_id")
    )
    return duplicates.join(facts.groupBy(key).count(), dimension.key, "left").select(
        key.alias("removed_id"),
        "kept_id",
        coalesce("count", lit(0)).alias("facts_moved"),
    )


def compact_dimensions(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the dimensions and remap fact foreign keys to the canonical members, in one commit.

    Returns the ``find_duplicate_members`` results for both dimensions, labelled by ``table_name``. Tables that
    need no changes are not rewritten.
    """
    spark = warehouse.spark
    dimensions = (CUSTOMER, PRODUCT)
    with warehouse.transaction() as changes:
        results = run_concurrently(
            spark,
            *[
                partial(_materialize_duplicate_members, changes, dimension)
                for dimension in dimensions
            ],
        )
        duplicates = dict(zip(dimensions, results))
        removal_tasks = [
            partial(
                _remove_duplicate_members, changes, dimension, duplicates[dimension]
            )
            for dimension in dimensions
        ]
        run_concurrently(
            spark, partial(_remap_fact_keys, changes, duplicates), *removal_tasks
        )
    return union_with_label(
        "table_name", {dimension.table: df for dimension, df in duplicates.items()}
    )


def compact_small_folders(
    warehouse: Warehouse, threshold_bytes: int = SMALL_FOLDER_THRESHOLD_BYTES
) -> dict[str, int]:
    """Compact the small folders left by frequent jobs into one per table, and return the number merged per table.

    Run this between loads: a load in progress fails with a conflict if the folders it is processing are compacted.
    """
    store, merged_counts = warehouse.store, {}
    with warehouse.transaction() as changes:
        for table in (STAGING, STAGING_ARCHIVE, CUSTOMERS, PRODUCTS, FACTS, JOBS):
            managed_folders = (
                folder for folder in changes.base.folders[table] if written_by(folder)
            )
            folders = [
                folder
                for folder in managed_folders
                if files.size_in_bytes(store.spark, store.path(folder))
                < threshold_bytes
            ]
            if len(folders) > 1:
                changes.append(
                    table, changes.base.read(table, folders).hint("rebalance")
                )
                changes.drop(table, folders)
                merged_counts[table] = len(folders)
    return merged_counts


def _materialize_duplicate_members(
    changes: Transaction, dimension: Dimension
) -> DataFrame:
    return materialize(
        find_duplicate_members(
            changes.base.read(dimension.table), changes.base.read(FACTS), dimension
        )
    )


def _remove_duplicate_members(
    changes: Transaction, dimension: Dimension, copies: DataFrame
) -> None:
    if not copies.isEmpty():
        removed_keys = copies.select(col("removed_id").alias(dimension.key))
        changes.relies_on(FACTS)
        changes.replace(
            dimension.table,
            changes.base.read(dimension.table).join(
                removed_keys, dimension.key, "anti"
            ),
        )


def _remap_fact_keys(changes: Transaction, copies: dict[Dimension, DataFrame]) -> None:
    """Remap foreign keys to the canonical members, rewriting only the fact files that reference a duplicate."""
    canonical_columns = {dimension.key: f"kept_{dimension.key}" for dimension in copies}
    lookups = [
        _build_key_remap_lookup(df, dimension.key, canonical_columns[dimension.key])
        for dimension, df in copies.items()
    ]
    needs_remap = coalesce(*canonical_columns.values()).isNotNull()
    affected_df = changes.take_out_files(
        FACTS, lambda facts: join_dimensions(facts, *lookups).filter(needs_remap)
    )
    if affected_df is not None:
        new_keys = {
            key: coalesce(canonical_key, key)
            for key, canonical_key in canonical_columns.items()
        }
        changes.append(
            FACTS, join_dimensions(affected_df, *lookups).withColumns(new_keys)
        )


def _build_key_remap_lookup(copies: DataFrame, key: str, canonical_key: str) -> Lookup:
    key_mapping = copies.filter(col("facts_moved") > 0).select("removed_id", "kept_id")
    return Lookup(materialize_with_stats(key_mapping.toDF(key, canonical_key)), [key])
