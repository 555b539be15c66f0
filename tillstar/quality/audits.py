"""Audits of constraints that the star schema declares or assumes but loads do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillstar.functions.columns import explode_structs, record
from tillstar.operators.joins import Lookup, materialize_with_stats
from tillstar.warehouse.dimensions import Dimension, join_dimensions


def find_foreign_key_violations(
    facts: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per fact and foreign key that is ``missing`` (null) or ``unmatched``.

    These facts drop out of reports that join on that key. Only distinct keys are joined to the dimensions.
    Usually few are unmatched, in which case the fact rows are not shuffled.
    """
    dimensions = {
        "customer_id": customers,
        "product_id": products,
        "date_key": calendar,
    }
    key_checks = (
        record(
            key_column=key,
            key_value=col(key).cast("bigint"),
            problem=when(col(key).isNull(), "missing").when(
                col(f"{key}_unmatched"), "unmatched"
            ),
        )
        for key in dimensions
    )
    return (
        join_dimensions(
            facts,
            *[
                _build_unmatched_key_lookup(facts, dim_df, key)
                for key, dim_df in dimensions.items()
            ],
        )
        .select("sale_id", explode_structs(key_checks), "total_amount")
        .filter(col("problem").isNotNull())
    )


def find_amount_mismatches(staging: DataFrame) -> DataFrame:
    """Return staging rows whose amount differs from quantity times unit price by a cent or more."""
    expected = col("quantity").cast("decimal(19,0)") * col("unit_price")
    return staging.filter(col("total_amount") != expected).select(
        "id",
        "quantity",
        "unit_price",
        "total_amount",
        expected.alias("expected_amount"),
        (col("total_amount") - expected).alias("difference"),
    )


def find_ambiguous_lookups(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return lookup values that match multiple dimension members, with the ``chosen_id`` that loads resolve them to.

    A ``variant_count`` of 1 means the members are duplicates across all identity columns.
    """
    return (
        dim_df.filter(col(dimension.lookup).isNotNull())
        .groupBy(*dimension.identity)
        .agg(F.min(dimension.key).alias("first_id"), count("*").alias("copies"))
        .groupBy(col(dimension.lookup).alias("lookup_value"))
        .agg(
            F.min("first_id").alias("chosen_id"),
            F.sum("copies").alias("member_count"),
            count("*").alias("variant_count"),
        )
        .filter(col("member_count") > 1)
        .withColumn("table_name", lit(dimension.table))
        .select(
            "table_name", "chosen_id", "lookup_value", "member_count", "variant_count"
        )
    )


def _build_unmatched_key_lookup(
    facts: DataFrame, dim_df: DataFrame, key: str
) -> Lookup:
    unmatched = facts.select(key).distinct().join(dim_df, key, "anti")
    return Lookup(
        materialize_with_stats(unmatched).withColumn(f"{key}_unmatched", lit(True)),
        [key],
    )
