"""Identity resolution for customer records that may belong to the same buyer or household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, nullif, trim

from tillstar.operators.components import connected_components
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.sources.scratch import materialize


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by a shared name or email.

    Returns each customer's ``cluster_id`` (the lowest customer id in the cluster) and ``cluster_size``.

    Matching ignores case and surrounding spaces, and empty values never match. To avoid pairwise comparison, each
    customer adds one edge, from the lowest id with its name to the lowest id with its email. The edge count
    therefore never exceeds the customer count, even if a third of them share an email.
    """
    identifiers = customers.select(
        "customer_id",
        _normalise_identifier("customer_name").alias("name"),
        _normalise_identifier("email").alias("email"),
    )
    min_id_lookups = [
        _build_min_id_lookup(identifiers, col_name) for col_name in ("name", "email")
    ]
    with_min_ids = join_lookups(identifiers, *min_id_lookups, spread_by=["customer_id"])
    node = coalesce("first_with_name", "first_with_email", "customer_id")
    edges = materialize(
        with_min_ids.select("customer_id", node.alias("node"), "first_with_email")
    )

    components = Lookup(connected_components(edges.drop("customer_id")), ["node"])
    labelled = materialize(
        join_lookups(edges, components, spread_by=["customer_id"]).select(
            "customer_id", coalesce("component", "node").alias("component")
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_lookups(
        labelled, Lookup(clusters, ["component"]), spread_by=["customer_id"]
    ).drop("component")


def _normalise_identifier(col_name: str) -> Column:
    return nullif(lower(trim(col_name)), lit(""))


def _build_min_id_lookup(identifiers: DataFrame, col_name: str) -> Lookup:
    grouped = identifiers.filter(col(col_name).isNotNull()).groupBy(col_name)
    return Lookup(
        grouped.agg(F.min("customer_id").alias(f"first_with_{col_name}")), [col_name]
    )
