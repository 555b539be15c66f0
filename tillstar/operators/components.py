"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-ordered node among itself and its neighbours, until no edges remain.
With a hash-based ordering this removes a constant fraction of the nodes regardless of graph topology, so a chain of
any length takes a logarithmic number of iterations, each on less data than the last (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tillstar.functions.columns import explode_structs, record
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.sources.scratch import materialize

# Two iterations with the same ordering contract a star graph of any size: the centre merges into the
# lowest-ordered node first, then the leaves do.
_STEPS_PER_ORDERING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` has two bigint columns. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    leader_maps: list[DataFrame] = []
    remaining = _deduplicate_edges(edges)
    while not remaining.isEmpty():
        leader_maps.append(
            _choose_leaders(remaining, seed=len(leader_maps) // _STEPS_PER_ORDERING)
        )
        lookups = [
            Lookup(leader_maps[-1].toDF(endpoint, f"leader_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        remaining = _deduplicate_edges(
            join_lookups(remaining, *lookups, spread_by=["a", "b"]).drop("a", "b")
        )

    labels = (leader_maps.pop() if leader_maps else remaining).toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = join_lookups(
            leaders,
            Lookup(labels.toDF("leader", "component"), ["leader"]),
            spread_by=["node"],
        )
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return materialize(
        valid_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``, the lowest-ordered node among itself and its neighbours.

    Seed 0 orders by node id instead of by hash, since callers tend to link a group to its lowest node.
    """
    endpoints = (col("a"), col("b"))
    choices = edges.select(
        explode_structs(
            record(node=src, choice=dst) for src in endpoints for dst in endpoints
        )
    )
    leader = (
        min_by("choice", xxhash64(lit(seed), "choice")) if seed else F.min("choice")
    )
    return materialize(choices.groupBy("node").agg(leader.alias("leader")))
