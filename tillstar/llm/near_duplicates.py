"""Cluster near-duplicate documents without enumerating every pair in a cluster.

Documents that share an LSH bucket are candidates. Their packed signatures give a similarity estimate, and only when
that is high enough are the texts fetched and their full shingle sets compared.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that one proceeds.
2. Each bucket has a centre: the member with the largest total bucket size across all bands (``company``), which tends
   to be the text that the others were copied from. The buckets that share a centre form its neighbourhood.
3. Every document is compared with its best centre and a few others assigned to that centre. This connects a cluster
   of any size at linear cost.
4. Where many members of a neighbourhood are still outside the centre's component (``loose``), as with pages generated
   from one template, those with too many unique shingles to reach the threshold are not compared with each other.
   This pruning is exact and also linear.
5. Neighbourhoods that still span several components are partitioned into tiles of bounded size, and each pair of tiles
   that could add an edge is compared in its own task. No candidate is skipped, however large its bucket.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.comparison import DocumentComparator
from tillstar.llm.minhash import SKETCH_SCHEMA, MinHash
from tillstar.llm.tables import (
    Materialiser,
    left_join_as_struct,
    distinct_texts,
    bigint_id,
    text_bytes,
    working_tables,
)
from tillstar.llm.tasks import with_computed_columns
from tillstar.operators.components import connected_components
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.sources.scratch import materialize

# Approximate tile capacity in shingles. Each document counts as at least 1 / DOCUMENTS_PER_TILE of that capacity.
SHINGLES_PER_TILE = 500_000
DOCUMENTS_PER_TILE = 1000

# Target fraction of tile capacity for small cells and tiles.
_MIN_FILL_RATIO = 0.1


def near_duplicate_groups(
    docs_df: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the
    smallest id in the connected component, and that document is kept. Texts are never truncated.

    Null texts and texts without words are never linked. Rows that share an id are treated as one document with the
    edges of all its texts. Rows with a null id are never linked and always kept.
    """
    texts_df = docs_df.select(bigint_id(), text_bytes().alias("text"))
    with working_tables(docs_df.sparkSession) as store:
        sketches_df = store(
            with_computed_columns(
                texts_df, partial(map, minhash.sketch), SKETCH_SCHEMA, col("text")
            ).drop("text")
        )
        unique_sketches_df, duplicate_edges_df = _deduplicate_shingle_sets(
            sketches_df.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0)),
            store,
        )
        members_df = _build_neighbourhoods(unique_sketches_df, store)
        comparator = DocumentComparator(
            minhash,
            unique_sketches_df.select("doc_id", "signature"),
            distinct_texts(docs_df, store),
            store,
        )

        labels = connected_components(
            duplicate_edges_df.union(
                comparator.links(_build_best_centre_cells(members_df, store))
            )
        )
        members_df = comparator.with_activity(
            store(_with_component_labels(members_df, labels))
        )
        new_edges_df = store(
            comparator.links(_build_unresolved_cells(members_df, store))
        )
        if not new_edges_df.isEmpty():
            labels = connected_components(labels.union(new_edges_df))

        min_ids_df = store(
            labels.groupBy("component").agg(F.min("node").alias("lowest"))
        )
        components_df = join_lookups(
            labels, Lookup(min_ids_df, ["component"]), spread_by=["node"]
        )
        groups_df = sketches_df.join(
            components_df, col("doc_id") == col("node"), "left"
        )
        groups_df = groups_df.select(
            "doc_id", "n_shingles", coalesce("lowest", "doc_id").alias("component_id")
        )
        return materialize(
            groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the full rows kept by ``near_duplicate_groups``. For duplicate ids, keep the row whose text sorts first."""
    dropped_ids_df = (
        near_duplicate_groups(docs_df, minhash).filter(~col("kept")).select("doc_id")
    )
    has_id = col("doc_id").isNotNull()
    joined_df, temp_col = left_join_as_struct(
        docs_df.filter(has_id), dropped_ids_df.distinct(), {"doc_id": bigint_id()}
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    deduplicated_df = (
        joined_df.filter(col(temp_col).isNull())
        .withColumn(temp_col, row_number)
        .filter(col(temp_col) == 1)
    )
    return deduplicated_df.drop(temp_col).union(docs_df.filter(~has_id))


def _deduplicate_shingle_sets(
    sketches_df: DataFrame, store: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, with its smallest id, and the edges linking duplicates to that id."""
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    ]
    id_aggs = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    unique_sketches_df = store(
        sketches_df.groupBy("digest").agg(*id_aggs, *sketch_aggs)
    )
    duplicated_sets_df = unique_sketches_df.filter(col("doc_id") < col("last")).select(
        "digest", col("doc_id").alias("first")
    )
    edges_df = join_lookups(
        sketches_df.select("digest", "doc_id"),
        Lookup(duplicated_sets_df, ["digest"], "inner"),
        spread_by=["doc_id"],
    )
    return unique_sketches_df, edges_df.drop("digest")


def _build_neighbourhoods(sketches_df: DataFrame, store: Materialiser) -> DataFrame:
    """Return one row per ``centre`` and member, with the centre's ``company`` score and the member's tile ``load``."""
    load = greatest(col("n_shingles") / SHINGLES_PER_TILE, lit(1 / DOCUMENTS_PER_TILE))
    buckets_df = sketches_df.select(
        "doc_id",
        least(load, lit(1.0)).alias("load"),
        explode("buckets").alias("bucket"),
    )
    bucket_sizes_df = store(
        buckets_df.groupBy("bucket").count().filter(col("count") > 1)
    )
    candidates_df = join_lookups(
        buckets_df, Lookup(bucket_sizes_df, ["bucket"], "inner"), spread_by=["doc_id"]
    )
    candidates_df = store(
        candidates_df.withColumn(
            "company", F.sum("count").over(Window.partitionBy("doc_id"))
        )
    )

    centres_df = store(
        candidates_df.groupBy("bucket").agg(
            _best_centre("doc_id"), F.max("company").alias("company")
        )
    )
    members_df = join_lookups(
        candidates_df.drop("company"),
        Lookup(centres_df, ["bucket"], "inner"),
        spread_by=["doc_id"],
    )
    return store(
        members_df.groupBy("centre", "company", "doc_id").agg(
            F.max("load").alias("load")
        )
    )


def _best_centre(candidate_col: str) -> Column:
    """Select the candidate with the highest ``company`` score. Ties go to the smallest id, the likeliest original."""
    return min_by(candidate_col, struct(-col("company"), candidate_col)).alias("centre")


def _build_best_centre_cells(members_df: DataFrame, store: Materialiser) -> DataFrame:
    """Assign each document to one small cell with its best centre and some other documents that share that centre."""
    best_centres_df = members_df.groupBy("doc_id").agg(
        _best_centre("centre"), F.max("load").alias("load")
    )
    non_centres_df = store(best_centres_df.filter(col("doc_id") != col("centre")))
    cell_counts_df = store(
        non_centres_df.groupBy("centre").agg(
            ceil(F.sum("load") / _MIN_FILL_RATIO).alias("cells")
        )
    )
    assignments_df = join_lookups(
        non_centres_df, Lookup(cell_counts_df, ["centre"]), spread_by=["doc_id"]
    )
    assignments_df = assignments_df.select(
        "centre", "doc_id", pmod(xxhash64("doc_id"), "cells").alias("number")
    )
    replicated_centres_df = cell_counts_df.select(
        "centre", "centre", explode(sequence(lit(0), col("cells") - 1))
    )
    cell = array("centre", "number").cast("string").alias("cell")
    return assignments_df.union(replicated_centres_df).select(
        cell, "doc_id", col("doc_id").alias("component")
    )


def _with_component_labels(members_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each member's ``component`` and a ``loose`` flag for members outside their centre's component."""
    label_lookups = [
        Lookup(labels.toDF(join_key, f"{join_key}_label"), [join_key])
        for join_key in ("doc_id", "centre")
    ]
    component = coalesce("doc_id_label", "doc_id").alias("component")
    is_loose = (component != coalesce("centre_label", "centre")).alias("loose")
    labelled_df = join_lookups(
        members_df, *label_lookups, spread_by=["doc_id", "centre"]
    )
    return labelled_df.select("centre", "doc_id", "load", component, is_loose)


def _build_unresolved_cells(members_df: DataFrame, store: Materialiser) -> DataFrame:
    """Build a cell for each pair of tiles in a neighbourhood where at least one tile holds ``active`` members.

    Active tiles are numbered first. At least one passive tile follows, possibly empty, so every tile is in some cell.
    """
    is_active = col("active")
    active_tiles = col("active_tiles")
    passive_tiles = col("passive_tiles")
    active_load, passive_load = (
        F.sum(when(condition, col("load"))) for condition in (is_active, ~is_active)
    )
    # A small active set is cheap to replicate, so in that case the passive members are split into more, smaller tiles.
    fill_ratio = least(greatest(active_load, lit(_MIN_FILL_RATIO)), lit(1.0))
    tile_counts_df = members_df.groupBy("centre").agg(
        ceil(active_load).alias("active_tiles"),
        coalesce(ceil(passive_load / fill_ratio), lit(1)).alias("passive_tiles"),
    )
    unresolved_lookup = Lookup(
        store(tile_counts_df.filter(active_tiles.isNotNull())), ["centre"], "inner"
    )
    doc_hash = xxhash64("doc_id")
    tile = when(is_active, pmod(doc_hash, active_tiles)).otherwise(
        active_tiles + pmod(doc_hash, passive_tiles)
    )
    partner_tiles = sequence(
        lit(0), active_tiles + when(is_active, passive_tiles).otherwise(0) - 1
    )
    tiled_df = join_lookups(
        members_df, unresolved_lookup, spread_by=["doc_id"]
    ).withColumn("partner", explode(partner_tiles))
    cell = array("centre", least(tile, "partner"), greatest(tile, "partner")).cast(
        "string"
    )
    return tiled_df.filter(tile != col("partner")).select(
        cell.alias("cell"), "doc_id", "component"
    )
