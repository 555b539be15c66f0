"""Verify near-duplicate candidates: filter by MinHash signature, then compare the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, xxhash64

from tillstar.functions.columns import union_all
from tillstar.llm.arrays import find_run_starts
from tillstar.llm.minhash import MinHash
from tillstar.llm.tables import Materialiser, bloom_prefilter
from tillstar.llm.tasks import map_groups, map_batches
from tillstar.operators.joins import Lookup, join_lookups

# A neighbourhood is high-load if its loose members fill more than this fraction of a tile. Affects performance only.
_HIGH_LOAD_THRESHOLD = 0.25
_ROUNDING_TOLERANCE = 1e-5
_SHINGLE_SCHEMA = (
    "doc_id bigint, owner bigint, size bigint, last bigint, shingle bigint"
)
_CELL_MEMBERS_SCHEMA = "cell string, doc_id bigint, component bigint, signature binary"


@dataclass(frozen=True)
class DocumentComparator:
    """Compares documents using ``signatures`` and ``texts``, both keyed by ``doc_id``."""

    minhash: MinHash
    signatures: DataFrame
    texts: DataFrame
    store: Materialiser

    def links(self, cells_df: DataFrame) -> DataFrame:
        """Return verified spanning edges for each ``cell``, given its members' ``doc_id`` and ``component``."""
        with_signatures_df = _join_documents(self.store(cells_df), self.signatures)
        candidates_df = self.store(
            map_groups(
                with_signatures_df,
                "cell",
                partial(_filter_candidate_members, self.minhash),
                _CELL_MEMBERS_SCHEMA,
            )
        )
        with_texts_df = _join_documents(candidates_df, self.texts)
        return map_groups(
            with_texts_df,
            "cell",
            partial(_find_spanning_edges, self.minhash),
            "a bigint, b bigint",
        )

    def with_activity(self, members_df: DataFrame) -> DataFrame:
        """Flag a small set of members as ``active`` so that every missing edge has at least one active endpoint.

        The ``loose`` members (those outside their centre's component) would suffice. However, two sets can reach a
        threshold t only if their novelty scores sum to at most (1 - t) / t, so one must have low novelty: at most half
        that bound. In high-load neighbourhoods it is therefore enough to flag the low-novelty loose members, plus
        either the remaining loose members or the remaining low-novelty members.
        """
        is_loose = col("loose")
        load = col("load")
        novelty = col("novelty")
        loads_df = (
            members_df.filter(is_loose)
            .groupBy("centre")
            .agg((F.sum(load) > _HIGH_LOAD_THRESHOLD).alias("crowded"))
        )
        high_load_centres_df = self.store(loads_df.filter("crowded"))
        if high_load_centres_df.isEmpty():
            return members_df.withColumn("active", is_loose)
        flagged_df = self.store(
            join_lookups(
                members_df,
                Lookup(high_load_centres_df, ["centre"]),
                spread_by=["doc_id"],
            )
        )
        max_novelty = (
            1 - self.minhash.threshold
        ) / self.minhash.threshold + _ROUNDING_TOLERANCE
        high_load_df = flagged_df.filter("crowded")
        candidates_df = self._novelties(
            high_load_df.select("doc_id").distinct()
        ).filter(novelty <= max_novelty)
        high_load_df = self.store(high_load_df.join(candidates_df, "doc_id"))
        is_low_novelty = novelty <= max_novelty / 2

        load_difference = F.sum(
            when(is_loose & ~is_low_novelty, load).when(
                is_low_novelty & ~is_loose, -load
            )
        )
        strategies_df = self.store(
            high_load_df.groupBy("centre").agg(
                (load_difference > 0).alias("by_novelty")
            )
        )
        with_strategy_df = join_lookups(
            high_load_df, Lookup(strategies_df, ["centre"]), spread_by=["doc_id"]
        )
        combined_df = union_all(
            [flagged_df.filter(col("crowded").isNull()), with_strategy_df]
        )
        return self.store(
            combined_df.withColumn(
                "active", when(col("by_novelty"), is_low_novelty).otherwise(is_loose)
            )
        )

    def _novelties(self, ids: DataFrame) -> DataFrame:
        """Compute each id's ``novelty``: the ratio of its unique shingles to those shared with the other given texts."""
        texts_df = bloom_prefilter(self.texts, ids, "doc_id").join(
            ids, "doc_id", "semi"
        )
        with_owner_df = texts_df.withColumn("owner", xxhash64("doc_id", "text"))
        shingles_df = map_batches(
            with_owner_df, partial(_explode_shingles, self.minhash), _SHINGLE_SCHEMA
        )
        owner_aggs = [F.min(name).alias(name) for name in ("doc_id", "owner", "size")]
        unique_shingles_df = (
            shingles_df.groupBy("shingle")
            .agg(*owner_aggs, F.max("last").alias("last"))
            .filter("owner = last")
        )
        unique_count = col("count") - 1
        novelty = coalesce(
            try_divide(unique_count, col("size") - unique_count), lit(float("inf"))
        )
        return (
            unique_shingles_df.groupBy("doc_id", "owner", "size")
            .count()
            .groupBy("doc_id")
            .agg(F.min(novelty).alias("novelty"))
        )


def _explode_shingles(
    minhash: MinHash, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct shingle in the batch, with its minimum (``owner``) and maximum (``last``) owner hash.

    The owner hash is added as a sentinel shingle so that every text has at least one unique shingle.
    """
    texts = texts.sort_by("owner")
    shingle_sets = [
        minhash.shingles(text).view(np.int64) for text in texts["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    row_indexes = np.arange(len(shingle_sets))
    shingles = np.concatenate([*shingle_sets, texts["owner"].to_numpy()])
    owner_indexes = np.append(np.repeat(row_indexes, sizes), row_indexes)
    order = np.argsort(shingles, kind="stable")
    run_starts = find_run_starts(shingles[order])
    rows = (
        texts.select(["doc_id", "owner"])
        .append_column("size", pa.array(sizes))
        .take(owner_indexes[order[run_starts]])
    )
    last_owners = texts["owner"].take(
        np.maximum.reduceat(owner_indexes[order], run_starts)
    )
    yield rows.append_column("last", last_owners).append_column(
        "shingle", pa.array(shingles[order[run_starts]])
    )


def _join_documents(cells_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join document columns onto the cells. Most documents are in no cell, so prefilter to avoid shuffling them."""
    lookup = Lookup(bloom_prefilter(documents, cells_df, "doc_id"), ["doc_id"], "inner")
    return join_lookups(cells_df, lookup, spread_by=["cell"])


def _filter_candidate_members(minhash: MinHash, cell: list[tuple]) -> Iterator[tuple]:
    """Yield the members whose signature is similar to that of a member in another component."""
    _, _, components, signatures = zip(*cell)
    components = np.array(components)
    signatures = minhash.unpack(signatures)
    for index, member in enumerate(cell):
        if len(_find_candidate_matches(minhash, signatures, components, index)):
            yield member


def _find_candidate_matches(
    minhash: MinHash, signatures: np.ndarray, components: np.ndarray, index: int
) -> np.ndarray:
    is_similar = minhash.estimate(signatures, index) >= minhash.least_estimate
    return np.flatnonzero(is_similar & (components != components[index]))


def _find_spanning_edges(
    minhash: MinHash, cell: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield one edge per merge of two components. Members that are already connected are not compared."""
    _, ids, components, signatures, texts = zip(*cell)
    components = np.array(components)
    signatures = minhash.unpack(signatures)
    shingle_sets = [minhash.shingles(text) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_sets, shingle_mask = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(
        len(vocabulary), bool
    )

    for index, doc_shingles in enumerate(shingle_sets):
        candidates = _find_candidate_matches(minhash, signatures, components, index)
        candidates = candidates[(candidates > index) & (sizes[candidates] > 0)]
        if not len(candidates):
            continue
        shingle_mask[doc_shingles] = True
        is_shared = shingle_mask[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        shingle_mask[doc_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for candidate in candidates[
            minhash.confirms(intersection_sizes, sizes[candidates] + len(doc_shingles))
        ]:
            if components[candidate] != components[index]:
                components[components == components[candidate]] = components[index]
                yield ids[index], ids[candidate]
