from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import read_parquet_rows, table, with_conflicting_columns
from tests.support import assert_rows_equal, recorded_writes, rows
from tillstar.llm import queries
from tillstar.llm.neighbours import build_index, nearest_neighbours, compute_recall
from tillstar.llm.vantage_tree import VantageTree

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(ids, vectors, query_ids, k):
    ids, vectors = np.array(ids), np.array(vectors, float)
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k = [
            idx for idx in np.lexsort([ids, -scores])[: k + 1] if ids[idx] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        )


def test_factor_one_is_exact_and_larger_factors_prune_more():
    rng = np.random.default_rng(0)
    ids = np.arange(8000)
    vectors = rng.normal(size=(40, 8))[ids % 40] + rng.normal(size=(8000, 8)) / 2
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    tree = VantageTree.from_bytes(VantageTree.build(ids, vectors, 16).to_bytes())
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            ids, vectors, range(200), 10
        )
    }
    results = [
        tree.search(ids[:200], vectors[:200], 10, factor) for factor in (1, 1.5, 5)
    ]
    recalls = [
        np.mean([vec_id in result.ids[query_id] for query_id, vec_id in exact])
        for result in results
    ]
    scan_fractions = [result.compared / (200 * 8000) for result in results]
    assert 1 == recalls[0] >= recalls[1] > 0.97 > recalls[2]
    assert 0.5 > scan_fractions[0] > scan_fractions[1] > scan_fractions[2]


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize(
    ("spread", "outlier"),
    [(0, 1.5), (0, 3), (0, 1e3), (0, 1e30), (0.1, 1), (0.5, 1), (1, 1)],
)
def test_recall_is_independent_of_vector_norms(dimensions, spread, outlier):
    rng = np.random.default_rng(2)
    ids = np.arange(4000)
    vectors = (
        rng.normal(size=(30, dimensions))[ids % 30]
        + rng.normal(size=(4000, dimensions)) / 2
    )
    vectors *= (
        rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    vectors[-1] *= outlier
    tree = VantageTree.build(ids, vectors, 256)
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            ids, vectors, range(100), 20
        )
    }
    results = [tree.search(ids[:100], vectors[:100], 20, factor) for factor in (1, 1.5)]
    recalls = [
        np.mean([vec_id in result.ids[query_id] for query_id, vec_id in exact])
        for result in results
    ]
    assert 1 == recalls[0] >= recalls[1] > 0.95


@pytest.mark.parametrize("kind", ["lengths", "ties"])
def test_search_across_shards_and_blocks_matches_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    ids = range(-300, 600)
    vectors = rng.normal(size=(900, 6)) * rng.lognormal(size=(900, 1))
    if kind == "ties":
        vectors = rng.choice([-1.0, 1.0, 2.0], (900, 6))
    vectors[::3] = vectors[0]
    embeddings = table(spark, zip(ids, vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, leaf_size=8, shard_components=1500)
    with recorded_writes() as writes:
        result = nearest_neighbours(
            index,
            embeddings.filter("vec_id % 10 = 0"),
            20,
            factor=1,
            block_components=30,
        )
    join_plans = [plan for _, plan in writes if "Join" in plan]
    assert (index.count(), len(join_plans)) == (4, 3)
    assert_rows_equal(rows(result), brute_force_neighbours(ids, vectors, ids[::10], 20))
    assert not any(
        node in plan for plan in join_plans for node in ("Broadcast", "Cartesian")
    )


def test_recall_on_sample_data(spark, sample_folder):
    ids, vectors = zip(
        *read_parquet_rows(sample_folder, "embeddings", "vec_id", "embedding")
    )
    query_ids = [vec_id for vec_id in ids if vec_id % 20 == 0]
    exact = {
        (row[0], row[2]): row[3]
        for row in brute_force_neighbours(ids, vectors, query_ids, 20)
    }
    actual = {
        (row[0], row[2]): row[3]
        for row in rows(queries.embedding_neighbours(spark, sample_folder))
    }
    assert len(actual) == len(exact)
    assert sum(
        actual.get(pair) == pytest.approx(score, abs=1e-12)
        for pair, score in exact.items()
    ) >= 0.99 * len(exact)


def test_recall_drops_with_large_pruning_factor(spark, sample_folder):
    embeddings = spark.read.parquet(f"{sample_folder}/embeddings.parquet")
    index = build_index(embeddings, leaf_size=8)
    assert (
        compute_recall(index, embeddings, 5, factor=1.5)
        > 0.99
        > 0.8
        > compute_recall(index, embeddings, 5, factor=50)
        > 0
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    max_id = 2**63 - 1
    records = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (2, [-4.0]),
        (max_id, [0.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors, 10), *records], EMBEDDINGS_SCHEMA)
    )
    expected = [
        (1, 1, max_id, 0),
        (1, 2, 2, -3),
        (2, 1, max_id, 0),
        (2, 2, 1, -3),
        (max_id, 1, 1, 0),
        (max_id, 2, 2, 0),
    ]
    for shard_components in (1, 100):
        assert (
            rows(
                nearest_neighbours(
                    build_index(embeddings, 2, shard_components), embeddings, 5
                )
            )
            == expected
        )


def test_empty_and_single_row_tables_return_no_neighbours(spark):
    empty = table(spark, [], EMBEDDINGS_SCHEMA)
    single = table(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    for corpus_df, query_df in [
        (empty, empty),
        (empty, single),
        (single, empty),
        (single, single),
    ]:
        assert nearest_neighbours(build_index(corpus_df), query_df, 3).collect() == []
