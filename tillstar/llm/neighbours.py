"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so neither dense regions nor heavily duplicated vectors cause skew.
Queries are packed into blocks, each block searches every tree, and the top results across shards are kept. Blocks run
in batches sized to fill the cluster, so disk usage stays at a few times the index size regardless of the query count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from tillstar.functions.columns import is_finite
from tillstar.llm.arrays import enumerate_runs
from tillstar.llm.tables import bigint_id, working_tables
from tillstar.llm.tasks import map_batches, prepare_workers
from tillstar.llm.vantage_tree import VantageTree, serialize_arrays, unpack
from tillstar.sources.scratch import materialize, scratch_path

# Shard and block sizes are measured in vector components, at eight bytes each.
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 19
SEARCHES_PER_PARTITION = 4

_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def build_index(
    embeddings_df: DataFrame,
    leaf_size: int = 256,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Build one ``tree`` row per shard from ``vec_id`` and ``embedding``. Save it as Parquet to reuse across searches.

    Rows are skipped if their id is null, or their vector is null, empty or zero or has a null or non-finite component.
    """
    if leaf_size < 2:
        raise ValueError("a leaf must hold at least two vectors")

    def build_tree(ids: np.ndarray, vectors: np.ndarray) -> bytes:
        return VantageTree.build(ids, vectors, leaf_size).to_bytes()

    return _pack_vectors(embeddings_df, shard_components, build_tree)[0].toDF(
        "shard", "tree"
    )


def nearest_neighbours(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    factor: float = 1.5,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` other ids by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A ``factor`` of one gives an exact search; larger values prune more and may miss neighbours. Scores are always exact
    in double precision, and ties go to the smaller id. Queries use the same input columns and filtering as
    ``build_index``. Vectors of different lengths are compared as if zero-padded. Rows are deduplicated by id, keeping
    the greatest vector. The result is empty if there are no queries or no candidates.
    """
    if k < 1 or not 1 <= factor < math.inf:
        raise ValueError("k and the factor must be finite and at least one")

    def search_trees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for packed_tree, packed_block in zip(
            batch["tree"].to_pylist(), batch["packed"].to_pylist()
        ):
            tree = VantageTree.from_bytes(packed_tree)
            block = unpack(packed_block)
            dimension = tree.vectors.shape[1]
            vectors = np.pad(block["vectors"], ((0, 0), (0, dimension)))[
                :, :dimension
            ].copy()
            neighbours = tree.search(block["ids"], vectors, k, factor)
            rows, columns = np.nonzero(neighbours.scores > -np.inf)
            yield pa.record_batch(
                {
                    "query_id": block["ids"][rows],
                    "vec_id": neighbours.ids[rows, columns],
                    "score": neighbours.scores[rows, columns],
                }
            )

    blocks_df, num_blocks = _pack_vectors(
        queries_df,
        block_components,
        lambda ids, vectors: serialize_arrays(ids=ids, vectors=vectors),
    )
    num_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    spark = queries_df.sparkSession
    path = scratch_path(queries_df.sparkSession, "neighbours")
    blocks_per_batch = math.ceil(
        SEARCHES_PER_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions"))
        / num_shards
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    with working_tables(spark):
        for first_block in range(0, num_blocks, blocks_per_batch):
            pairs_df = _pair_shards_with_blocks(
                index_df,
                num_shards,
                blocks_df,
                first_block,
                min(first_block + blocks_per_batch, num_blocks) - 1,
            )
            candidates_df = map_batches(
                pairs_df, search_trees, "query_id bigint, vec_id bigint, score double"
            )
            candidates_df.withColumn("rank", rank).filter(
                col("rank") <= k
            ).write.parquet(path, mode="append")
    return spark.read.schema(_NEIGHBOURS_SCHEMA).parquet(path)


def compute_recall(
    index_df: DataFrame, queries_df: DataFrame, k: int, factor: float
) -> float:
    """Return the fraction of exact neighbours found by a search with this ``factor``, or 1 if there are none.

    Run it on a sample of the queries to tune the factor.
    """
    exact_df, approximate_df = (
        nearest_neighbours(index_df, queries_df, k, search_factor)
        for search_factor in (1, factor)
    )
    missed_df = exact_df.join(approximate_df, ["query_id", "vec_id"], "anti")
    return 1 - missed_df.count() / max(exact_df.count(), 1)


def _pair_shards_with_blocks(
    index_df: DataFrame,
    num_shards: int,
    blocks_df: DataFrame,
    first_block: int,
    last_block: int,
) -> DataFrame:
    """Pair every tree with every block in the range. The composite join key distributes the searches evenly."""
    trees_df = index_df.select(
        "shard",
        "tree",
        explode(sequence(lit(first_block), lit(last_block))).alias("part"),
    )
    query_blocks_df = blocks_df.filter(col("part").between(first_block, last_block))
    query_blocks_df = query_blocks_df.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return trees_df.join(query_blocks_df.hint("merge"), ["shard", "part"])


def _pack_vectors(
    embeddings_df: DataFrame,
    components_per_partition: int,
    serialize: Callable[[np.ndarray, np.ndarray], bytes],
) -> tuple[DataFrame, int]:
    """Hash valid vectors into bounded partitions. Return one (``part``, ``packed``) row each and the partition count."""
    prepare_workers(embeddings_df.sparkSession)
    vectors_df = embeddings_df.select(
        bigint_id("vec_id"), col("embedding").cast("array<double>")
    )
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    vectors_df = vectors_df.filter(col("vec_id").isNotNull() & is_valid)
    num_partitions = math.ceil(
        (vectors_df.agg(F.sum(array_size("embedding"))).first()[0] or 1)
        / components_per_partition
    )

    def pack_partition(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": pa.array([key[0]]),
                "packed": [serialize(*_to_padded_matrix(group))],
            }
        )

    deduplicated_df = vectors_df.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    partitioned_df = deduplicated_df.withColumn(
        "part", pmod(F.hash("vec_id"), lit(num_partitions))
    )
    return (
        materialize(
            partitioned_df.groupBy("part").applyInArrow(
                pack_partition, "part int, packed binary"
            )
        ),
        num_partitions,
    )


def _to_padded_matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix of their vectors, zero-padded to the same length."""
    ids = group["vec_id"].to_numpy()
    embeddings = group["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(ids), lengths.max()))
    vectors[enumerate_runs(lengths)] = embeddings.flatten().to_numpy()
    order = np.argsort(ids)
    return ids[order], vectors[order]
