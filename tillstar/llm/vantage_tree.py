"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

Inner products do not satisfy the triangle inequality. The vectors are therefore scaled into the unit ball and mapped
onto the unit sphere with an extra coordinate, where maximising the inner product with a query is equivalent to
minimising the distance to its direction (Bachrach et al., 2014). The tree follows Yianilos, "Data structures and
algorithms for nearest neighbor search in general metric spaces", 1993.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from tillstar.llm.arrays import enumerate_runs, find_run_starts

# Bounds on inner products of unit vectors are relaxed by this much so that rounding errors cannot prune a tie.
_TOLERANCE = 1e-9
_NO_NEIGHBOUR_ID = np.iinfo(np.int64).max
_PAIRS_PER_STEP = 1 << 12


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree. Node n (1-based) has children 2n, nearer its vantage point, and 2n + 1.

    ``shells`` holds each node's minimum and maximum distance from its parent's vantage point, ``lengths`` its maximum
    vector norm after scaling into the unit ball, and ``borders`` the start offset of each leaf's vectors.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray
    lengths: np.ndarray
    borders: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree by splitting at the median distance from an outlying vector until each partition fits a leaf."""
        scaled = vectors / _max_norm(vectors)
        norms = np.linalg.norm(scaled, axis=1)
        points = np.column_stack([scaled, np.sqrt(np.maximum(1 - norms**2, 0))])
        num_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        vantages = np.zeros((num_leaves, points.shape[1]))
        shells = np.zeros((2 * num_leaves, 2))
        members = {1: np.argsort(ids, kind="stable")}
        max_norms = np.ones(2 * num_leaves)
        for node in range(1, num_leaves):
            rows = members.pop(node)
            node_points = points[rows]
            vantages[node] = node_points[
                np.argmin(node_points @ node_points.mean(axis=0))
            ]
            distances = np.linalg.norm(node_points - vantages[node], axis=1)
            for child, half in enumerate(
                np.array_split(np.argsort(distances, kind="stable"), 2), 2 * node
            ):
                members[child], shells[child] = rows[half], distances[half[[0, -1]]]
                max_norms[child] = norms[rows[half]].max()
        order = np.concatenate(list(members.values()))
        return cls(
            ids[order],
            vectors[order],
            vantages,
            shells,
            max_norms,
            np.cumsum([0, *map(len, members.values())]),
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return serialize_arrays(**vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**unpack(data))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, approx_factor: float
    ) -> Neighbours:
        """Return the top ``k`` vectors for each query, excluding those with the query's own id.

        A subtree is pruned if the triangle inequality or its maximum norm puts it beyond the current k-th best
        distance, reduced by ``approx_factor``. A factor of 1 gives an exact search. Each query first scans the leaf it
        falls into, so that the traversal starts with a tight radius.
        """
        neighbours = Neighbours(query_ids, queries, k, _max_norm(self.vectors))
        num_leaves = len(self.borders) - 1
        directions = np.column_stack([neighbours.directions, np.zeros(len(queries))])
        query_nodes = np.ones(len(queries), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            query_nodes = 2 * query_nodes + (
                np.linalg.norm(directions - self.vantages[query_nodes], axis=1)
                > self.shells[2 * query_nodes, 1]
            )

        def scan_leaf(leaf: int, active: np.ndarray) -> None:
            rows = slice(*self.borders[leaf - num_leaves : leaf - num_leaves + 2])
            neighbours.offer(active, self.ids[rows], self.vectors[rows])

        def visit_node(node: int, active: np.ndarray, lower_bounds: np.ndarray) -> None:
            max_norm = self.lengths[node]
            in_radius = np.maximum(
                lower_bounds, _cosine_to_euclidean(max_norm)
            ) <= neighbours.radius(active, max_norm, approx_factor)
            active = active[in_radius]
            lower_bounds = lower_bounds[in_radius]
            if node >= num_leaves:
                scan_leaf(node, active[query_nodes[active] != node])
            elif len(active):
                distances = _cosine_to_euclidean(
                    directions[active] @ self.vantages[node]
                )
                for child in (2 * node, 2 * node + 1):
                    min_dist, max_dist = self.shells[child]
                    visit_node(
                        child,
                        active,
                        np.maximum.reduce(
                            [lower_bounds, min_dist - distances, distances - max_dist]
                        ),
                    )

        for leaf in np.unique(query_nodes):
            scan_leaf(leaf, np.flatnonzero(query_nodes == leaf))
        visit_node(1, np.arange(len(queries)), np.zeros(len(queries)))
        return neighbours


class Neighbours:
    """The running top-k ``scores`` and ``ids`` for each query, best first, and the number of pairs ``compared``."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, max_norm: float
    ) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.compared = 0
        self.ids = np.full((len(queries), k), _NO_NEIGHBOUR_ID)
        self.scores = np.full((len(queries), k), -np.inf)
        norms = np.linalg.norm(queries, axis=1)
        self._blind = norms == 0
        norms[self._blind] = 1
        self.directions = queries / norms[:, None]
        self._greatest = norms * max_norm

    def radius(
        self, active: np.ndarray, max_norm: float, approx_factor: float
    ) -> np.ndarray:
        """Return each active query's search radius on the unit sphere for vectors with norms up to ``max_norm``.

        The radius is infinite for a zero query. At unit norm it is the k-th best distance divided by ``approx_factor``.
        Shorter vectors are far from every query, so the factor only scales the part of the squared distance above the
        minimum for their norm. Otherwise a single long vector would cause all others to be pruned.
        """
        cosines = np.where(
            self._blind[active],
            -np.inf,
            self.scores[active, -1] / self._greatest[active],
        )
        return _cosine_to_euclidean(
            max_norm - (max_norm - cosines) / approx_factor**2 - _TOLERANCE
        )

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the active queries against one leaf's vectors and update their top-k results."""
        k = self.ids.shape[1]
        self.compared += len(active) * len(ids)
        thresholds = self.scores[active, -1] - _TOLERANCE * self._greatest[active]
        rows, columns = np.divmod(
            np.flatnonzero(self.queries[active] @ vectors.T >= thresholds[:, None]),
            len(ids),
        )
        not_self = self.query_ids[active[rows]] != ids[columns]
        rows, columns = active[rows[not_self]], columns[not_self]
        if not len(rows):
            return

        # Rescore each pair: a matrix product may round identical pairs differently, breaking ties arbitrarily.
        batches = [
            slice(start, start + _PAIRS_PER_STEP)
            for start in range(0, len(rows), _PAIRS_PER_STEP)
        ]
        pair_scores = [
            (self.queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
            for batch in batches
        ]
        run_starts = find_run_starts(rows)
        updated_rows, (run_ids, offsets) = rows[run_starts], enumerate_runs(
            np.diff(run_starts, append=len(rows))
        )
        padding = (0, 0), (0, offsets.max() + 1)
        all_scores = np.pad(self.scores[updated_rows], padding, constant_values=-np.inf)
        all_ids = np.pad(
            self.ids[updated_rows], padding, constant_values=_NO_NEIGHBOUR_ID
        )
        all_scores[run_ids, k + offsets], all_ids[run_ids, k + offsets] = (
            np.concatenate(pair_scores),
            ids[columns],
        )
        top_k = np.lexsort([all_ids, -all_scores])[:, :k]
        self.scores[updated_rows] = np.take_along_axis(all_scores, top_k, axis=1)
        self.ids[updated_rows] = np.take_along_axis(all_ids, top_k, axis=1)


def serialize_arrays(vectors: np.ndarray, **arrays: np.ndarray) -> bytes:
    """Serialize named arrays in NumPy's ``.npz`` format. ``vectors`` is stored as float32 if the cast is lossless."""
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
    stream = io.BytesIO()
    np.savez(
        stream,
        vectors=vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors,
        **arrays,
    )
    return stream.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    """Deserialize arrays written by ``serialize_arrays``, casting ``vectors`` to float64."""
    arrays = dict(np.load(io.BytesIO(data)))
    return arrays | {"vectors": arrays["vectors"].astype(np.float64)}


def _cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max() or 1.0
