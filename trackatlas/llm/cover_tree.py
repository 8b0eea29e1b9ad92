"""Cover trees over one block of integer vectors, and the dual-tree search between two of them.

Uses the bound from Curtin and Ram, "Dual-tree fast exact max-kernel search": a query within
``a`` of ``q`` and a vector within ``b`` of ``r`` score at most ``q·r + a|r| + b|q| + ab``.
"""

from typing import NamedTuple

import numpy as np

from trackatlas.llm import ragged

# The covering radius shrinks by this factor at each tree level. Distances concentrate in high
# dimensions, so the usual factor of 2 would produce only singleton nodes.
EXPANSION_BASE = 1.1

# Approximate number of vectors scored per base case before the bounds are rechecked.
RUN_VECTORS = 2048

# Relative tolerance added to the bounds, well above their floating-point rounding error.
BOUND_TOLERANCE = 1e-6

NO_SCORE = np.iinfo(np.int64).min


class CoverTree(NamedTuple):
    """An array-backed cover tree, rooted at node 0.

    Node ``n`` holds ``size[n]`` vectors starting at ``start[n]``. The first is its centre, and all
    lie within ``radius[n]`` of it. Its ``child_count[n]`` children start at ``first_child[n]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def children(self, nodes) -> np.ndarray:
        """Return the child indices of all given nodes."""
        return ragged.concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def rows(self, node: int) -> slice:
        """Return the row range of a node's vectors."""
        return slice(self.start[node], self.start[node] + self.size[node])


def _greedy_cover(
    points: np.ndarray, radius: float, leaf_size: int
) -> list[np.ndarray]:
    """Greedily group points within ``radius`` of centres that are more than ``radius`` apart.

    A group's first point is its centre. Once at most ``leaf_size`` points remain, they are not
    worth splitting and form one group.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    is_unassigned = np.ones(len(points), bool)
    groups = []
    while len(unassigned := np.flatnonzero(is_unassigned)) > leaf_size:
        centre = unassigned[0]
        squared_distances = (
            squared_norms[unassigned]
            - 2 * (points @ points[centre])[unassigned]
            + squared_norms[centre]
        )
        groups.append(unassigned[squared_distances <= radius * radius])
        is_unassigned[groups[-1]] = False
    return [*groups, unassigned] if len(unassigned) else groups


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> CoverTree:
    """Build a cover tree over one or more vectors.

    A node is a leaf if it has at most ``leaf_size`` vectors or all its vectors are equal.
    """
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    nodes = []
    while len(nodes) < len(spans):
        start, size = spans[len(nodes)]
        node_rows = order[start : start + size]
        centred = (vectors[node_rows] - vectors[node_rows[0]]).astype(float)
        radius = np.linalg.norm(centred, axis=1).max()
        is_leaf = size <= leaf_size or not radius
        groups = (
            []
            if is_leaf
            else _greedy_cover(centred, radius / EXPANSION_BASE, leaf_size)
        )
        nodes.append((start, size, radius, len(spans), len(groups)))
        if groups:
            node_rows[:] = node_rows[np.concatenate(groups)]
            sizes = [len(group) for group in groups]
            spans += zip(start + ragged.sizes_to_offsets(sizes), sizes)
    return CoverTree(ids[order], vectors[order], *map(np.array, zip(*nodes)))


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select a covering net of up to ``count`` points by farthest-point sampling."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < count and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it."""
    indices = np.argmax(
        points @ centres.T - np.einsum("ij,ij->i", centres, centres) / 2, axis=1
    )
    return indices, np.linalg.norm(points - centres[indices], axis=1)


def _score_upper_bounds(
    centre_scores, query_norms, query_radii, norms, radii
) -> np.ndarray:
    max_norm_products = (query_norms + query_radii) * (norms + radii)
    return (
        centre_scores + max_norm_products * (1 + BOUND_TOLERANCE) - query_norms * norms
    )


def find_candidate_balls(
    queries: CoverTree, lower_bounds: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the indices of balls that could meet the minimum lower bound of any query leaf."""
    leaves = np.flatnonzero(queries.child_count == 0)
    thresholds = np.array([lower_bounds[queries.rows(leaf)].min() for leaf in leaves])
    leaf_centres = queries.vectors[queries.start[leaves]]
    leaf_norms = np.linalg.norm(leaf_centres, axis=1)[:, None]
    norms = np.linalg.norm(centres, axis=1)
    upper_bounds = _score_upper_bounds(
        leaf_centres @ centres.T, leaf_norms, queries.radius[leaves, None], norms, radii
    )
    return np.flatnonzero((upper_bounds >= thresholds[:, None]).any(axis=0))


class DualTreeSearch:
    """Find the top-``k`` inner product ``scores`` and ``ids`` per query, excluding self-matches.

    Rows align with ``queries.vectors``. Each is sorted by descending score, then ascending id, and
    padded with ``NO_SCORE``. ``scored`` counts the pairs evaluated. ``lower_bounds`` optionally
    gives a per-query score already reached by k vectors elsewhere; lower scores are omitted.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        lower_bounds: np.ndarray | int = NO_SCORE,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._query_norms = np.linalg.norm(queries.vectors, axis=1)
        self._data_norms = np.linalg.norm(data.vectors, axis=1)
        # Float matmul is much faster than integer matmul, and exact if no sum can exceed 2**53.
        dtype = (
            float
            if self._query_norms.max() * self._data_norms.max() < 2**52
            else np.int64
        )
        num_dims = min(queries.vectors.shape[1], data.vectors.shape[1])
        self._query_vectors = queries.vectors[:, :num_dims].astype(dtype)
        self._data_vectors = data.vectors[:, :num_dims].astype(dtype)

        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0
        # ``_floors`` holds a lower bound on each query's k-th best score. Seed it from the most
        # promising leaves so that the traversal can start pruning at the root.
        self._floors = np.maximum(self.scores[:, 0], lower_bounds)
        data_leaves = np.flatnonzero(data.child_count == 0)
        for leaf in np.flatnonzero(queries.child_count == 0):
            self._score(leaf, self._next_run(leaf, data_leaves, 4 * k)[0])
        self._descend()

    def _centre_scores(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        centre = self._query_vectors[self._queries.start[query_node]]
        return self._data_vectors[self._data.start[nodes]] @ centre

    def _prune(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Keep the data nodes whose upper bound meets the query node's minimum lower bound."""
        query_norm = self._query_norms[self._queries.start[query_node]]
        norms = self._data_norms[self._data.start[nodes]]
        query_radius = self._queries.radius[query_node]
        radii = self._data.radius[nodes]
        upper_bounds = _score_upper_bounds(
            self._centre_scores(query_node, nodes),
            query_norm,
            query_radius,
            norms,
            radii,
        )
        return nodes[upper_bounds >= self._floors[self._queries.rows(query_node)].min()]

    def _descend(self) -> None:
        """Traverse both trees, expanding the node with the larger radius in each pair."""
        queries, data = self._queries, self._data
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._prune(query_node, nodes)
            is_leaf = queries.child_count[query_node] == 0
            is_wider = is_leaf | (data.radius[nodes] >= queries.radius[query_node])
            should_expand = is_wider & (data.child_count[nodes] > 0)
            if should_expand.any():
                stack.append(
                    (
                        query_node,
                        np.append(
                            nodes[~should_expand], data.children(nodes[should_expand])
                        ),
                    )
                )
            elif not is_leaf:
                stack += [(child, nodes) for child in queries.children([query_node])]
            elif len(nodes):
                data_rows, remaining = self._next_run(query_node, nodes, RUN_VECTORS)
                self._keep_best(
                    query_node, data_rows, self._score(query_node, data_rows)
                )
                stack.append((query_node, remaining))

    def _next_run(
        self, leaf: int, nodes: np.ndarray, min_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch of rows from the most promising data leaves, and the remaining leaves.

        The batch has at least ``min_rows`` rows if that many are available.
        """
        nodes = nodes[np.argsort(-self._centre_scores(leaf, nodes))]
        selected, remaining = np.split(
            nodes, [np.searchsorted(np.cumsum(self._data.size[nodes]), min_rows) + 1]
        )
        return (
            ragged.concat_ranges(self._data.start[selected], self._data.size[selected]),
            remaining,
        )

    def _score(self, leaf: int, data_rows: np.ndarray) -> np.ndarray:
        """Compute exact scores of a query leaf against ``data_rows`` and tighten its bounds."""
        rows = self._queries.rows(leaf)
        scores = (self._query_vectors[rows] @ self._data_vectors[data_rows].T).astype(
            np.int64
        )
        scores[self._queries.ids[rows, None] == self._data.ids[data_rows]] = NO_SCORE
        self.scored += scores.size
        if len(data_rows) >= self._k:
            kth_scores = np.partition(scores, -self._k)[:, -self._k]
            self._floors[rows] = np.maximum(self._floors[rows], kth_scores)
        return scores

    def _keep_best(
        self, leaf: int, data_rows: np.ndarray, batch_scores: np.ndarray
    ) -> None:
        rows = self._queries.rows(leaf)
        query_idx, data_idx = np.nonzero(batch_scores >= self._floors[rows, None])
        scores = np.append(self.scores[rows], batch_scores[query_idx, data_idx])
        ids = np.append(self.ids[rows], self._data.ids[data_rows[data_idx]])
        query_idx = np.append(np.arange(len(batch_scores)).repeat(self._k), query_idx)
        order = np.lexsort([ids, ~scores, query_idx])
        top_k = order[
            ragged.positions_in_runs(ragged.run_start_mask(query_idx[order])) < self._k
        ]
        self.scores[rows], self.ids[rows] = (
            x[top_k].reshape(-1, self._k) for x in (scores, ids)
        )
        self._floors[rows] = np.maximum(self._floors[rows], self.scores[rows, -1])
