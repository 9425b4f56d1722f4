"""In-memory random projection trees over a single task's points, searched with a shared priority queue."""

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np


def compute_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to the query."""
    return np.sqrt(np.square(points - query).sum(axis=1))


def compute_search_budget(required_probes: list[int], recall: float) -> int:
    """Return the number of probes needed to reach `recall`, taken as that quantile of `required_probes`."""
    return int(np.quantile(required_probes or [0], recall, method="higher"))


class ProjectionForest:
    """A forest over distinct `points`. Each node splits at the median along the line through two random points."""

    def __init__(
        self,
        points: np.ndarray,
        num_trees: int,
        min_leaf_size: int,
        rng: np.random.Generator,
    ):
        self.points = points
        # A leaf is an array of point indices. An internal node is (direction, offset, left child, right child).
        self._nodes: list[np.ndarray | tuple[np.ndarray, float, int, int]] = []
        self._roots = [
            self._grow(np.arange(len(points)), min_leaf_size, rng)
            for _ in range(num_trees)
        ]

    def _grow(
        self, indices: np.ndarray, min_leaf_size: int, rng: np.random.Generator
    ) -> int:
        node = indices
        if len(indices) >= 2 * min_leaf_size:
            point_a, point_b = self.points[rng.choice(indices, 2, replace=False)]
            direction = (point_a - point_b) / np.abs(point_a - point_b).max()
            direction /= np.linalg.norm(direction)
            projections = self.points[indices] @ direction
            mid = len(indices) // 2
            order = np.argsort(projections)
            children = (
                self._grow(indices[side], min_leaf_size, rng)
                for side in (order[:mid], order[mid:])
            )
            node = (
                direction,
                float(projections[order[mid - 1 : mid + 1]].mean()),
                *children,
            )
        self._nodes.append(node)
        return len(self._nodes) - 1

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaf ids from all trees, ordered by the sum of squared distances to the hyperplanes crossed."""
        queue = [(0.0, root) for root in self._roots]
        while queue:
            cost, node_id = heapq.heappop(queue)
            while isinstance(node := self._nodes[node_id], tuple):
                direction, offset, left, right = node
                margin = float(direction.dot(query)) - offset
                node_id, far_child = (left, right) if margin < 0 else (right, left)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield node_id

    def first_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the first leaf id that `leaves` would yield for each point in a batch."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self._roots[0], np.arange(len(points)))]
        while stack:
            node_id, indices = stack.pop()
            if len(indices) and isinstance(node := self._nodes[node_id], tuple):
                direction, offset, left, right = node
                is_left = points[indices] @ direction < offset
                stack += [(left, indices[is_left]), (right, indices[~is_left])]
            else:
                leaf_ids[indices] = node_id
        return leaf_ids

    def candidates(self, query: np.ndarray, num_leaves: int) -> np.ndarray:
        """Return the indices of the points in the query's top `num_leaves` leaves."""
        is_candidate = np.zeros(len(self.points), bool)
        is_candidate[
            np.concatenate(
                [self._nodes[leaf] for leaf in islice(self.leaves(query), num_leaves)]
            )
        ] = True
        return np.flatnonzero(is_candidate)

    def leaves_for_recall(self, queries: np.ndarray, k: int, recall: float) -> int:
        """Return how many leaves to probe to reach `recall` at `k` on `queries`, using brute-force ground truth."""
        required_probes = []
        for query in queries:
            distances = compute_distances(self.points, query)
            # Exclude the query's own point, which is always found immediately and would inflate recall.
            remaining = {
                point_idx
                for point_idx in np.argsort(distances)[: k + 1].tolist()
                if distances[point_idx] > 0
            }
            for num_probed, leaf in enumerate(self.leaves(query), 1):
                hits = remaining.intersection(self._nodes[leaf].tolist())
                required_probes += [num_probed] * len(hits)
                remaining -= hits
                if not remaining:
                    break
        return max(len(self._roots), compute_search_budget(required_probes, recall))
