"""A hierarchical k-means tree small enough to fit in a single task's memory."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 12


class KMeansTree:
    """A tree in which node ``i`` has centroid ``centres[i]`` and parent ``parents[i]``. The root is node 0, with parent -1."""

    def __init__(self, centres: np.ndarray, parents: list[int]) -> None:
        self.centres, self.parents = centres, parents
        self._children = defaultdict(list)
        for node, parent in enumerate(parents):
            self._children[parent].append(node)
        self.leaves = [node for node in range(len(parents)) if not self._children[node]]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> KMeansTree:
        """Recursively split a sample with k-means until each leaf has at most ``leaf_rows`` distinct vectors."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        centroids = [_compute_centroid(sample)]
        parents = [-1]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            n_clusters = min(branching, math.ceil(len(points) / leaf_rows))
            clusters = _fit_kmeans(points, n_clusters, rng) if n_clusters > 1 else []
            for centroid, members in clusters if len(clusters) > 1 else []:
                stack.append((len(centroids), members))
                centroids.append(centroid)
                parents.append(node)
        return cls(np.array(centroids), parents)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if children := self._children[node]:
                labels = _find_nearest_centroids(
                    vectors[row_indices], self.centres[children]
                )
                stack += [
                    (children[label], row_indices[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaf_ids[row_indices] = node
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield ``(squared distance to the query, leaf)`` for every leaf, in best-bin-first order.

        The search follows the nearest centroids down to a leaf, then backtracks to the nearest unexplored branch.
        """
        distances = np.square(self.centres - query).sum(axis=1).tolist()
        queue = [(distances[0], 0)]
        while queue:
            distance, node = heapq.heappop(queue)
            while children := self._children[node]:
                (distance, node), *siblings = sorted(
                    (distances[child], child) for child in children
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield distance, node


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm and return up to ``n_clusters`` pairs of a centroid and its assigned points."""
    clusters = [
        (point, point[None]) for point in rng.choice(points, n_clusters, replace=False)
    ]
    for _ in range(_LLOYD_ITERATIONS):
        centroids = np.array([_compute_centroid(members) for _, members in clusters])
        labels = _find_nearest_centroids(points, centroids)
        clusters = [
            (centroids[label], points[labels == label]) for label in np.unique(labels)
        ]
    return clusters


def _compute_centroid(points: np.ndarray) -> np.ndarray:
    return (points / len(points)).sum(axis=0)


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Centre on the median centroid so the dot products stay precise for tight clusters far from the origin.
    origin = np.median(centres, axis=0)
    centres = centres - origin
    return (np.square(centres).sum(axis=1) - 2 * (vectors - origin) @ centres.T).argmin(
        axis=1
    )
