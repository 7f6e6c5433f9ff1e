"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forgelake.llm.arrays import group_indices_by_key
from forgelake.llm.kmeans import kmeans, nearest_centroid


class _Branch(NamedTuple):
    """An internal node. Each child is a branch index or ``~leaf``; ``reach`` holds the radii used as score margins."""

    centroids: np.ndarray
    reach: np.ndarray
    children: list[int]


class KMeansTree:
    """A cluster hierarchy, split until each leaf has about ``leaf_size`` sample points or only identical points.

    Leaves are numbered depth first, so leaves with nearby ids tend to be close in the vector space.
    """

    def __init__(self, sample: np.ndarray, branching_factor: int, leaf_size: int):
        self.leaves = 0
        self._branches: list[_Branch] = []
        rng = np.random.default_rng(0)
        stack = [(sample, [0], 0)]
        while stack:
            points, siblings, position = stack.pop()
            is_root = not self._branches
            n_clusters = min(branching_factor, len(points) // leaf_size)
            centroids = (
                kmeans(points, n_clusters, rng) if n_clusters > 1 else points[:1]
            )
            cluster_ids, members = zip(
                *group_indices_by_key(nearest_centroid(points, centroids))
            )
            if len(cluster_ids) == 1 and not is_root:
                siblings[position] = ~self.leaves
                self.leaves += 1
                continue
            centroids, clusters = centroids[list(cluster_ids)], [
                points[rows] for rows in members
            ]
            radii = np.array(
                [
                    _cluster_radius(cluster, centroid, leaf_size)
                    for cluster, centroid in zip(clusters, centroids)
                ]
            )
            siblings[position] = len(self._branches)
            self._branches.append(
                branch := _Branch(centroids, radii, [0] * len(clusters))
            )
            stack.extend(
                (cluster, branch.children, child)
                for child, cluster in enumerate(clusters)
            )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaves[rows] = ~node
                continue
            branch = self._branches[node]
            assignments = nearest_centroid(vectors[rows], branch.centroids)
            stack.extend(
                (branch.children[child], rows[indices])
                for child, indices in group_indices_by_key(assignments)
            )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, using a priority queue of unvisited nodes."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            branch = self._branches[node]
            scores = branch.centroids @ query + query_norm * branch.reach
            for entry in zip((-scores).tolist(), branch.children):
                heapq.heappush(queue, entry)


def _cluster_radius(points: np.ndarray, centroid: np.ndarray, leaf_size: int) -> float:
    """Estimate the radius as the pooled per-dimension standard deviation, scaled up for clusters with many leaves."""
    std_dev = np.sqrt(
        ((points - centroid) ** 2).sum() / max(points.size - len(centroid), 1)
    )
    return std_dev * (1 + np.log(max(len(points) / leaf_size, 1)) / 4)
