"""K-means (Lloyd's algorithm) for the bounded samples used to fit topic models and search trees."""

from __future__ import annotations

import numpy as np


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    return (points @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator, n_iter: int = 12
) -> np.ndarray:
    """Return up to ``n_clusters`` centroids, using k-means++ initialisation. Empty clusters are dropped."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.full(len(points), np.inf)
    while len(seeds) < n_clusters:
        distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        if not distances.any():
            break
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    centroids = np.array(seeds)
    for _ in range(n_iter):
        assignments = nearest_centroid(points, centroids)
        membership = assignments == np.unique(assignments)[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids[np.unique(nearest_centroid(points, centroids))]
