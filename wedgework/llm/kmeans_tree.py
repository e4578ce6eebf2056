"""Hierarchical k-means tree with best-bin-first leaf traversal (Muja and Lowe 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """Hierarchical k-means tree. Node 0 is the root, and nodes without ``children`` are leaves.

    ``reach`` is the expected maximum offset of a node's points from its centroid along any given direction. It makes
    nodes at different depths comparable in a single priority queue.
    """

    centers: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        """Split nodes breadth-first with k-means until each has at most ``leaf_size`` points or only duplicates."""
        rng = np.random.default_rng(seed)
        members = [np.arange(len(points))]
        centers = [points.mean(axis=0)]
        reach = []
        children = []
        for rows, center in zip(members, centers):
            node_points = points[rows]
            reach.append(
                np.sqrt(
                    np.mean((node_points - center) ** 2) * 2 * np.log(len(node_points))
                )
            )
            child_centers = _fit_k_means(
                node_points, min(branching, -(-len(node_points) // leaf_size)), rng
            )
            labels = _assign_clusters(node_points, child_centers)
            child_clusters = np.unique(labels) if labels.min() < labels.max() else []
            children.append(range(len(members), len(members) + len(child_clusters)))
            members.extend(rows[labels == cluster] for cluster in child_clusters)
            centers.extend(child_centers[cluster] for cluster in child_clusters)
        return cls(np.array(centers), np.array(reach), children)

    def leaves(self, node: int = 0) -> list[int]:
        """Return the leaves under ``node`` in depth-first order, so each subtree's leaves are contiguous."""
        leaf_ids, stack = [], [node]
        while stack:
            node = stack.pop()
            stack.extend(self.children[node])
            if not self.children[node]:
                leaf_ids.append(node)
        return leaf_ids

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                labels = _assign_clusters(
                    points[rows], self.centers[children.start : children.stop]
                )
                stack.extend(
                    (children[child], rows[labels == child])
                    for child in np.unique(labels)
                )
            else:
                leaf_ids[rows] = node
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the node with the highest estimated inner product with ``query``."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                for entry in zip(
                    (
                        -(
                            self.centers[child_slice] @ query
                            + query_norm * self.reach[child_slice]
                        )
                    ).tolist(),
                    children,
                ):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _assign_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmax(2 * points @ centers.T - (centers**2).sum(axis=1), axis=1)


def _fit_k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``k`` centroids, using k-means++ initialization so that duplicate points get at most one seed."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.full(len(points), np.inf)
    while (
        len(seeds) < k
        and (
            distances := np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        ).any()
    ):
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    centers = np.array(seeds)
    for _ in range(LLOYD_STEPS if len(seeds) > 1 else 0):
        membership = (
            _assign_clusters(points, centers) == np.arange(len(centers))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centers = membership @ points / membership.sum(axis=1, keepdims=True)
    return centers
