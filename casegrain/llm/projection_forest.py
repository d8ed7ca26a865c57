"""A forest of random-projection trees over a sample, searched through one priority queue.

Every level of a tree splits all its nodes along one random direction, each node at the median of
its own sampled points. The directions are orthogonal, so no split repeats another.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add one coordinate that gives all vectors the length ``longest``.

    Among such vectors, the nearest to a query (with 0 there) have the largest inner products.
    """
    missing = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(missing)])


class Forest:
    """``trees`` binary trees of ``depth`` levels, with leaves numbered across all trees.

    ``sampled`` has the sample's leaves and ``share`` the part of the sample that each leaf holds. ``reach`` is how much a search
    visits, as a sum of shares; fit it with :meth:`learn_reach`.
    """

    def __init__(self, sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 7):
        self.longest, self.trees, self.depth = longest, trees, depth
        points, random = lifted(sample, longest), np.random.default_rng(seed)
        width = points.shape[1]
        bases = [np.linalg.qr(random.normal(size=(width, width)))[0].T for _ in range(trees * depth // width + 1)]
        self.directions = np.concatenate(bases)[:trees * depth]
        self.splits = np.zeros((trees, 1 << depth))
        along = (points @ self.directions.T).reshape(len(points), trees, depth)
        for tree in range(trees):
            node = np.ones(len(points), np.int64)
            for level in range(depth):
                order = np.argsort(node, kind="stable")
                groups, first = np.unique(node[order], return_index=True)
                for name, members in zip(groups, np.split(order, first[1:])):
                    self.splits[tree, name] = np.median(along[members, tree, level])
                node = 2 * node + (along[:, tree, level] > self.splits[tree, node])
        self.sampled = self.leaves_of(sample)
        self.share = np.bincount(self.sampled.ravel(), minlength=trees << depth) / max(len(sample), 1)
        self.reach = float(trees)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in each tree."""
        along = (lifted(vectors, self.longest) @ self.directions.T).reshape(len(vectors), self.trees, self.depth)
        leaves = np.empty((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                node = 2 * node + (along[:, tree, level] > self.splits[tree, node])
            leaves[:, tree] = node - (1 << self.depth) + (tree << self.depth)
        return leaves

    def visited(self, queries: np.ndarray, reach: float | None = None) -> list[list[int]]:
        """The leaves that each query searches, most promising first.

        All trees share one queue. A node waits there with the sum of its squared distances
        across the splits that part it from the query; the nearest node opens next.
        """
        reach = self.reach if reach is None else reach
        along = np.column_stack([queries, np.zeros(len(queries))]) @ self.directions.T
        bottom, splits, share = 1 << self.depth, self.splits.tolist(), self.share.tolist()
        found = []
        for row in along.reshape(len(queries), self.trees, self.depth).tolist():
            queue, leaves, seen = [(0.0, tree, 0, 1) for tree in range(self.trees)], [], 0.0
            while queue and seen < reach:
                distance, tree, level, node = heappop(queue)
                while node < bottom:
                    beyond = row[tree][level] - splits[tree][node]
                    level, node = level + 1, 2 * node
                    heappush(queue, (distance + beyond * beyond, tree, level, node + (beyond <= 0)))
                    node += beyond > 0
                leaves.append(node - bottom + (tree << self.depth))
                seen += share[leaves[-1]]
            found.append(leaves)
        return found

    def learn_reach(self, sample: np.ndarray, neighbours: int, recall: float, queries: int = 256) -> None:
        """Search just as far as finds ``recall`` of the sample's nearest neighbours in the sample.

        A larger table lies more densely around each query, so there the same reach finds more.
        Each search meets at least ``neighbours`` of the sample besides the query.
        """
        asked = sample[:: max(len(sample) // queries, 1)]
        scores = asked @ sample.T
        scores[np.arange(len(asked)), np.arange(0, len(sample), max(len(sample) // queries, 1))] = -np.inf
        nearest = np.argsort(-scores, axis=1)[:, :min(neighbours, len(sample) - 1)]
        needed = []
        for near, visited in zip(nearest, self.visited(asked, np.inf)):
            before = np.empty(len(self.share))
            before[visited] = np.cumsum(self.share[visited]) - self.share[visited]
            needed.append(before[self.sampled[near]].min(axis=1))
        if nearest.size:
            least = self.trees * (neighbours + 1) / len(sample)
            self.reach = max(float(np.quantile(np.concatenate(needed), recall, method="higher")) + 1e-9, least)
