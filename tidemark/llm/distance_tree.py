"""A multiway hyperplane tree over vectors that stores distance ranges, after Brin's GNAT.

Each node holds pivots, and every vector belongs to the child of its nearest pivot. For each pivot and
each sibling subtree the node keeps the least and greatest distance between them. A search for all
vectors whose distance from a query lies in a window then skips a subtree as soon as one pivot's range
and the triangle inequality put it outside.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    pivots: np.ndarray
    children: list[int]  # a node's number, or -1 less the number of a leaf


def _spread(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different points, each far from those chosen before it."""
    chosen, far = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < n and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def nearest(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(1) - 2 * (points @ pivots.T)).argmin(1)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * (points @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    def __init__(self, sample: np.ndarray, leaves: int, fan: int = 12):
        """Split ``sample`` into about ``leaves`` leaves; without any, one leaf takes all."""
        self.nodes: list[Node] = []
        self.paths: list[list[tuple[int, int]]] = []  # of each leaf: its ancestors, root first, and the child taken
        self._grow(sample, max(len(sample) // max(leaves, 1), 1), fan, [])
        self.near = self.far = None

    def _grow(self, points: np.ndarray, size: int, fan: int, path: list[tuple[int, int]]) -> int:
        pivots = _spread(points, min(fan, -(-len(points) // size))) if len(points) > size else points[:1]
        if len(pivots) < 2:
            self.paths.append(path)
            return -len(self.paths)
        node = len(self.nodes)
        self.nodes.append(Node(pivots, []))
        own = nearest(points, pivots)
        for child in range(len(pivots)):
            below = self._grow(points[own == child], size, fan, [*path, (node, child)])
            self.nodes[node].children.append(below)
        return node

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Each point's leaf."""
        leaf = np.zeros(len(points), np.int32)
        todo = [(0, np.arange(len(points)))] if self.nodes else []
        while todo:
            node, rows = todo.pop()
            own = nearest(points[rows], self.nodes[node].pivots)
            for child, below in enumerate(self.nodes[node].children):
                mine = rows[own == child]
                if below < 0:
                    leaf[mine] = -1 - below
                elif len(mine):
                    todo.append((below, mine))
        return leaf

    def spans(self, leaf: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of a leaf's points from all pivots on its path, root first."""
        if not self.paths[leaf]:
            return np.zeros(0), np.zeros(0)
        d = distances(points, np.concatenate([self.nodes[node].pivots for node, _ in self.paths[leaf]]))
        return d.min(0), d.max(0)

    def measured(self, spans: dict[int, tuple[np.ndarray, np.ndarray]]) -> Tree:
        """Set every node's ranges (pivot by child) from the spans of the leaves that hold points."""
        self.near = [np.full((len(n.pivots),) * 2, np.inf) for n in self.nodes]
        self.far = [np.full((len(n.pivots),) * 2, -np.inf) for n in self.nodes]
        for leaf, (low, high) in spans.items():
            at = 0
            for node, child in self.paths[leaf]:
                to = at + len(self.nodes[node].pivots)
                self.near[node][:, child] = np.minimum(self.near[node][:, child], low[at:to])
                self.far[node][:, child] = np.maximum(self.far[node][:, child], high[at:to])
                at = to
        return self

    def reached(self, points: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> list[np.ndarray]:
        """For each leaf, the queries of which some window ``inner`` to ``outer`` of distances may hold one of its points.

        ``inner`` and ``outer`` have a row for each query and a column for each window.
        """
        out = [np.zeros(0, np.int64)] * len(self.paths)
        if not self.nodes:
            return [np.flatnonzero((inner <= outer).any(1))]
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            d = distances(points[rows], self.nodes[node].pivots)
            slack = 1e-6 * (1 + d.max(initial=0))  # distances are rounded
            for child, below in enumerate(self.nodes[node].children):
                near, far = self.near[node][:, child], self.far[node][:, child]
                if near[0] > far[0]:
                    continue  # nothing there
                least = np.maximum(d - far, near - d).max(1)[:, None] - slack
                most = (d + far).min(1)[:, None] + slack
                first, last = np.maximum(inner[rows], least), np.minimum(outer[rows], most)
                mine = rows[(first <= last).any(1)]
                if below < 0:
                    out[-1 - below] = mine
                elif len(mine):
                    todo.append((below, mine))
        return out
