"""A multiway tree over vectors that answers windows of scores exactly.

Every inner node has a few split points; a vector belongs to the nearest one.
For each pair of split point and subtree the node holds the range of distances
between them.  A search for vectors whose inner product with a query lies in a
window asks for an annulus of distances, and leaves out every subtree one of
whose ranges the annulus, moved to that split point, does not meet.

The tree is made from a sample; ranges cover all vectors, so no sample can lose
a result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPLITS = 8
#: A node whose sample is not larger than this is a leaf.
LEAF_SAMPLE = 64


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points, and what lies under each: another node or, as ``~leaf``, a leaf."""

    points: np.ndarray
    children: list[int]
    #: By split point and subtree, the least and the greatest distance; by subtree, those of squared norms.
    low: np.ndarray
    high: np.ndarray
    norms: np.ndarray


class HyperplaneTree:
    def __init__(self, sample: np.ndarray) -> None:
        self.nodes: list[Node] = []
        self.n_leaves = 0
        self._grow(np.unique(sample, axis=0))
        #: By node and leaf, the subtree that holds the leaf, or -1.
        self.subtree = np.full((len(self.nodes), self.n_leaves), -1)
        for at in reversed(range(len(self.nodes))):  # nodes come before those under them
            for j, child in enumerate(self.nodes[at].children):
                self.subtree[at, [~child] if child < 0 else self.subtree[child] >= 0] = j

    def _grow(self, sample: np.ndarray) -> int:
        if len(sample) <= LEAF_SAMPLE and self.nodes:
            self.n_leaves += 1
            return ~(self.n_leaves - 1)
        # each next split point is the vector farthest from those before it
        picked, nearest = [0], distances(sample, sample[:1])[:, 0]
        while len(picked) < min(SPLITS, len(sample)):
            picked.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(sample, sample[picked[-1:]])[:, 0])
        k = len(picked)
        at = len(self.nodes)
        node = Node(sample[picked], [], np.full((k, k), np.inf), np.full((k, k), -np.inf), np.tile([[np.inf], [-np.inf]], k))
        self.nodes.append(node)
        own = distances(sample, node.points).argmin(axis=1)
        for j in range(k):
            under = sample[own == j]
            whole = len(under) == len(sample)  # cannot be split further
            node.children.append(self._grow(under[:1] if whole else under))
        return at

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        out = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            at, rows = waiting.pop()
            if at < 0:
                out[rows] = ~at
            elif len(rows):
                own = distances(vectors[rows], self.nodes[at].points).argmin(axis=1)
                waiting += [(child, rows[own == j]) for j, child in enumerate(self.nodes[at].children)]
        return out

    def widen(self, vectors: np.ndarray, leaves: np.ndarray) -> None:
        """Let ranges take in vectors, given their leaves."""
        for node, subtree in zip(self.nodes, self.subtree, strict=True):
            under = subtree[leaves]
            rows = np.flatnonzero(under >= 0)
            far, norms = distances(vectors[rows], node.points), (vectors[rows] ** 2).sum(axis=1)
            for j in np.unique(under[rows]):
                own = under[rows] == j
                node.low[:, j] = np.minimum(node.low[:, j], far[own].min(axis=0))
                node.high[:, j] = np.maximum(node.high[:, j], far[own].max(axis=0))
                node.norms[:, j] = min(node.norms[0, j], norms[own].min()), max(node.norms[1, j], norms[own].max())

    def ranges(self) -> np.ndarray:
        """All ranges in one row of lows and one of highs, to be joined with those of other vectors."""
        parts = [(np.append(n.low.ravel(), n.norms[0]), np.append(n.high.ravel(), n.norms[1])) for n in self.nodes]
        return np.array([np.concatenate(p) for p in zip(*parts, strict=True)])

    def set_ranges(self, low: np.ndarray, high: np.ndarray) -> None:
        at = 0
        for node in self.nodes:
            k = len(node.points)
            node.low, node.high = (side[at : at + k * k].reshape(k, k) for side in (low, high))
            node.norms = np.array([low[at + k * k : at + k * k + k], high[at + k * k : at + k * k + k]])
            at += k * k + k

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query rows and leaves that may hold vectors with inner products from ``low`` to ``high``."""
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
        own_norms = (queries**2).sum(axis=1)
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            at, rows = waiting.pop()
            if at < 0:
                found.append((rows, np.full(len(rows), ~at)))
                continue
            node = self.nodes[at]
            to_points = distances(queries[rows], node.points)
            slack = 1e-6 * (1 + to_points.max(initial=0))  # far more than the error of a distance
            filled = node.norms[0] <= node.norms[1]
            norms = np.where(filled, node.norms, 0)
            widest = own_norms[rows, None] + norms[1] - 2 * low[rows, None]
            outer = np.where(widest < 0, -np.inf, np.sqrt(np.abs(widest)))  # no distance is that small
            inner = np.sqrt(np.maximum(own_norms[rows, None] + norms[0] - 2 * high[rows, None], 0))
            for j, child in enumerate(node.children):
                if not filled[j]:
                    continue
                a, b = outer[:, j, None] + slack, inner[:, j, None] - slack
                meets = (to_points + a >= node.low[:, j]) & (to_points - a <= node.high[:, j]) & (to_points + node.high[:, j] >= b)
                some = rows[meets.all(axis=1)]
                if len(some):
                    waiting.append((child, some))
        rows, leaves = (np.concatenate(f) for f in zip(*found, strict=True))
        return rows, leaves
