"""Exact nearest entries of a small set by a geometric near-neighbour access tree (Brin, "Near Neighbor Search in Large
Metric Spaces", 1995)."""

from __future__ import annotations

import numpy as np

SPLITS, LEAF = 8, 12


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    return (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)


class Tree:
    """Integer vectors in subtrees around split points.

    For each pair of a split point and a subtree it keeps the smallest and largest distance between the point and the
    subtree's entries. A query that knows its distance to a split point and a nearest entry so far leaves out every
    subtree whose range shows that all its entries are farther away.
    """

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        self.entries = np.asarray(entries, np.int64)
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        self.children: list[Tree] = []
        if len(entries) <= LEAF:
            return
        chosen, far = [0], _squares(self.entries, self.entries[:1])[:, 0]
        while len(chosen) < SPLITS and far.max() > 0:
            chosen.append(int(np.argmax(far)))
            far = np.minimum(far, _squares(self.entries, self.entries[chosen[-1:]])[:, 0])
        if len(chosen) == 1:  # all entries are equal
            return
        self.splits = self.entries[chosen]
        distance = _squares(self.entries, self.splits)
        owner = distance.argmin(1)
        for k in range(len(chosen)):
            self.children.append(Tree(self.entries[owner == k], self.numbers[owner == k]))
        root = np.sqrt(distance)
        self.low = np.array([root[owner == k].min(0) for k in range(len(chosen))])  # (subtree, split point)
        self.high = np.array([root[owner == k].max(0) for k in range(len(chosen))])

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row its nearest entry's number, the lowest of equally near ones, and the squared distance."""
        number = np.full(len(queries), np.iinfo(np.int64).max)
        square = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(np.asarray(queries, np.int64), np.arange(len(queries)), number, square)
        return number, square

    def _search(self, queries: np.ndarray, rows: np.ndarray, number: np.ndarray, square: np.ndarray) -> None:
        if not len(rows):
            return
        if not self.children:
            distance = _squares(queries[rows], self.entries)
            least = distance.min(1)
            first = np.where(distance == least[:, None], self.numbers, np.iinfo(np.int64).max).min(1)
            better = (least < square[rows]) | ((least == square[rows]) & (first < number[rows]))
            square[rows[better]], number[rows[better]] = least[better], first[better]
            return
        to_splits = _squares(queries[rows], self.splits)
        reached = np.minimum(square[rows], to_splits.min(1))  # a split point is an entry, so something is at least as near
        root = np.sqrt(to_splits)
        for k in np.argsort(np.bincount(to_splits.argmin(1), minlength=len(self.children)))[::-1].tolist():
            radius = np.sqrt(np.minimum(reached, square[rows]))
            slack = 1e-9 * (root.max(1) + radius) + 1e-6  # rounding errors never rule a subtree out
            gap = np.maximum(self.low[k] - root, root - self.high[k]).max(1)
            self.children[k]._search(queries, rows[gap <= radius + slack], number, square)
