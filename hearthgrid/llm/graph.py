"""A flat proximity graph of unit vectors: robust pruning and range search, on one shard in memory."""

from __future__ import annotations

import numpy as np

#: Nearest vectors considered for a vector's edges, and how much longer a detour may be than the edge it replaces.
CANDIDATES, STRETCH = 32, 1.2
_ROWS = 256


def _far(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build(x: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each row of `x`, in both directions.

    Of a row's nearest candidates the closest is kept and removes those that are nearer
    to it, by the factor `STRETCH`, than to the row; and so on. Each edge also leads back,
    so every row can be reached from those it is near to.
    """
    n = len(x)
    width = min(CANDIDATES, n - 1)
    if width < 1:
        return [np.zeros(0, np.int64) for _ in range(n)]
    tails, heads = [], []
    for at in range(0, n, _ROWS):
        rows = np.arange(at, min(at + _ROWS, n))
        cosine = x[rows] @ x.T
        cosine[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-cosine, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, 1), axis=1, kind="stable"), 1)
        far = _far(np.take_along_axis(cosine, near, 1))
        between = _far(np.matmul(x[near], x[near].transpose(0, 2, 1)))
        kept = np.ones(near.shape, bool)
        for i in range(width):
            kept[:, i + 1:] &= ~(kept[:, i, None] & (STRETCH * between[:, i, i + 1:] <= far[:, i + 1:]))
        row, place = np.nonzero(kept)
        tails.append(rows[row])
        heads.append(near[row, place])
    tail, head = np.concatenate(tails + heads), np.concatenate(heads + tails)
    order = np.argsort(tail, kind="stable")
    return [np.unique(part) for part in np.split(head[order], np.cumsum(np.bincount(tail, minlength=n))[:-1])]


def medoid(x: np.ndarray) -> int:
    return int(np.argmax(x @ x.mean(0)))


def search(query: np.ndarray, x: np.ndarray, edges: list[np.ndarray], entries: list[int], least: float, beam: int) -> np.ndarray:
    """Rows whose cosine with the query is at least `least`, found by a walk along the edges.

    Greedy steps follow the `beam` best rows seen so far. Each row inside the range is followed as well,
    however many there are, so the search expands over the whole range once it has reached it.
    """
    seen = np.zeros(len(x), bool)
    rows = np.unique(entries)
    seen[rows] = True
    cosine, done = x[rows] @ query, np.zeros(len(rows), bool)
    while True:
        bar = least if len(rows) <= beam else min(least, np.partition(cosine, len(rows) - beam)[len(rows) - beam])
        todo = np.flatnonzero(~done & (cosine >= bar)) if len(rows) > beam else np.flatnonzero(~done)
        if not len(todo):
            return rows[cosine >= least]
        done[todo] = True
        new = np.concatenate([edges[i] for i in rows[todo].tolist()])
        new = new[~seen[new]]
        if len(todo) > 1 and len(new):
            new = np.unique(new)
        seen[new] = True
        rows, cosine, done = np.concatenate((rows, new)), np.concatenate((cosine, x[new] @ query)), np.concatenate((done, np.zeros(len(new), bool)))
