"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from itertools import count


def partition(sizes: list[int], ways: int) -> list[list[int]]:
    """Deals the sizes' positions into `ways` parts whose sums are nearly equal.

    Each size starts as a partial partition that has it in one part and nothing in the
    others. The two partial partitions with the largest imbalance are merged, largest
    part with smallest, until one is left, so that imbalances cancel.
    """
    if not sizes:
        return [[] for _ in range(ways)]
    order = count()
    # A partition is a list of (sum above the smallest part's, members), largest first; members nest as pairs.
    heap = [(-size, next(order), [(size, position)] + [(0, None)] * (ways - 1)) for position, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(x + y, n if m is None else m if n is None else (m, n)) for (x, m), (y, n) in zip(a, reversed(b), strict=True)]
        merged.sort(key=lambda part: -part[0])
        least = merged[-1][0]
        if least:
            merged = [(x - least, m) for x, m in merged]
        heapq.heappush(heap, (-merged[0][0], next(order), merged))
    return [_members(m) for _, m in heap[0][2]]


def _members(nested) -> list[int]:
    out, todo = [], [nested]
    while todo:
        m = todo.pop()
        if isinstance(m, tuple):
            todo.extend(m)
        elif m is not None:
            out.append(m)
    return out
