"""Exact byte-pair merging of one string, whatever its length."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge(symbols: list[str], rank: Callable[[str, str], float | None]) -> list[str]:
    """Join neighbouring symbols, lowest rank first and leftmost among equals, until no
    neighbours have a rank."""
    parts: list[str | None] = list(symbols)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    queue = [(r, i, parts[i], parts[i + 1]) for i in range(len(parts) - 1)
             if (r := rank(parts[i], parts[i + 1])) is not None]
    heapify(queue)
    while queue:
        _, i, left, right = heappop(queue)
        j = after[i]
        if parts[i] != left or j >= len(parts) or parts[j] != right:
            continue
        parts[i], parts[j] = left + right, None
        after[i] = k = after[j]
        if k < len(parts):
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < len(parts) and (r := rank(parts[a], parts[b])) is not None:
                heappush(queue, (r, a, parts[a], parts[b]))
    return [p for p in parts if p is not None]
