"""Suffix arrays of short texts laid end to end, and what equal windows in them share.

A shard is an array of bytes with the places where windows of ``LENGTH`` bytes start. Its
suffixes are sorted by the method of Larsson and Sadakane: first by their first eight bytes,
then again and again by the rank of the suffix that begins where the known part ends, which
doubles the depth each time; groups of one are left alone. Common prefixes follow from Kasai's
observation that they shrink by one at most from each place to the next.
"""

from __future__ import annotations

import numpy as np

LENGTH = 50
#: Places looked at beyond the start of a window when prefixes are compared.
REACH = 128


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; there are zeros after the end."""
    out = np.concatenate([data, np.zeros(REACH + 8, np.uint8)]).astype(np.uint64)
    for k in (1, 2, 4):
        out = out[:-k] << np.uint64(8 * k) | out[k:]
    return out


def sort_suffixes(words: np.ndarray, n: int) -> np.ndarray:
    """Places 0 to ``n`` in the order of the ``LENGTH`` or more bytes that follow them."""
    order = np.argsort(words[:n])
    sorted_words = words[order]
    first = np.concatenate([[True], sorted_words[1:] != sorted_words[:-1]])
    slot = np.arange(n)
    rank = np.zeros(n + REACH, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, slot, 0)) + 1
    depth = 8
    while depth < LENGTH:
        open_ = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(open_):
            break
        place = order[open_]
        key = rank[place] * (n + 1) + rank[place + depth]
        by = np.argsort(key)
        place, key = place[by], key[by]
        order[open_] = place
        first[open_] = new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[place] = open_[np.maximum.accumulate(np.where(new, slot[:len(new)], 0))] + 1
        depth *= 2
    return order


def common_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes agree from places ``a`` and ``b`` on, up to ``REACH``."""
    out = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    for k in range(0, REACH, 8):
        differ = words[a[left] + k] ^ words[b[left] + k]
        # A byte counts if it and all before it agree.
        out[left] += sum((differ >> np.uint64(8 * j) == 0).astype(np.int64) for j in range(8))
        left = left[differ == 0]
        if not len(left):
            break
    return out


def window_classes(data: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``windows`` (ascending) in suffix order, and for each whether its window
    differs from the one before it."""
    words = eight_bytes(data)
    starts = np.zeros(len(data), bool)
    starts[windows] = True
    order = sort_suffixes(words, len(data))
    order = order[starts[order]]
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    other = before[windows]
    # From here to the next place, both sides move on together: one byte less in common.
    moves = ((windows[1:] == windows[:-1] + 1) & (other[1:] == other[:-1] + 1) & (other[:-1] >= 0)
             & (data[windows[:-1]] == data[other[:-1]]))
    heads = np.concatenate([[0], np.flatnonzero(~moves) + 1])
    prefix = common_prefix(words, windows[heads], np.maximum(other[heads], 0))
    run = np.diff(np.append(heads, len(windows)))
    shared = np.repeat(prefix + heads, run) - np.arange(len(windows))
    same = np.zeros(len(data), bool)
    same[windows] = (shared >= LENGTH) & (other >= 0)
    return order, ~same[order]


def window_texts(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The windows at some places as strings that sort as their suffixes do."""
    return np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places].view(f"S{LENGTH}")[:, 0]


def merge_least(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted strings with a number each, from several shards, as one table with the least
    number of each string. Every shard's strings are looked up by binary search."""
    strings, least = tables[0]
    for others, numbers in tables[1:]:
        at = np.searchsorted(strings, others)
        near = np.minimum(at, len(strings) - 1)
        known = strings[near] == others
        least = least.copy()
        least[near[known]] = np.minimum(least[near[known]], numbers[known])
        strings = np.insert(strings, at[~known], others[~known])
        least = np.insert(least, at[~known], numbers[~known])
    return strings, least
