"""Sorting the suffixes of many short byte strings in two stages.

Only suffixes that are smaller than their successor are compared with each
other. The others follow from one scan over the buckets of first bytes: when
a suffix is reached in sorted order, the one that starts a byte earlier takes
the next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(parts: list[bytes], wanted: list[int], depth: int) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Order of the first ``wanted[i]`` suffixes of each part, by their first ``depth`` bytes.

    Returns positions in sorted order, the joined text and where each part starts in it. In that text every part
    is followed by one byte that belongs to none.
    """
    text = b"\0".join([*parts, b""])
    size = np.array([len(p) + 1 for p in parts], dtype=np.int64)
    start = np.cumsum(size) - size
    ends = start + size - 1
    t = np.frombuffer(text, dtype=np.uint8).astype(np.int16)
    t[ends] = -1  # the end of a part is smaller than any byte

    # A suffix is smaller than its successor if the next change of byte goes up.
    n = len(t)
    after = np.append(t[1:], -1)
    change = np.where(t != after, np.arange(n), n - 1)
    change = np.minimum.accumulate(change[::-1])[::-1]
    rises = t[change] < after[change]
    rises[ends] = False

    # Wanted suffixes, and those after the last wanted one that lead to a suffix sorted directly.
    last = start + np.array(wanted, dtype=np.int64) - 1
    stop = np.where(rises, np.arange(n), n - 1)
    stop[ends] = ends
    stop = np.minimum.accumulate(stop[::-1])[::-1][last]
    mark = np.zeros(n + 1, dtype=np.int64)
    np.add.at(mark, start, 1)
    np.add.at(mark, stop + 1, -1)
    used = np.cumsum(mark[:-1]) > 0

    direct = np.flatnonzero(used & rises)
    limit = np.minimum(direct + depth, ends[np.searchsorted(ends, direct)])
    keys = [text[a:b] for a, b in zip(direct.tolist(), limit.tolist(), strict=True)]
    direct = direct[np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=np.int64)]
    del keys

    induced = used & ~rises
    induced[ends] = False
    cuts = np.searchsorted(t[direct], np.arange(-1, 257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    waiting[0].append(ends)
    out = []
    for byte in range(-1, 256):
        found, level = [], waiting[byte + 1]
        level = np.concatenate(level) if level else np.zeros(0, np.int64)
        while len(level):
            found.append(level)
            before = level[level > 0] - 1
            level = before[induced[before] & (t[before] == byte)]
        bucket = np.concatenate([*found, direct[cuts[byte + 1] : cuts[byte + 2]]])
        if byte >= 0:
            out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (t[before] > byte)]
        if len(before):
            order = np.argsort(t[before], kind="stable")
            before = before[order]
            first = t[before]
            places = np.flatnonzero(np.diff(first, prepend=-2))
            for a, b in zip(places, np.append(places[1:], len(before)), strict=True):
                waiting[int(first[a]) + 1].append(before[a:b])
    order = np.concatenate(out) if out else np.zeros(0, np.int64)
    part = np.searchsorted(ends, order)
    return order[order <= last[part]], text, start


def common_prefixes(order: np.ndarray, text: bytes, depth: int) -> np.ndarray:
    """For each suffix in sorted order, whether it shares its first ``depth`` bytes with the one before it."""
    raw = np.frombuffer(text + bytes(depth + 8), dtype=np.uint8)
    words = np.ndarray(len(raw) - 7, dtype=np.uint64, buffer=raw, strides=(1,))
    alive = np.arange(1, len(order))
    for step in [*range(0, depth - 7, 8), depth - 8]:
        alive = alive[words[order[alive] + step] == words[order[alive - 1] + step]]
    same = np.zeros(len(order), dtype=bool)
    same[alive] = True
    return same


def repeated_starts(parts: list[bytes], wanted: list[int], depth: int) -> list[np.ndarray]:
    """For each part, which of its first ``wanted`` suffixes begin with ``depth`` bytes that occur elsewhere too."""
    order, text, start = sorted_suffixes(parts, wanted, depth)
    same = common_prefixes(order, text, depth)
    flag = np.zeros(len(text) + 1, dtype=bool)
    flag[order[same]] = True
    flag[order[:-1][same[1:]]] = True
    return [flag[s : s + w] for s, w in zip(start.tolist(), wanted, strict=True)]
