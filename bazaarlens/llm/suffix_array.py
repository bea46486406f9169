"""Suffix arrays by induced sorting, on whole arrays at a time.

Suffixes are of type S if they are smaller than the next suffix and of type L
otherwise.  The leftmost S suffixes are sorted first: their substrings up to the
next such place are ranked, and the sequence of ranks is sorted in turn, pairs,
then pairs of pairs.  All other suffixes follow by two linear sweeps over the
first characters.  Sorting stops at a given depth, beyond which order is free.
"""

from __future__ import annotations

import numpy as np

_SYMBOLS = 7


def _types(text: np.ndarray) -> np.ndarray:
    """True where the suffix is smaller than its successor (type S)."""
    edge = np.flatnonzero(text[1:] != text[:-1])
    run_end = np.append(edge, len(text) - 1)
    smaller = np.append(text[edge] < text[edge + 1], False)
    return np.repeat(smaller, np.diff(run_end, prepend=-1))


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    order = np.argsort(keys)  # equal keys get one rank, in whatever order
    new = np.diff(keys[order], prepend=keys[order[:1]]) != 0
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(new)
    return rank, int(new.sum()) + 1


def _rank_substrings(coded: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rank the substrings [start, end], a few symbols at a time, going deeper only where some are still tied."""
    def key(at: np.ndarray, last: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for i in range(_SYMBOLS):
            place = at + i
            out = out * 512 + np.where(place <= last, coded[np.minimum(place, len(coded) - 1)], 0)
        return out

    rank, _ = _ranks(key(start, end))
    depth = _SYMBOLS
    open_ = np.flatnonzero(start + depth <= end)
    while len(open_):
        size = np.bincount(rank)
        open_ = open_[size[rank[open_]] > 1]
        if not len(open_):
            break
        deeper, n = _ranks(key(start[open_] + depth, end[open_]))
        finer = np.zeros(len(rank), np.int64)
        finer[open_] = deeper
        rank, _ = _ranks(rank * (n + 1) + finer)
        depth += _SYMBOLS
        open_ = open_[start[open_] + depth <= end[open_]]
    return rank


def _sort_leftmost(text: np.ndarray, small: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost S suffixes in order, compared over at least ``depth`` bytes."""
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(left) < 2:
        return left
    coded = text.astype(np.int64) * 2 + small + 1
    rank = _rank_substrings(coded, left, np.append(left[1:], len(text) - 1)) + 1
    step = 1
    while step <= depth // 2 and step < len(left):  # a substring spans two bytes at least
        after = np.zeros(len(left), np.int64)
        after[:-step] = rank[step:]
        rank, n = _ranks(rank * (len(left) + 2) + after)
        rank += 1
        if n == len(left):
            break
        step *= 2
    return left[np.argsort(rank)]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes of ``text`` (bytes), sorted by at least their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    small = _types(text)
    size = np.bincount(text, minlength=256)
    first = np.concatenate([[0], np.cumsum(size)])
    large = np.bincount(text[~small], minlength=256)
    leftmost = _sort_leftmost(text, small, depth)
    by_char = np.searchsorted(text[leftmost], np.arange(257))
    out = np.empty(n, np.int64)
    free = first[:-1].copy()

    def put(found: np.ndarray, step: int) -> None:
        """Append suffixes to the part of their first character, keeping their order."""
        char = text[found]
        order = np.argsort(char, kind="stable")
        char, found = char[order], found[order]
        count = np.bincount(char, minlength=256)
        within = np.arange(len(char)) - (np.cumsum(count) - count)[char]
        out[free[char] + step * within] = found
        free[:] += step * count

    put(np.array([n - 1]), 1)
    for c in np.flatnonzero(size):  # L suffixes, in ascending order
        done = first[c]
        while done < free[c]:
            part, done = out[done:free[c]], free[c]
            before = part[part > 0] - 1
            put(before[~small[before]], 1)
        before = leftmost[by_char[c]:by_char[c + 1]] - 1
        put(before[~small[before]], 1)
    free[:] = first[1:] - 1
    for c in np.flatnonzero(size)[::-1]:  # S suffixes, in descending order
        done = first[c + 1] - 1
        while done > free[c]:
            part, done = out[free[c] + 1:done + 1][::-1], free[c]
            before = part[part > 0] - 1
            put(before[small[before]], -1)
        part = out[first[c]:first[c] + large[c]][::-1]
        before = part[part > 0] - 1
        put(before[small[before]], -1)
    return out


def new_starts(text: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """Where in ``order`` a suffix differs from the one before it within its first ``width`` bytes.

    All suffixes must have that many.  Neighbours in order mostly differ late, so
    their last bytes are compared first.
    """
    size = min(8, width)
    words = np.ndarray(max(0, len(text) - size + 1), "<u8", text, strides=(1,)) if size == 8 else None
    live = np.arange(1, len(order))
    for at in [*range(width - size, 0, -size), 0] if words is not None else range(width):
        held = text if words is None else words
        live = live[held[order[live] + at] == held[order[live - 1] + at]]
    new = np.ones(len(order), bool)
    new[live] = False
    return np.flatnonzero(new)
