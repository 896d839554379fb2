"""Repeated byte strings by a suffix sort that compares hashes.

Prefix sums of a polynomial hash give the hash of any stretch at once.  Binary
search over them finds how far two suffixes agree, so a mergesort compares two
suffixes in logarithmic time, whatever they share.  Neighbours in the order that
agree over a whole window repeat each other, which their bytes confirm.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from trendlake.llm.repeats import _BYTE_VALUES, ByteUnits, remove_repeats

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class HashedText:
    """A byte string whose stretches can be compared in logarithmic time."""

    def __init__(self, text: bytes):
        self.octets = np.frombuffer(text, np.uint8)
        n = len(text)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
        self.undo = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[self.octets] * powers[:-1], dtype=np.uint64)])

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many units the stretches from a and from b agree in, up to `most`."""
        start_a, start_b, undo_a, undo_b = self.sums[a], self.sums[b], self.undo[a], self.undo[b]
        same, step = np.zeros(len(a), np.int64), 1 << (most.bit_length() - 1)
        while step:
            to = np.minimum(same + step, most)
            equal = (self.sums[a + to] - start_a) * undo_a == (self.sums[b + to] - start_b) * undo_b
            same = np.where(equal, to, same)
            step >>= 1
        return same

    def before(self, a: np.ndarray, b: np.ndarray, most: int, ties: np.ndarray) -> np.ndarray:
        """Whether the stretch from a sorts before that from b; `ties` says what holds for equal ones."""
        same = self.common(a, b, most)
        at = np.minimum(same, most - 1)
        return np.where(same == most, ties, self.octets[a + at] < self.octets[b + at])


def merge_sort(text: HashedText, suffixes: np.ndarray, groups: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of each group by their first `depth` bytes.

    Equal group numbers stand together.  All runs of one width are merged at the
    same time: each suffix finds its place in the neighbouring run by binary search.
    """
    edges = np.append(np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)), len(groups))
    sizes = np.diff(edges)
    start, end = np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes)
    order, width = suffixes.copy(), 1
    active = np.flatnonzero(end - start > 1)
    while len(active):
        first, last = start[active], end[active]
        place = active - first
        run = place // width
        other = np.minimum(first + (run ^ 1) * width, last)
        low, high = other.copy(), np.minimum(other + width, last)
        right, own = run % 2 == 1, order[active]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = text.before(order[middle], own[open_], depth, right[open_])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        order[first + (run & ~1) * width + place % width + low - other] = own
        width *= 2
        active = active[last - first > width]
    return order


def shared_windows(texts: list[bytes], anchors: np.ndarray, leads: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text, which of its windows also stand in another text of the same anchor.

    leads: bytes before the anchor.  Equal windows have their anchor at the same
    offset, so only suffixes that agree in both are sorted together.
    """
    text = HashedText(b"".join(texts))
    sizes = np.array([len(t) for t in texts])
    n_windows = sizes - window + 1
    of = np.repeat(np.arange(len(texts)), n_windows)
    within = np.arange(len(of)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    suffixes = (np.cumsum(sizes) - sizes)[of] + within
    _, number = np.unique(anchors, return_inverse=True)
    groups = number[of] * (2 * window + 1) + leads[of] - within + window
    by_group = np.argsort(groups, kind="stable")
    groups = groups[by_group]
    owner = np.empty(len(text.octets), np.int64)
    owner[suffixes] = np.arange(len(suffixes))
    order = merge_sort(text, suffixes[by_group], groups, window)

    repeated = np.zeros(len(suffixes), bool)
    pairs = np.flatnonzero(groups[1:] == groups[:-1])
    a, b = order[pairs], order[pairs + 1]
    equal = text.common(a, b, window) == window
    a, b = a[equal], b[equal]
    rows = np.lib.stride_tricks.sliding_window_view(text.octets, window)
    for at in range(0, len(a), 50_000):
        some = slice(at, at + 50_000)
        if (rows[a[some]] != rows[b[some]]).any():
            return _shared_by_content(texts, window)
    repeated[owner[a]] = repeated[owner[b]] = True
    return np.split(repeated, np.cumsum(n_windows)[:-1])


def _shared_by_content(texts: list[bytes], window: int) -> list[np.ndarray]:
    """The same by comparing bytes; used if two different stretches had one hash."""
    seen: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - window + 1):
            seen[t[k : k + window]] = seen.get(t[k : k + window], 0) + 1
    return [np.array([seen[t[k : k + window]] > 1 for k in range(len(t) - window + 1)]) for t in texts]


def remove_repeated_bytes(docs: DataFrame, window: int = 200, **limits) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts elsewhere; see ``remove_repeats``."""
    return remove_repeats(docs, ByteUnits, window, shared_windows, **limits)
