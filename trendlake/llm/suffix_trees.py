"""Repeated passages by suffix trees over groups of suffixes that share a prefix.

Suffixes are split by their first words.  A prefix with more suffixes than fit in
memory is made longer, so prefixes have different lengths and groups similar
sizes.  Each group's subtree is built from the top: at each step, its nodes branch by
the words that follow.  Nodes at least a window deep with more than one leaf are
repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from trendlake.llm.repeats import WordUnits, remove_repeats

#: Suffixes whose subtree is built at once.
GROUP_SUFFIXES = 500_000


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, depth: int, limit: int) -> Iterator[tuple[np.ndarray, int]]:
    """Split suffixes by prefixes of up to `depth` words into groups of at most `limit`.

    Yields the suffixes of a group, and the length of the prefix they all share.
    Short prefixes are put together while they fit; a group of more than `limit`
    suffixes shares all `depth` words.
    """
    waiting = [(suffixes, 0)]
    while waiting:
        group, shared = waiting.pop()
        if len(group) <= limit or shared == depth:
            yield group, shared
            continue
        following = words[group + shared]
        order = np.argsort(following, kind="stable")
        group, following = group[order], following[order]
        edges = np.append(np.flatnonzero(np.diff(following, prepend=-1)), len(group))
        start = 0
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a > limit:
                if start < a:
                    yield group[start:a], shared
                waiting.append((group[a:b], shared + 1))
                start = b
            elif b - start > limit:
                yield group[start:a], shared
                start = a
        if start < len(group):
            yield group[start:], shared


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, shared: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves below the tree's internal nodes at `depth` words, and the node of each.

    A leaf that parts from all others higher up is dropped there, so ever fewer
    suffixes are read further.
    """
    node = np.zeros(len(suffixes), np.int64)
    while shared < depth and len(suffixes):
        branch = node * (int(words.max()) + 1) + words[suffixes + shared]
        _, node, leaves = np.unique(branch, return_inverse=True, return_counts=True)
        inner = leaves[node] > 1
        suffixes, node, shared = suffixes[inner], node[inner], shared + 1
    return (suffixes, node) if len(suffixes) > 1 else (suffixes[:0], node[:0])


def shared_windows(texts: list[bytes], anchors: np.ndarray, leads: np.ndarray, window: int,
                   limit: int = GROUP_SUFFIXES) -> list[np.ndarray]:
    """For each text, which windows of `window` words also start elsewhere in these texts."""
    codes: dict[bytes, int] = {}
    parts = [[codes.setdefault(w, len(codes)) for w in t.split()] for t in texts]
    words = np.fromiter((c for p in parts for c in p), np.int64)
    sizes = np.array([len(p) for p in parts])
    n_windows = sizes - window + 1
    of = np.repeat(np.arange(len(texts)), n_windows)
    suffixes = (np.cumsum(sizes) - sizes)[of] + np.arange(len(of)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    repeated = np.zeros(len(words), bool)
    for group, shared in prefix_groups(words, suffixes, window, limit):
        repeated[deep_nodes(words, group, shared, window)[0]] = True
    return np.split(repeated[suffixes], np.cumsum(n_windows)[:-1])


def remove_repeated_passages(docs: DataFrame, window: int = 35, **limits) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts elsewhere; see ``remove_repeats``."""
    return remove_repeats(docs, WordUnits, window, shared_windows, **limits)
