"""Anchors: a sparse choice of positions that equal stretches of text share.

Every window of `window` units holds one anchor, the gram of `gram` units with
the smallest hash in it. The choice depends on the window's content alone, so
two equal windows always have equal anchors at equal offsets. Neighbouring
windows mostly share their anchor; each such run of windows is one segment, and
a text has about two segments in `window - gram` units. A window can only occur
again if its anchor does, which lets repeats be searched among few segments.
"""

from __future__ import annotations

import numpy as np

_POSITION_BITS = np.uint64(26)
_POSITIONS = np.uint64((1 << 26) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Units handled together, few enough that the arrays below stay in a core's cache.
CHUNK_UNITS = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of `gram` values, built from runs of half the length."""
    done, hashes = 1, values
    while done < gram:
        step = min(done, gram - done)
        hashes = mix(hashes[: len(hashes) - step] * _ODD + hashes[step:])
        done += step
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` neighbouring values, in linear time."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def segments(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, over texts laid end to end.

    values: a 64-bit hash per unit; bounds: where each text starts, and the end.
    Returns per segment: text number, first window's start, last window's start,
    and the anchor's hash and position. Positions count from the first text.
    """
    empty = tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    if len(values) < window:
        return empty
    if len(values) > int(_POSITIONS):
        raise ValueError("too many units at once; pass fewer texts, or cut a text with overlap")
    grams = gram_hashes(values, gram)
    at = np.arange(len(grams), dtype=np.uint64)
    least = sliding_min((grams & ~_POSITIONS) | at, window - gram + 1)
    anchor = (least & _POSITIONS).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    whole = np.arange(len(anchor)) + window <= bounds[1:][text]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & whole)
    if not len(first):
        return empty
    edge = np.flatnonzero(np.append(new | ~whole, True))
    last = edge[np.searchsorted(edge, first, side="right")] - 1
    return text[first], first, last, grams[anchor[first]], anchor[first]
