"""Companions of a question: by text against a comparison of all pairs, and by common users."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import regex

from trendlake.operators.personal import also_favorited

from conftest import rows_of


def all_similarities(rows) -> tuple[list[int], np.ndarray]:
    texts = [regex.sub("<[^>]*>", " ", f"{r._Title or ''} {r._Body or ''}") for r in rows]
    counts = [Counter(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t)) for t in texts]
    holders = Counter(w for c in counts for w in c)
    column = {w: i for i, w in enumerate(holders)}
    weights = np.zeros((len(rows), len(column)))
    for i, c in enumerate(counts):
        for w, n in c.items():
            weights[i, column[w]] = n * math.log(len(rows) / holders[w])
    weights /= np.maximum(np.linalg.norm(weights, axis=1), 1e-12)[:, None]
    return [r._Id for r in rows], weights @ weights.T


def test_favorites_of_busy_users_are_paired_in_blocks(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/topic_favorites.parquet")
    assert rows_of(also_favorited(events, block=3)) == rows_of(also_favorited(events, block=10**9))
