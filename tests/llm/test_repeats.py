"""Removal of repeated bytes and passages against counting every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from trendlake.llm import suffix_sort, suffix_trees
from trendlake.llm.repeats import flags_to_spans


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a passage shared at different places, runs of one letter."""
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 6))) for _ in range(400)]

    def text(n):
        return " ".join(chance.choices(words, k=n))

    passage, base = text(60), text(200)
    edited = base.split(" ")
    edited[90] = "changed"
    return [None, "", "  ", base, base, " ".join(edited), text(50) + " " + passage + " " + text(30), passage, text(10) + "\n" + passage,
            "z" * 500, "ab " * 300, text(3000), "short", "short"]


def _by_counting(texts, split, join, window):
    parts = [split((t or "").encode()) for t in texts]
    cut = [[tuple(p[k : k + window]) for k in range(len(p) - window + 1)] for p in parts]
    seen = Counter(w for ws in cut for w in ws)
    out = []
    for i, (p, ws) in enumerate(zip(parts, cut)):
        gone = np.zeros(len(p), bool)
        for k, w in enumerate(ws):
            if seen[w] > 1:
                gone[k : k + window] = True
        left = join([x for x, g in zip(p, gone) if not g])
        out.append((-1 if i == 3 else i, len(p), int(gone.sum()), len(flags_to_spans(gone)) // 2, hashlib.sha256(left).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("max_classes", [20_000, 1])
@pytest.mark.parametrize("remove, split, join, window", [
    (suffix_sort.remove_repeated_bytes, bytes, bytes, 200),
    (suffix_trees.remove_repeated_passages, bytes.split, b" ".join, 35),
])
def test_removes_what_counting_finds(spark, remove, split, join, window, max_classes):
    texts = _texts()
    docs = spark.createDataFrame([(None if i == 3 else i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, anchor long")
    rows = remove(docs, window=window, max_classes=max_classes).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_units, r.n_removed, r.n_spans, r.kept_sha256) for r in rows)
    assert got == _by_counting(texts, split, join, window)


def test_repeated_ids_are_told_apart(spark):
    one, other = "q" * 150 + "r" * 150, " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, one), (1, other), (2, one)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_units, r.n_removed) for r in suffix_sort.remove_repeated_bytes(docs).collect())
    assert got == sorted([(1, 300, 300), (1, len(other), 0), (2, 300, 300)])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_trees.remove_repeated_passages(docs).count() == 0


def test_merge_sort_orders_suffixes():
    text = bytes(random.Random(5).choices(b"ab", k=3000))
    suffixes = np.arange(2900)
    order = suffix_sort.merge_sort(suffix_sort.HashedText(text), suffixes, suffixes // 700, 100)
    want = [s for g in range(5) for s in sorted(range(g * 700, min(2900, g * 700 + 700)), key=lambda s: text[s : s + 100])]
    assert order.tolist() == want


def test_prefix_groups_are_complete_and_bounded():
    words = np.minimum(np.random.default_rng(1).geometric(0.5, 5000), 6)
    suffixes = np.arange(4900)
    groups = list(suffix_trees.prefix_groups(words, suffixes, 35, 100))
    assert sorted(np.concatenate([g for g, _ in groups]).tolist()) == suffixes.tolist()
    assert max(len(g) for g, _ in groups) <= 100
    assert len({shared for _, shared in groups}) > 1
    for group, shared in groups:
        assert len({tuple(words[s : s + shared]) for s in group}) == 1
