"""Benchmark items found in documents, whole or with small edits.

Q-gram lemma: an item of n characters that stands in a text with at most e edits
still shares n - q + 1 - e * q runs of q characters with it, near one diagonal.
So shared q-grams are counted in diagonal bands, each overlapping the next by
half; regions that reach the bound are aligned within the band, which tells the
exact number of edits.

Items are a query set: they are handled in blocks of bounded size, and each
block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import portions

GRAM = 12
#: Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.05
#: Characters of items whose q-grams one task holds at a time.
BLOCK_CHARS = 4_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def characters(text: str) -> np.ndarray:
    """Code points in lower case, each run of white space as one space."""
    return np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le", "replace"), np.uint32)


def grams(chars: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` characters."""
    done, values = 1, (chars.astype(np.uint64) + np.uint64(1)) * _ODD
    while done < size:
        step = min(done, size - done)
        values = values[: len(values) - step] * _ODD + values[step:]
        values ^= values >> np.uint64(32)
        done += step
    return values


def edits_within(item: np.ndarray, text: np.ndarray, most: int) -> int:
    """Fewest edits that turn the item into any stretch of the text, or `most` + 1 if more are needed.

    Works row by row over the item, on a band of diagonals: from `most` before the
    text's start to `most` beyond where an item that ends with the text would begin.
    Other cells can't belong to an alignment with so few edits.
    """
    width = len(text) - len(item) + 2 * most + 1
    if width <= most:
        return most + 1
    diagonals = np.arange(width)
    outside = np.full(most, np.iinfo(np.uint32).max, np.uint32)
    padded = np.concatenate([outside, text, outside])
    row = np.where(diagonals < most, len(item) + most, 0)  # an alignment can't begin before the text
    for i, char in enumerate(item):
        new = row + (padded[i : i + width] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - diagonals) + diagonals  # insertions run along the row
        if row.min() > most:
            return most + 1
    return min(int(row[: width - most].min()), most + 1)


class ItemIndex:
    """Q-grams of a block of items, to find these in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, gram: int):
        self.items = [(i, c) for i, text in items if len(c := characters(text))]
        self.gram = gram
        self.edits = np.array([int(edit_share * len(c)) for _, c in self.items], np.int64)
        # An item too short for the lemma at this length has to stand as it is.
        self.need = np.array([len(c) - gram + 1 for _, c in self.items], np.int64) - self.edits * gram
        self.edits[self.need < 1] = 0
        self.need = np.where(self.need < 1, np.array([max(1, len(c) - gram + 1) for _, c in self.items], np.int64), self.need)
        found = [grams(c, gram) for _, c in self.items if len(c) >= gram]
        numbers = [k for k, (_, c) in enumerate(self.items) if len(c) >= gram]
        self.short = [k for k, (_, c) in enumerate(self.items) if len(c) < gram]
        hashes = np.concatenate([np.empty(0, np.uint64), *found])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.array(numbers, np.int64), list(map(len, found)))[order]
        self.at = np.concatenate([np.empty(0, np.int64), *map(np.arange, map(len, found))]).astype(np.int64)[order]
        # A small table of hash prefixes answers for most q-grams of a text that no item has them.
        self.shift = np.uint64(64 - max(16, len(hashes).bit_length() + 4))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.hashes >> self.shift] = True

    def candidates(self, chars: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, start) of regions with enough shared q-grams; start is where the item's first character would be."""
        if len(chars) < self.gram:
            return set()
        values = grams(chars, self.gram)
        places = np.flatnonzero(self.seen[values >> self.shift])
        low = np.searchsorted(self.hashes, values[places], side="left")
        n = np.searchsorted(self.hashes, values[places], side="right") - low
        hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        places, item = np.repeat(places, n), self.item[hit]
        text = np.searchsorted(bounds, places, side="right") - 1
        inside = places + self.gram <= bounds[text + 1]
        text, item, start = text[inside], item[inside], (places - self.at[hit])[inside]
        width, regions = 2 * (self.edits[item] + 1), set()
        # Diagonals at most `edits` apart share a band of either set.
        for shift in (0, 1):
            band = (start + shift * width // 2) // width
            keys = np.stack([text, item, band])
            unique, inverse, counts = np.unique(keys, axis=1, return_inverse=True, return_counts=True)
            enough = counts >= self.need[unique[1]]
            first = np.full(len(counts), np.iinfo(np.int64).max)
            np.minimum.at(first, inverse.ravel(), start)
            regions |= set(zip(unique[0][enough].tolist(), unique[1][enough].tolist(), first[enough].tolist()))
        return regions

    def find(self, texts: list[np.ndarray]) -> list[tuple[int, int, int]]:
        """(text, item_id, edits) of every item that stands in a text."""
        bounds = np.cumsum([0, *map(len, texts)])
        chars = np.concatenate([np.empty(0, np.uint32), *texts])
        best: dict[tuple[int, int], int] = {}
        for text, item, start in self.candidates(chars, bounds):
            _, wanted = self.items[item]
            most = int(self.edits[item])
            region = chars[max(bounds[text], start - most) : min(bounds[text + 1], start + len(wanted) + 2 * most + 1)]
            edits = edits_within(wanted, region, most)
            if edits <= most:
                best[text, item] = min(edits, best.get((text, item), edits))
        for item in self.short:
            wanted = self.items[item][1].tobytes()
            for text, c in enumerate(texts):
                at = (octets := c.tobytes()).find(wanted)
                while at >= 0 and at % 4:
                    at = octets.find(wanted, at + 1)
                if at >= 0:
                    best[text, item] = 0
        return [(text, self.items[item][0], edits) for (text, item), edits in best.items()]


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Items in lists of at most `block_chars` characters, read as they are needed."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").distinct().toLocalIterator():
        if held and size + len(row[1]) > block_chars:
            yield held
            held, size = [], 0
        held.append((row[0], row[1]))
        size += len(row[1])
    if held:
        yield held


def find_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, gram: int = GRAM,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, text_hash, item_id, edits`` for every benchmark item that a document holds.

    Texts are compared in lower case with single spaces.  An item counts as held
    if at most ``edit_share`` of its characters are edited; one too short for
    the q-gram bound has to stand unchanged.  Null and blank texts and items
    hold nothing.  A repeated row gives its own rows; items with equal ids and texts
    count once.  ``text_hash`` tells apart documents that share an id.
    """
    schema = "doc_id long, text_hash long, item_id long, edits int"
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))

    def search(items: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, edit_share, gram)
            for batch in batches:
                at, rows = 0, []
                for some in portions((x.as_py() or "" for x in batch.column("text")), 60_000):
                    rows += [(at + text, item, edits) for text, item, edits in index.find([characters(t) for t in some])]
                    at += len(some)
                if rows:
                    of, item, edits = zip(*rows)
                    ids, hashes = (batch.column(k).take(pa.array(of)) for k in ("doc_id", "text_hash"))
                    yield pa.RecordBatch.from_arrays([ids, hashes, pa.array(item, pa.int64()), pa.array(edits, pa.int32())],
                                                     ["doc_id", "text_hash", "item_id", "edits"])

        return run

    found = None
    for items in item_blocks(benchmark, block_chars):
        part = texts.mapInArrow(search(items), schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    held = find_items(docs, benchmark, **limits).select(
        F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_text")).distinct()
    return docs.join(held, (F.coalesce(docs["doc_id"].cast("long"), F.lit(0)) == held["_id"])
                     & (F.xxhash64(docs["text"]) == held["_text"]), "left_anti")
