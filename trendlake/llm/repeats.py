"""Removing stretches of text that occur more than once in a collection.

A window is a stretch of fixed length, in bytes or words.  If a window's content
also starts anywhere else, the window's units are removed.  Copies of text are
collapsed before they are compared:

1. Texts are cut into segments, runs of windows with one anchor (see ``anchors``).
   Only segments whose anchor occurs again can hold repeats.
2. Segments of equal content form a class.  A class with several members repeats
   as a whole.
3. One member of each class that shares its anchor with other classes lends its
   text, and these are searched for windows in common, anchor by anchor.
4. What was found returns to all members, and each text is cut once.

Step 3 is where the ways to search differ; it is passed in as ``search``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.anchors import CHUNK_UNITS, segments
from trendlake.llm.words import portions
from trendlake.session import ensure_checkpoint_dir

#: Classes of one anchor that a task searches together; beyond it their windows are counted by digest.
MAX_CLASSES = 20_000
#: Bytes of segments searched together.
SEARCH_BYTES = 200_000
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class ByteUnits:
    """Texts as UTF-8 bytes."""

    gram_share, joint = 4, b""

    def split(self, text: bytes) -> bytes:
        return text

    def values(self, units: bytes) -> np.ndarray:
        return _BYTE_VALUES[np.frombuffer(units, np.uint8)]

    def keep(self, units: bytes, kept: np.ndarray) -> bytes:
        return np.frombuffer(units, np.uint8)[kept].tobytes()


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class WordUnits:
    """Texts as words, separated by ASCII white space."""

    gram_share, joint = 3, b" "

    def __init__(self) -> None:
        self.hashes = _WordHashes()

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def values(self, units: list[bytes]) -> np.ndarray:
        if len(self.hashes) > 400_000:
            self.hashes.clear()
        return np.fromiter(map(self.hashes.__getitem__, units), np.uint64, len(units))

    def keep(self, units: list[bytes], kept: np.ndarray) -> bytes:
        return b" ".join([w for w, k in zip(units, kept.tolist()) if k])


def _segments(units, texts: Iterable, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per portion of texts: text number, first window, windows, units before the anchor, anchor, digest."""
    pieces = ((i, at, x[at : at + CHUNK_UNITS + window - 1]) for i, x in enumerate(texts)
              for at in range(0, max(1, len(x) - window + 1), CHUNK_UNITS))
    held, size = [], 0
    for piece in chain(pieces, [None]):
        if held and (piece is None or size + len(piece[2]) > CHUNK_UNITS):
            values = np.concatenate([units.values(x) for _, _, x in held])
            bounds = np.cumsum([0] + [len(x) for _, _, x in held])
            of, first, last, anchor, at = segments(values, bounds, window, window // units.gram_share)
            octets, digest = memoryview(values.astype("<u8").tobytes()), xxhash.xxh64_intdigest
            digests = np.fromiter((digest(octets[8 * a : 8 * b]) for a, b in zip(first.tolist(), (last + window).tolist())),
                                  np.uint64, len(first))
            numbers, offsets = (np.array([x[k] for x in held], np.int64) for k in (0, 1))
            yield numbers[of], first - bounds[of] + offsets[of], last - first + 1, at - first, anchor.view(np.int64), digests.view(np.int64)
            held, size = [], 0
        if piece and len(piece[2]) >= window:
            held.append(piece)
            size += len(piece[2])


def _occurrences(units_type: type, window: int, collapse: bool):
    """Texts to segments; those of equal content in one portion count as one if `collapse`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = units_type()
        for batch in batches:
            at = 0
            for texts in portions((x.as_py() or b"" for x in batch.column("text").cast(pa.binary())), 8_000_000):
                ids, marks = (batch.column(k).slice(at, len(texts)).to_numpy() for k in ("id", "mark"))
                at += len(texts)
                found = list(_segments(units, map(units.split, texts), window))
                if not found:
                    continue
                of, first, n_windows, lead, anchor, digest = (np.concatenate(x) for x in zip(*found))
                n, shape = np.ones(len(of), np.int64), n_windows << 16 | lead
                if collapse:
                    _, keep, n = np.unique(anchor ^ (digest * 31), return_index=True, return_counts=True)
                    of, first, shape, anchor, digest = (x[keep] for x in (of, first, shape, anchor, digest))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor, digest, ids[of], marks[of], first, shape, n)],
                    ["anchor", "digest", "id", "mark", "first", "shape", "n"])

    return run


def _lend_texts(units_type: type, window: int):
    """Texts with wanted segments to the content of these, or to digests of each window if there are too many to search."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = units_type()
        names = ["anchor", "digest", "lead", "text", "at", "left", "right"]
        for batch in batches:
            for text, wanted in zip(batch.column("text").cast(pa.binary()), batch.column("wanted")):
                parts, rows = units.split(text.as_py()), []
                for w in wanted.as_py():
                    n, lead = w["shape"] >> 16, w["shape"] & 0xFFFF
                    piece = parts[w["first"] : w["first"] + n + window - 1]
                    if not w["many"]:
                        rows.append((w["anchor"], w["digest"], lead, piece if isinstance(piece, bytes) else b" ".join(piece), None, None, None))
                        continue
                    for k in range(n):
                        one = piece[k : k + window]
                        octets = one if isinstance(one, bytes) else b" ".join(one)
                        d = xxhash.xxh3_128_intdigest(octets)
                        rows.append((w["anchor"], w["digest"], lead, None, k, (d >> 64) - (1 << 63), (d & (1 << 64) - 1) - (1 << 63)))
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return run


def flags_to_spans(flags: np.ndarray) -> list[int]:
    """Starts and ends of the runs of true values, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).tolist()


def _search_groups(search: Callable, window: int):
    """Segments in order of anchor to the windows that each shares with another."""
    def found(rows: dict[str, list]) -> pa.RecordBatch:
        flags = search(rows["text"], np.array(rows["anchor"], np.int64), np.array(rows["lead"], np.int64), window)
        keep = [(a, d, spans) for a, d, f in zip(rows["anchor"], rows["digest"], flags) if (spans := flags_to_spans(f))]
        a, d, spans = zip(*keep) if keep else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(d, pa.int64()), pa.array(spans, pa.list_(pa.int64()))],
                                          ["anchor", "digest", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {k: [] for k in ("anchor", "digest", "lead", "text")}, 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in held)):
                if size > SEARCH_BYTES and row[0] != held["anchor"][-1]:
                    yield found(held)
                    held, size = {k: [] for k in held}, 0
                for column, x in zip(held.values(), row):
                    column.append(x)
                size += len(row[3])
        if size:
            yield found(held)

    return run


def _cut(units_type: type, window: int):
    """Texts with spans of repeated windows to what is left of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = units_type()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                parts, spans = units.split(text.as_py() or b""), spans.as_py()
                gone = np.zeros(len(parts), bool)
                if spans:
                    edges = np.array([x for s in spans for x in s], np.int64).reshape(-1, 2)
                    change = np.bincount(edges[:, 0], minlength=len(parts) + 1)
                    change = change - np.bincount(edges[:, 1] + window - 1, minlength=len(parts) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                left = units.keep(parts, ~gone) if spans else units.joint.join(parts) if isinstance(parts, list) else parts
                rows.append((len(parts), int(gone.sum()), len(flags_to_spans(gone)) // 2, left))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.binary()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in columns[3]], pa.string())],
                ["id", "mark", "n_units", "n_removed", "n_spans", "kept", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, units_type: type, window: int, search: Callable,
                   max_classes: int = MAX_CLASSES) -> DataFrame:
    """Cut every repeated window out of every text.

    Returns ``doc_id, n_units, n_removed, n_spans, kept, kept_sha256`` for every
    row: units before, units removed, runs removed, what is left (as UTF-8
    bytes) and its digest.  Null texts are empty.  Null and repeated ids stay;
    a repeated row repeats the text, so its windows go from both.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # The mark tells apart rows that share an id, and its lowest bit those without one.
    digest = F.xxhash64("text")
    rows = docs.select("doc_id", F.col("text").cast("string")).select(
        F.coalesce(F.col("doc_id").cast("long"), digest).alias("id"),
        (digest.bitwiseAND(0xFFFFFE) + F.col("doc_id").isNull().cast("long")).alias("mark"), "text")
    schema = "anchor long, digest long, id long, mark long, first long, shape long, n long"

    by_anchor = Window.partitionBy("anchor")
    classes = (rows.mapInArrow(_occurrences(units_type, window, True), schema).repartition("anchor")
               .groupBy("anchor", "digest").agg(F.sum("n").alias("n"), F.min(F.struct("id", "mark", "first", "shape")).alias("of"))
               .withColumns({"all": F.sum("n").over(by_anchor), "classes": F.count(F.lit(1)).over(by_anchor)})
               .where("all > 1").select("anchor", "digest", "n", "classes", "of.*").checkpoint())
    copied = classes.where("n > 1").select("anchor", "digest", F.array(F.lit(0).cast("long"), F.shiftright("shape", 16)).alias("spans"))

    many = F.col("classes") > max_classes
    wanted = (classes.where("n = 1 OR classes > 1").groupBy("id", "mark")
              .agg(F.collect_list(F.struct("anchor", "digest", "first", "shape", many.alias("many"))).alias("wanted")))
    lent = rows.join(wanted.where(F.size("wanted") > 0), ["id", "mark"]).select("text", "wanted").mapInArrow(
        _lend_texts(units_type, window), "anchor long, digest long, lead long, text binary, at long, left long, right long")
    shared = (lent.where("text IS NOT NULL").select("anchor", "digest", "lead", "text").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_search_groups(search, window), "anchor long, digest long, spans array<long>"))
    if classes.where(many).limit(1).count():
        windows = lent.where("text IS NULL")
        twice = windows.groupBy("left", "right").count().where("count > 1").select("left", "right")
        shared = shared.unionByName(windows.join(twice, ["left", "right"]).select("anchor", "digest", F.array("at", F.col("at") + 1).alias("spans")))
    # A class that repeats as a whole lent its text for others, not for itself.
    shared = shared.join(copied.select("anchor", "digest"), ["anchor", "digest"], "left_anti")

    found = (rows.mapInArrow(_occurrences(units_type, window, False), schema).select("anchor", "digest", "id", "mark", "first")
             .join(copied.unionByName(shared), ["anchor", "digest"])
             .groupBy("id", "mark").agg(F.collect_list(F.transform("spans", lambda x: x + F.col("first"))).alias("spans")))
    cut = rows.join(found, ["id", "mark"], "left").select("id", "mark", "text", "spans").mapInArrow(
        _cut(units_type, window), "id long, mark long, n_units long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return cut.select(F.when(F.col("mark") % 2 == 0, F.col("id")).alias("doc_id"), "n_units", "n_removed", "n_spans", "kept", "kept_sha256")
