"""Near-duplicates by SimHash: fingerprints within a few bits of each other.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles.  Two fingerprints are linked if at most ``radius`` bits differ,
and linked documents form groups.  All links are found: fingerprints cut into
``radius + 1`` bands agree in at least one band, so those that share a band meet
in a bucket, where tiles of them are compared exactly with numpy.  Tile pairs
whose population counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.components import linked_components
from trendlake.session import ensure_checkpoint_dir

#: Rows of a bucket that one task compares with as many others.
TILE_ROWS = 4096
#: Side of the blocks compared in one numpy step.
BLOCK = 512
SEED = 42


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every run of `size` words, A-Z in lower case; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())),
                       np.uint64, len(starts))


def fingerprint(text: bytes | None, size: int) -> int:
    """64 bits, each set if it is set in over half the shingle hashes; 0 without words."""
    hashes = shingle_hashes(text or b"", size)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        octets = hashes[at : at + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [fingerprint(x.as_py(), shingle_words) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes: each node with the least of its group."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def near_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between all values at most `radius` bits apart, compared block by block."""
    values = np.unique(values)
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    values, ones = values[order], ones[order].astype(np.int64)
    found = [(values[:0], values[:0])]
    for i in range(0, len(values), BLOCK):
        for j in range(i, len(values), BLOCK):
            if ones[j] - ones[min(i + BLOCK, len(values)) - 1] > radius:
                break
            x, y = values[i : i + BLOCK], values[j : j + BLOCK]
            a, b = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
            if i == j:
                a, b = a[a < b], b[a < b]
            if len(a):
                found.append(spanning_links(x[a], y[b]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return spanning_links(a, b) if len(a) else (a, b)


def _compare(radius: int):
    """Rows (group, fingerprint) in order of group to links within the groups."""
    def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.diff(groups)) + 1
        starts, ends = np.append(0, edge), np.append(edge, len(groups))
        found = [near_pairs(values[a:b], radius) for a, b in zip(starts, ends) if b - a > 32]
        size = np.repeat(ends - starts, ends - starts)
        small = size <= 32
        groups, values = groups[small], values[small]
        for step in range(1, 32):
            same = np.flatnonzero(groups[step:] == groups[:-step])
            if not len(same):
                break
            near = same[np.bitwise_count(values[same] ^ values[same + step]) <= radius]
            found.append((values[near], values[near + step]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found)) if found else (values[:0].view(np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(groups, groups[-1])  # the last group may go on in the next batch
            if whole:
                yield links(groups[:whole], values[:whole])
            groups, values = groups[whole:], values[whole:]
        if len(groups):
            yield links(groups, values)

    return run


def fingerprint_links(prints: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``radius`` bits apart.

    ``prints`` has one column, without repeats.  A bucket of over ``tile_rows``
    is dealt into tiles by population count and hash, and each pair of tiles
    within the radius is a group of its own, so no task gets a whole large bucket.
    """
    value = F.col(prints.columns[0])
    width = -(-64 // (radius + 1))
    bands = F.array(*[F.struct(F.lit(k).alias("band"), F.shiftrightunsigned(value, k * width)
                               .bitwiseAND((1 << width) - 1).alias("bits")) for k in range(radius + 1)])
    rows = prints.select(value.alias("print"), F.explode(bands).alias("b")).select("print", "b.band", "b.bits")
    large = (rows.groupBy("band", "bits").count().where(F.col("count") > 1)
             .select("band", "bits", F.when(F.col("count") > tile_rows, F.ceil(F.col("count") / tile_rows)).alias("parts")))
    rows = rows.join(large, ["band", "bits"])
    ones, parts = F.bit_count("print"), F.col("parts").cast("int")
    tile = ones * parts + F.pmod(F.xxhash64("print"), parts).cast("int")
    others = F.sequence(F.greatest(ones - radius, F.lit(0)) * parts, (ones + radius + 1) * parts - 1)
    pairs = F.when(parts.isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda t: F.least(t, tile) * 1_000_003 + F.greatest(t, tile)))
    groups = rows.select("print", "band", "bits", F.explode(pairs).alias("pair")).select(
        F.xxhash64("band", "bits", "pair").alias("group"), "print")
    return (groups.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_compare(radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id
    that links lead to, the document itself included.  Null, empty and blank
    texts have fingerprint zero and are linked like any other.  A row with a
    null doc_id keeps it and takes part in the links; repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = linked_components(fingerprint_links(distinct.select("fingerprint"), radius))
    labelled = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = labelled.join(least, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
