"""Shards of equal size by histogram sort: find the splitters by counting, then move each document once.

Documents are ordered by a hash of their text, so equal texts are neighbours.
Candidate boundaries ("probes") are laid over the range of keys, and every
partition counts the exact bytes between them.  Where a wanted splitter falls
between two probes that are too far apart, finer probes follow, until each
splitter is within the tolerance.  Only then are documents exchanged.  Ranges
with many documents are divided in the same way, so no task gets a whole shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlake.session import ensure_checkpoint_dir

#: Keys are below 2**KEY_BITS; their lower SPREAD_BITS tell documents with equal texts apart.
KEY_BITS, SPREAD_BITS = 62, 24
FIRST_PROBES, FINER_PROBES = 4096, 256
#: Documents that one task numbers.
RANGE_ROWS = 2_000_000


def order_key(doc_id: str = "doc_id", text: str = "text"):
    """Place of a document in the order that shards follow: by text, then by id."""
    of_text = F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + SPREAD_BITS)
    return F.shiftleft(of_text, SPREAD_BITS).bitwiseOR(F.xxhash64(doc_id).bitwiseAND((1 << SPREAD_BITS) - 1))


def totals_below(keyed: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes and documents with keys below each probe, and the totals, as two rows; the first probe is 0."""
    def position(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(probes, keys.to_numpy(), side="right") - 1)

    counted = keyed.groupBy(F.pandas_udf(position, "long")("key").alias("at")).agg(F.sum("size"), F.count(F.lit(1))).collect()
    between = np.zeros((2, len(probes) + 1), np.int64)
    for at, size, rows in counted:
        between[:, at + 1] = size, rows
    return between.cumsum(axis=1)


def find_splitters(keyed: DataFrame, shards: int, tolerance: float,
                   range_rows: int = RANGE_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probes, documents below each, and the probe at which each shard starts.

    A shard's start is off by at most ``tolerance`` of a shard's bytes, or half of
    the one document (or equal keys) that stands there.
    """
    probes = np.arange(0, 1 << KEY_BITS, (1 << KEY_BITS) // FIRST_PROBES)
    while True:
        size, rows = totals_below(keyed, probes)
        widths = np.diff(probes, append=1 << KEY_BITS)
        wanted = size[-1] * np.arange(1, shards) / shards
        at = np.clip(np.searchsorted(size, wanted, side="right") - 1, 0, len(probes) - 1)
        nearest = at + (size[at + 1] - wanted < wanted - size[at])
        far = np.abs(size[nearest] - wanted) > tolerance * size[-1] / shards
        coarse = np.diff(rows) > range_rows
        coarse[at[far & (np.diff(rows)[at] > 1)]] = True
        open_ranges = np.flatnonzero(coarse & (widths > 1))
        if not len(open_ranges):
            return probes, rows, np.concatenate([[0], nearest])
        finer = [np.unique(np.linspace(0, widths[i], FINER_PROBES, endpoint=False).astype(np.int64)) + probes[i]
                 for i in open_ranges]
        probes = np.unique(np.concatenate([probes, *finer]))


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``size, shard, slot``: shards of near equal bytes, and places in them from 0 without gaps.

    A document's size is that of its text in UTF-8, nothing for a null one, and
    ``overhead`` bytes for what is stored beside it.  All columns are kept, but
    those named like the new ones are replaced.  Null ids and repeated rows are
    placed like any other.  With fewer documents than shards, some shards stay empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + overhead
    keyed = docs.select(order_key().alias("key"), size.alias("size"))
    probes, rows, starts = find_splitters(keyed.checkpoint(), shards, tolerance)

    def place(keys: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(probes, keys.to_numpy(), side="right") - 1
        shard = np.searchsorted(starts, at, side="right") - 1
        return pd.DataFrame({"range": at, "shard": shard, "before": rows[at] - rows[starts[shard]]})

    placed = docs.select(F.struct("*").alias("doc"), size.alias("size"), order_key().alias("key")).withColumn(
        "place", F.pandas_udf(place, "range long, shard int, before long")("key"))
    in_range = Window.partitionBy("place.range").orderBy("key", "doc.doc_id")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return placed.select(*kept, "size", "place.shard", (F.col("place.before") + F.row_number().over(in_range) - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40, tolerance: float = 0.001) -> None:
    """Store ``docs`` as ``assign_shards`` deals them, one folder per shard."""
    assign_shards(docs, shards, tolerance=tolerance).write.partitionBy("shard").parquet(path)
