"""How quality filters interact: what each removes in every order of applying them.

A document's failures form a mask, so all that matters of a corpus is how many
documents stand in each of the 32 cells of five filters.  A Gray-code walk visits
all subsets of filters and toggles one filter at a time: each cell keeps a
counter of active filters that it fails, and joins or leaves the survivors as
that counter reaches or leaves zero.  The survivors of the 32 subsets are stored;
every step of every order is a difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
#: Bit of the filter that looks for copies; all others judge a text by itself.
COPY_BIT = 1 << FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text):
    """Mask of the filters that a text fails by itself, as a column.

    A: under 50 words; B: under 65% of the words are distinct; C: over 5% of the
    characters are in A-Z; D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = (F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
             100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]"))
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask of failures: ``part, mask, docs, good, toxic``.

    Equal texts fail the same filters, so they are counted together before they
    meet; one of each text, that with the smallest doc_id, doesn't count as a copy.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                         text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = {name: F.coalesce(F.col(name), F.lit(False)).alias(name) for name in ("good", "toxic")}
    alike = (judged.join(labelled, "doc_id", "left").select("doc_id", "part", "mask", "digest", *flag.values())
             .groupBy("digest", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("least")))
    by_id = Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), "part", "good", "toxic")
    alike = alike.withColumn("first", (F.row_number().over(by_id) == 1).cast("long"))
    split = F.explode(F.array(F.struct("mask", F.col("first").alias("docs")),
                              F.struct((F.col("mask") + COPY_BIT).alias("mask"), (F.col("docs") - F.col("first")).alias("docs"))))
    return (alike.select("part", "good", "toxic", split.alias("cell")).groupBy("part", "cell.mask")
            .agg(F.sum("cell.docs").alias("docs"), *[F.sum(F.when(F.col(c), F.col("cell.docs")).otherwise(0)).alias(c)
                                                     for c in ("good", "toxic")]))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What remains under each subset of filters; ``cells`` and the result have one entry per mask on the second axis."""
    masks = np.arange(ALL + 1)
    failures, active = np.zeros(ALL + 1, np.int8), 0
    states, running = np.empty_like(cells), cells.sum(axis=1)
    states[:, 0] = running
    for step in range(1, ALL + 1):
        toggled = step & -step  # the one bit in which neighbouring Gray codes differ
        active ^= toggled
        hit = masks & toggled > 0
        if active & toggled:
            running = running - cells[:, hit & (failures == 0)].sum(axis=1)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + cells[:, hit & (failures == 0)].sum(axis=1)
        states[:, active] = running
    return states


def order_steps() -> tuple[list[str], np.ndarray, np.ndarray]:
    """All orders, and per order and step the filter's number and the subset applied before it."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    filters = np.array([[FILTERS.index(f) for f in order] for order in orders])
    return orders, filters, np.cumsum(1 << filters, axis=1) - (1 << filters)


def step_counts(cells: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of `COUNTS` for every part, order and step, from documents, good and toxic ones per part and mask."""
    states = survivors(cells)
    _, filters, before = order_steps()
    after, bits = before | 1 << filters, 1 << np.arange(len(FILTERS))
    lost = states[:, before] - states[:, after]
    removed = lost[..., 0]
    fails = states[:, :1, 0] - states[:, bits, 0]
    unique = states[:, ALL ^ bits, 0] - states[:, ALL, :1]
    shapley = np.stack([removed[:, filters == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    return dict(zip(COUNTS, (states[:, after, 0], removed, fails[:, filters] - removed, unique[:, filters],
                             lost[..., 1], lost[..., 2], shapley[:, filters])))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders, filters, _ = order_steps()
    rows = filters.size
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            some = batch.slice(at, 100)
            cells = np.zeros((some.num_rows, ALL + 1, 3), np.int64)
            for part, found in enumerate(some.column(1).to_pylist()):
                for cell in found:
                    cells[part, cell["mask"]] = cell["docs"], cell["good"], cell["toxic"]
            parts = some.column(0).take(pa.array(np.repeat(np.arange(some.num_rows), rows)))
            order = np.tile(np.repeat(orders, len(FILTERS)), some.num_rows)
            step = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders) * some.num_rows)
            yield pa.RecordBatch.from_arrays([parts, pa.array(order, pa.string()), pa.array(step),
                                              *[pa.array(c.ravel()) for c in step_counts(cells).values()]],
                                             ["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each step of all 120 orders, per source of documents.

    ``docs`` has ``doc_id, source, text``, ``labels`` has ``doc_id, quality,
    toxic``; further columns are ignored.  Returns ``part`` (the source; null
    becomes ""), ``filter_order``, ``step`` and, as documents of the part: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter, removed
    earlier), ``unique_fails`` (fail its filter only), ``good_lost`` and
    ``toxic_lost`` (removed by it and labelled so), and ``shapley`` (removed by its
    filter, summed over all orders).  A null text counts as empty.  Of rows with
    equal texts, all but one with the smallest doc_id are copies; a null doc_id
    comes last.  No documents give no rows; repeated labels count once.
    """
    cells = mask_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(_report, REPORT_SCHEMA)
