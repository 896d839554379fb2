"""Quality rules: counts within a text, and lines that a host repeats on many documents.

Besides plain counts of words, symbols and repeats, a document is judged by what
is its own: lines that many documents of one host share are its navigation,
notices and headers.  They are removed, and a document of little else is
rejected.  Copies of one text share lines too, so pages with the same set of
lines count once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.anchors import gram_hashes
from trendlake.session import ensure_checkpoint_dir

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, page long"
_LINES = "array<struct<line: long, words: long>>"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words in runs of `window` words that occur twice or more, the first time included."""
    if len(words) <= window:
        return 0
    grams = gram_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), window)
    order = np.sort(grams)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    inside = np.zeros(len(words), bool)
    inside[(np.flatnonzero(np.isin(grams, twice))[:, None] + np.arange(window)).ravel()] = True
    return int(inside.sum())


def measure(text: bytes | None) -> tuple:
    """The counts of one text, a hash of its set of lines, and each distinct line with its words."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    own: dict[int, int] = {}
    for line in lines:
        parts = line.split()
        key = xxhash.xxh64_intdigest(b" ".join(parts).lower()) - (1 << 63)
        own[key] = own.get(key, 0) + len(parts)
    page = xxhash.xxh64_intdigest(np.array(sorted(own), np.int64).tobytes()) - (1 << 63)
    rows = [{"line": k, "words": n} for k, n in own.items()]
    chars = len(text.decode("utf-8", "replace")) - sum(map(text.count, BLANKS))
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), page, rows)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _MEASURES.split(", ")]
    of_line = pa.struct([("line", pa.int64()), ("words", pa.int64())])
    for batch in batches:
        found = list(zip(*(measure(x.as_py()) for x in batch.column("text").cast(pa.binary())))) or [()] * 7
        yield pa.RecordBatch.from_arrays(
            [batch.column(k) for k in ("doc_id", "host", "text_hash")]
            + [pa.array(x, pa.int64()) for x in found[:6]] + [pa.array(found[6], pa.list_(of_line))],
            ["doc_id", "host", "text_hash", *names, "lines"])


def judge_documents(docs: DataFrame, host: str = "source", max_line_share: float = 0.01, min_line_documents: int = 10,
                    min_own_share: float = 0.3, keep_first: bool = False) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.  A line belongs to its host if over
    ``max_line_share`` of the host's documents and over ``min_line_documents``
    have it, where documents with the same set of lines count as one.
    Lines are compared in lower case with single spaces.  ``kept`` is false if
    ``base_failed``, or if less than ``min_own_share`` of the words are in other lines.
    With ``keep_first``, a host's line still counts as the own one of the first
    document that has it, so one of many near copies stays.

    A null text has no words and fails.  Documents without a host share one.
    Null and repeated ids stay, each row judged by its own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    measured = rows.mapInArrow(_measure_batches, f"doc_id long, host string, text_hash long, {_MEASURES}, lines {_LINES}").checkpoint()

    lines = measured.select("doc_id", "host", "text_hash", "page", F.explode("lines").alias("of")).select(
        "doc_id", "host", "text_hash", "page", "of.*")
    hosts = measured.groupBy("host").agg(F.count_distinct("page").alias("host_documents"))
    common = (lines.groupBy("host", "line").agg(F.count_distinct("page").alias("documents"))
              .where(F.col("documents") > min_line_documents)
              .join(hosts, "host").where(F.col("documents") > max_line_share * F.col("host_documents"))
              .select("host", "line"))
    key = [F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_hash").alias("_text"), F.col("host").alias("_host")]
    found = lines.join(common, ["host", "line"]).select(*key, "line", "words").distinct()
    if keep_first:
        first = found.groupBy("_host", "line").agg(F.min(F.struct("_id", "_text")).alias("first"))
        found = found.join(first, ["_host", "line"]).where(F.struct("_id", "_text") != F.col("first"))
    shared = (found.groupBy("_id", "_text", "_host").agg(F.sum("words").alias("_shared")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.coalesce("_shared", F.lit(0))
    return (measured.drop("lines").select("*", *key).join(shared, ["_id", "_text", "_host"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (own >= min_own_share * F.col("n_words"))).alias("kept")))
