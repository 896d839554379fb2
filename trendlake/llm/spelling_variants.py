"""Spelling variants: words that differ by one letter, and the common form that each rare one stands for.

Words are compared in dense tiles: the code points of a block of words, padded to
one width, are matched column by column with those of another block.  Two words
are one inserted, deleted or replaced letter apart exactly if their common prefix
and suffix together reach the longer word's length minus one.

Only words that can be that close meet in a tile.  With a shorter word of m
letters and k about two thirds of m, one edit leaves the first k letters as they
are, or the last k, or both the first and the last m - k.  So words that share
one of these form a bucket, and large buckets are dealt into pairs of parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import portions
from trendlake.session import ensure_checkpoint_dir

MIN_LETTERS = 7
#: Letters are A-Z, a-z and U+00C0 to U+00FF, so a word is kept as one byte per code point.
CHARSET = "ISO-8859-1"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
#: One letter is dropped from about one in this many words of a document.
DROP_ONE_IN = 31
BLOCK = 32
#: Words of a bucket that one task compares with as many others.
PART_WORDS = 4096
#: Bytes of the padded words that are compared at a time.
TILE_BYTES = 1 << 22


def words_of(doc_id: int | None, text: str) -> Counter:
    """Counts of a text's words in lower case; some, chosen by a checksum of document and word, lack a letter."""
    seen = Counter(text.encode(CHARSET, "replace").translate(_LOWER).split())
    start, found = crc32(b"%s:" % (b"" if doc_id is None else b"%d" % doc_id)), Counter()
    for word, n in seen.items():
        if len(word) >= MIN_LETTERS:
            mark = crc32(word if word.isascii() else word.decode(CHARSET).encode(), start)
            if mark % DROP_ONE_IN == 0:
                at = mark % len(word)
                word = word[:at] + word[at + 1 :]
                if len(word) < MIN_LETTERS:
                    continue
            found[word] += n
    return found


def word_counts(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """``word`` (binary, one byte a letter) and ``n``, its occurrences in all documents, if there are ``min_count``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions((t.as_py() or "" for t in batch.column(1)), 4_000_000):
                counts = Counter()
                for doc_id, text in zip(batch.column(0).slice(at, len(texts)).to_pylist(), texts):
                    counts.update(words_of(doc_id, text))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def shared_letters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of all words of each left block with all of the right one (block, row, letter)."""
    same = np.ones((len(left), left.shape[1], right.shape[1]), bool)
    length = np.zeros(same.shape, np.int32)
    for column in range(left.shape[2]):
        same &= left[:, :, None, column] == right[:, None, :, column]
        if not same.any():
            break
        length += same
    return length


def near_in_buckets(words: list[bytes], bucket: np.ndarray, side: np.ndarray, part: np.ndarray,
                    shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose words are one edit apart, each pair found in one bucket only.

    Rows are sorted by bucket, and all words have ``shorter`` letters or one more.
    ``side`` tells which letters a bucket shares, ``part`` the part of a large one.
    """
    width, rows = shorter + 1, len(words)
    blocks = -(-rows // BLOCK)

    def tiles(values: np.ndarray, fill: int) -> np.ndarray:
        return np.concatenate([values, np.full((blocks * BLOCK - rows, *values.shape[1:]), fill, values.dtype)]).reshape(
            blocks, BLOCK, *values.shape[1:])

    ahead = tiles(np.array(words, f"S{width}").view(np.uint8).reshape(rows, width), 0)
    back = tiles(np.array([w[::-1] for w in words], f"S{width}").view(np.uint8).reshape(rows, width), 0)
    size = tiles(np.fromiter(map(len, words), np.int32, rows), 0)
    row, kind, part = tiles(np.arange(rows), -1), tiles(side, 0), tiles(part, 0)
    bucket = tiles(bucket, 0)
    kept = whole_part(shorter)
    found = [(row[:0, 0], row[:0, 0])]
    step = max(1, TILE_BYTES // (BLOCK * BLOCK * 8))
    for apart in range(blocks):
        pairs = np.arange(blocks - apart)
        if apart:
            pairs = pairs[bucket[pairs, -1] == bucket[pairs + apart, 0]]
        if not len(pairs):
            break
        for i in (pairs[at : at + step] for at in range(0, len(pairs), step)):
            j = i + apart
            prefix, suffix = shared_letters(ahead[i], ahead[j]), shared_letters(back[i], back[j])
            longer = np.maximum(size[i][:, :, None], size[j][:, None, :])
            near = ((prefix + suffix >= longer - 1) & (bucket[i][:, :, None] == bucket[j][:, None, :])
                    & (row[i][:, :, None] < row[j][:, None, :]) & (row[i][:, :, None] >= 0)
                    & (np.minimum(size[i][:, :, None], size[j][:, None, :]) == shorter))
            # A pair may share several buckets: the first kind that it shares counts.
            near &= kind[i][:, :, None] == np.where(prefix >= kept, 0, np.where(suffix >= kept, 1, 2))
            # Of a divided bucket, every pair of parts is compared; words of one part meet once (part 2 stands for itself).
            a, b = part[i][:, :, None], part[j][:, None, :]
            near &= (a != b) | (a == 2)
            at, x, y = np.nonzero(near)
            found.append((row[i][at, x], row[j][at, y]))
    return tuple(np.concatenate(x) for x in zip(*found))


def whole_part(letters):
    """How many letters at one end must be whole if the edit is at the other; for a number or a column."""
    return (2 * letters + 1) // 3 if isinstance(letters, int) else F.floor((2 * letters + 1) / 3).cast("int")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (shorter, bucket, side, part, word, n) in order of the first two to near words, both ways."""
    held = None

    def near(rows: pa.Table) -> pa.RecordBatch:
        words = rows.column(4).to_pylist()
        a, b = near_in_buckets(words, *[rows.column(i).to_numpy() for i in (1, 2, 3)], rows.column(0)[0].as_py())
        at, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
        found = rows.select([4]).take(at).append_column("n_near", rows.column(5).take(other)).append_column("near", rows.column(4).take(other))
        return found.rename_columns(["word", "near_n", "near"]).combine_chunks()

    def split(rows: pa.Table, last: bool) -> Iterator[pa.Table]:
        """Whole buckets of one length of words; what may go on in the next batch is held back."""
        nonlocal held
        key = np.stack([rows.column(0).to_numpy(), rows.column(1).to_numpy()])
        edges = np.flatnonzero((np.diff(key) != 0).any(axis=0)) + 1
        edges = np.append(edges, len(rows)) if last else edges
        start = 0
        for i, edge in enumerate(edges):
            width = int(key[0, start]) + 1
            new_length = edge == len(rows) or key[0, edge] != key[0, start]
            if new_length or i + 1 == len(edges) or (edges[i + 1] - start) * width > TILE_BYTES:
                yield rows.slice(start, edge - start)
                start = edge
        held = rows.slice(start)

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if len(rows):
            for piece in split(rows, False):
                yield from near(piece).to_batches()
    if held is not None and len(held):
        for piece in split(held, True):
            yield from near(piece).to_batches()


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word, near_n, near``: every word with each word that is one edit away, and the latter's count.

    ``words`` has ``word`` (binary) and ``n``, and no word twice.  A bucket of over
    ``part_words`` words is dealt into parts, and each pair of parts is compared by itself.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    kept = whole_part(F.col("shorter"))
    ends = F.col("shorter") - kept
    shared = [F.substring("word", F.lit(1), kept), F.substring("word", -kept, kept),
              F.concat(F.substring("word", F.lit(1), ends), F.substring("word", -ends, ends))]
    rows = rows.select("word", "n", "shorter", F.posexplode(F.array(*shared)).alias("side", "letters"))
    rows = rows.select("word", "n", "shorter", "side", F.xxhash64("shorter", "side", "letters").alias("bucket"))
    large = (rows.groupBy("bucket").count().where(F.col("count") > part_words)
             .select("bucket", F.ceil(F.col("count") / part_words).cast("int").alias("parts")))
    mine = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    # Part numbers within a pair: 0 and 1 are two different parts, 2 is a part compared with itself.
    pairs = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).alias("pair"), F.lit(2).alias("part")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
            (F.least(other, mine) * F.col("parts") + F.greatest(other, mine)).alias("pair"),
            F.when(other == mine, 2).when(other > mine, 0).otherwise(1).alias("part"))))
    rows = rows.join(large, "bucket", "left").select("shorter", "bucket", "side", "word", "n", F.explode(pairs).alias("p"))
    rows = rows.select("shorter", F.xxhash64("bucket", "p.pair").alias("bucket"), "side", "p.part", "word", "n")
    return (rows.repartition("bucket").sortWithinPartitions("shorter", "bucket")
            .mapInArrow(_compare, "word binary, near_n long, near binary"))


def follow_forms(forms: DataFrame, most: int, times: int = 10) -> DataFrame:
    """``word, root``: the last word that the steps from ``word`` to ``form`` lead to.

    Every step leads to a word that is ``times`` as common, which bounds their
    number; each join doubles the steps taken.
    """
    steps, roots = 1, forms.select("word", F.col("form").alias("root"))
    while times**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        steps *= 2
    return roots


def spelling_variants(docs: DataFrame, times: int = 10) -> DataFrame:
    """Words of at least 7 letters that occur twice, each with the common form it may be a variant of.

    Returns ``word``; ``form``, its near word with the most occurrences (of equally
    common ones the first in code-point order) if these are ``times`` its own, else
    null; ``root``, where the forms lead in the end (the word itself without a
    form); ``n``, its occurrences; ``n_near``, how many words are one edit away; and
    ``form_n``.  A null text has no words, a null doc_id counts as empty, repeated
    rows count each, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs).checkpoint()
    nearest = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    judged = words.join(nearest, "word", "left")
    common = -F.col("best.less") >= times * F.col("n")
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
                           F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()
    most = judged.agg(F.max("form_n")).first()[0] or 0
    roots = follow_forms(judged.where("form IS NOT NULL").select("word", "form"), most, times)
    return judged.join(roots, "word", "left").select(
        *[F.decode(c, CHARSET).alias(name) for name, c in (("word", F.col("word")), ("form", F.col("form")),
                                                                  ("root", F.coalesce("root", "word")))], "n", "n_near", "form_n")
