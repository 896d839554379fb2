"""Token ids of a corpus in compact binary segments, readable from any block.

A segment holds the ids of consecutive documents.  One static frequency table
per segment is shared by its blocks, each of which is coded by itself with a
range asymmetric numeral system: `LANES` interleaved states push 32-bit words
onto one stream.  The index of a block is a checkpoint: where its words start, the
states to begin from, and a checksum of its ids.  So any block can be decoded
without the others, by any task.

Segments are rows of a Parquet folder, written and read through Spark's own
committer, so a lost executor or repeated task leaves no half-written segment.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.words import WordTable, portions

LANES = 1024
BLOCK_IDS = 1 << 18
#: A segment is closed after the document that takes it past this many ids.
SEGMENT_IDS = 1 << 21
SCALE_BITS = 20
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)
SEGMENT_SCHEMA = ("part int, segment int, n_ids long, doc_ids array<long>, doc_sizes array<long>, symbols binary, "
                  "frequencies binary, blocks array<struct<n_ids: int, crc32: long, states: binary, words: binary>>")


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of 2**SCALE_BITS, each at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    if len(symbols) > total:
        raise ValueError(f"more than {total} distinct ids in one segment")
    if not len(symbols):
        return symbols, counts
    shares = np.maximum(1, counts * total // counts.sum())
    while (extra := int(shares.sum()) - total) > 0:  # rare ids were rounded up to 1: take it from the common ones
        give = np.minimum(shares - 1, -(-extra * shares // shares.sum()))
        give[np.cumsum(give) > extra] = 0
        if not give.any():
            give[np.argmax(shares)] = 1
        shares -= give
    shares[np.argmax(shares)] -= int(shares.sum()) - total
    return symbols, shares


def encode_block(places: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and words of a block; places: each id's index in the frequency table."""
    shares = shares.astype(np.uint64)
    starts = np.cumsum(shares) - shares
    states, words = np.full(LANES, _LOW), []
    bits = np.uint64(SCALE_BITS)
    room = np.uint64(31 - SCALE_BITS) + _WORD
    for at in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        row = places[at : at + LANES]
        f, x = shares[row], states[: len(row)]
        full = (x >> room) >= f
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[: len(row)] = (whole << bits) + (x - whole * f) + starts[row]
    return states, np.concatenate([np.empty(0, np.uint32), *words[::-1]])


def decode_block(n_ids: int, states: np.ndarray, words: np.ndarray, slots: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Places of a block's ids; slots: the place that owns each of the 2**SCALE_BITS slots."""
    shares = shares.astype(np.uint64)
    starts = np.cumsum(shares) - shares
    out, states, read = np.empty(n_ids, np.int64), states.copy(), 0
    bits, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for at in range(0, n_ids, LANES):
        x = states[: min(LANES, n_ids - at)]
        slot = x & mask
        row = out[at : at + LANES] = slots[slot]
        x = shares[row] * (x >> bits) + slot - starts[row]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[read : read + len(low)]
        states[: len(x)] = x
        read += len(low)
    return out


def encode_segment(ids: np.ndarray) -> dict:
    """Frequency table and blocks of one segment."""
    symbols, shares = frequencies(ids)
    place = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at : at + BLOCK_IDS]
        states, words = encode_block(place[part], shares)
        blocks.append({"n_ids": len(part), "crc32": zlib.crc32(part.astype("<u4")),
                       "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes()})
    return {"symbols": zlib.compress(np.diff(symbols, prepend=0).astype("<u4").tobytes(), 6),
            "frequencies": zlib.compress(shares.astype("<u4").tobytes(), 6), "blocks": blocks}


def decode_segment(symbols: bytes, frequencies: bytes, blocks: list[dict]) -> np.ndarray:
    """All ids of a segment; a damaged block raises ValueError."""
    table = np.cumsum(np.frombuffer(zlib.decompress(symbols), "<u4"), dtype=np.int64)
    shares = np.frombuffer(zlib.decompress(frequencies), "<u4")
    slots, parts = np.repeat(np.arange(len(shares)), shares), [np.empty(0, np.int64)]
    for number, b in enumerate(blocks):
        places = decode_block(b["n_ids"], np.frombuffer(b["states"], "<u8"), np.frombuffer(b["words"], "<u4"), slots, shares)
        ids = table[places]
        if zlib.crc32(ids.astype("<u4")) != b["crc32"]:
            raise ValueError(f"checksum of block {number} doesn't match")
        parts.append(ids)
    return np.concatenate(parts)


#: Beyond these, lower case and composition of letters can depend on what surrounds them.
_NOT_LATIN = re.compile("[^\\x00-\\x1b\\x20-\\u012f\\u0131-\\u017f]")
#: A stop in a run of punctuation, which is encoded as a whole.
_STOP_IN_RUN = re.compile(r"[.,](?<![^\W_].)(?<!\s.)", re.DOTALL)


def separate_words(text: str) -> list[str]:
    """Words whose ids make up the text's, for a tokenizer that drops white space, lowers case and parts letters from stops."""
    if _NOT_LATIN.search(text) or "<|" in text or _STOP_IN_RUN.search(text):
        return text.split(" ")
    return text.lower().replace(".", " .").replace(",", " ,").split()


#: Lower-case letters that a tokenizer neither changes nor parts.
_PLAIN_WORD = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


def _parted(texts: Iterable[list[int]], last: np.ndarray) -> Iterator[list[int]]:
    """Ids of each word of each text; ``last`` tells which ids end a word."""
    for ids in texts:
        ends = (np.flatnonzero(last[ids]) + 1).tolist()
        yield from (ids[a:b] for a, b in zip([0, *ends], ends))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordTable:
    """Ids by word; it lives as long as the Python worker, so tasks share it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def ids_of(texts: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(texts), 10_000):
            yield from (e.ids for e in tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False))

    def encode(words: list[str]) -> list[list[int]]:
        """Words of letters alone are encoded many at a time, and their ids parted where a token ends a word."""
        plain = [i for i, w in enumerate(words) if suffix and _PLAIN_WORD.fullmatch(w)]
        found = dict(zip(plain, _parted(ids_of([" ".join(words[i] for i in plain[at : at + 1000]) for at in range(0, len(plain), 1000)]), last)))
        others = [i for i in range(len(words)) if i not in found]
        found |= zip(others, ids_of([words[i] for i in others]))
        return [found[i] for i in range(len(words))]

    return WordTable(encode, np.uint32, max_words=340_000)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text, end it with ``end_id``, and store all in order of doc_id at ``path``.

    For tokenizers as ``separate_words`` describes them.  A null text is
    empty: only ``end_id`` stands for it.  Null ids come first; rows with equal
    ids follow each other in order of text.  The file has to be readable under the same
    path on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        table = word_ids(tokenizer_file)
        ids, sizes, parts, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "segment": number, "n_ids": held, "doc_ids": ids, "doc_sizes": sizes} | encode_segment(np.concatenate(parts))
            return pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

        for batch in batches:
            at = 0
            for texts in portions(x.as_py() or "" for x in batch.column(1)):
                values, lengths = table.expand(map(separate_words, texts))
                ends = np.cumsum(lengths)
                values = np.insert(values, ends, end_id)
                lengths, ends = lengths + 1, ends + np.arange(1, len(ends) + 1)
                names = batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                while len(ends):
                    take = min(len(ends), int(np.searchsorted(ends, SEGMENT_IDS - held)) + 1)
                    ids += names[:take]
                    sizes += lengths[:take].tolist()
                    parts.append(values[: ends[take - 1]])
                    held += int(ends[take - 1])
                    values, names, lengths, ends = values[ends[take - 1] :], names[take:], lengths[take:], ends[take:] - ends[take - 1]
                    if held >= SEGMENT_IDS:
                        yield segment()
                        number, ids, sizes, parts, held = number + 1, [], [], [], 0
        if ids:
            yield segment()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path))


def _arrow_schema() -> pa.Schema:
    block = pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])
    return pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("doc_sizes", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()),
                      ("blocks", pa.list_(block))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: every document's ids, and how many ids stand before them in the corpus."""
    return _read(spark, path, "ids array<int>", lambda ids, ends: pa.ListArray.from_arrays(
        pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32())))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the stored ids as little-endian 32-bit integers."""
    def digests(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        octets = memoryview(ids.astype("<u4").tobytes())
        starts = np.append(0, ends[:-1])
        return pa.array([{"n_tokens": b - a, "ids_crc32": zlib.crc32(octets[4 * a : 4 * b])}
                         for a, b in zip(starts.tolist(), ends.tolist())], pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))

    return _read(spark, path, "of struct<n_tokens: long, ids_crc32: long>", digests).select("doc_id", "start", "of.*")


def _read(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    """Decode all segments; `make` turns a segment's ids and document ends into one column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids = decode_segment(row["symbols"], row["frequencies"], row["blocks"])
                ends = np.cumsum(row["doc_sizes"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k]] * len(ends), pa.int32()) for k in ("part", "segment")]
                    + [pa.array(row["doc_ids"], pa.int64()), pa.array(np.append(0, ends[:-1])), make(ids, ends)],
                    ["part", "segment", "doc_id", "at", column.split()[0]])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # A part is one task's output: parts are summed first, then segments within each part.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    bases = (segments.select("part", "segment", within.alias("within")).join(before, "part")
             .select("part", "segment", (F.col("before") + F.col("within")).alias("base")))
    decoded = (segments.select("part", "segment", "doc_ids", "doc_sizes", "symbols", "frequencies", "blocks")
               .mapInArrow(run, f"part int, segment int, doc_id long, at long, {column}"))
    return decoded.join(bases, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), column.split()[0])
