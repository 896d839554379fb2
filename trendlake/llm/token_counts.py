"""Token counts of documents without making their token ids.

A byte-level tokenizer cuts a text into pre-tokens and encodes each by itself.
So each distinct pre-token is encoded once, only to count its pieces; the counts
are joined to how often each document has the pre-token, and summed.

Frequencies travel as one row per pre-token and block of documents, which names
documents by their place in the block.  Read again after a lost executor, the
input has to come in the same order, as stored tables do; checkpoint others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import WordTable, portions

#: How tokenizers of this family cut a text before they merge bytes.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD_START = regex.compile(r"(?<=\S)(?= )")
_ODD_SPACE = regex.compile(r"\s ")
BLOCK_CHARS = 12_000_000
#: A pre-token in more of a block's documents than this is counted for the block alone, not sent to meet the others.
COMMON = 256
_OFTEN = 0x8000


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _chunks(text: str, special: regex.Pattern | None) -> list[str]:
    """The text in chunks that share no pre-token.

    A chunk stands for itself after one space if it has a space in front, else
    for itself with a space put before it.
    """
    parts = special.split(text) if special and special.search(text) else [text]
    if len(parts) == 1 and text[:1] != " " and not _ODD_SPACE.search(text):
        words = text.split(" ")
        words[0] = " " + words[0]
        return words
    return [" " + chunk for part in parts for chunk in _WORD_START.split(part)]


def _postings(codes: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes; 16-bit postings of all, end to end; how many each code has.

    A posting is a document's number, followed by its count if that is over one.
    """
    pairs, counts = np.unique(codes * n_docs + docs, return_counts=True)
    split = -(-counts // (_OFTEN - 1))  # a count too large for 15 bits takes several postings
    last = np.cumsum(split) - 1
    rest = counts - (split - 1) * (_OFTEN - 1)
    pairs, counts = np.repeat(pairs, split), np.full(int(split.sum()), _OFTEN - 1)
    counts[last] = rest
    code, doc = np.divmod(pairs, n_docs)
    size = 1 + (counts > 1)
    ends = np.cumsum(size)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint16)
    out[ends - size] = doc
    out[ends[counts > 1] - 1] = _OFTEN | counts[counts > 1]
    first = np.flatnonzero(np.diff(code, prepend=-1))
    return code[first], out, np.add.reduceat(size, first) if len(first) else size


def _frequencies(tokenizer_file: str):
    """Documents to rows of (block, pretoken, postings), and one row per block that has its ids and sizes instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        names = [x.content for x in _tokenizer(tokenizer_file).get_added_tokens_decoder().values()]
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(names, key=len, reverse=True))) + ")") if names else None
        block, codes, table = TaskContext.get().partitionId() << 32, {}, None

        def encode(chunks: list[str]) -> Iterator[list[int]]:
            for chunk in chunks:
                chunk = chunk[1:] if chunk[:1] == " " else " " + chunk
                found = [chunk] if chunk in names else PRE_TOKEN.findall(chunk)
                yield [codes.setdefault(x, len(codes)) for x in found]

        for batch in batches:
            at = 0
            for texts in portions((x.as_py() or "" for x in batch.column(1)), BLOCK_CHARS):
                if table is None or len(table) > 400_000 or table.chars > 2 * BLOCK_CHARS:
                    codes.clear()
                    table = WordTable(encode, np.int32, 1 << 60, 1 << 60)
                values, lengths = table.expand([_chunks(t, special) for t in texts])
                docs = np.repeat(np.arange(len(texts)), lengths)
                of, postings, sizes = _postings(values.astype(np.int64), docs, len(texts))
                bounds = np.append(0, np.cumsum(2 * sizes)).astype(np.int32)
                words = pa.array(list(codes), pa.string()).take(pa.array(of))
                n = len(of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block)), words, pa.Array.from_buffers(
                        pa.binary(), n, [None, pa.py_buffer(bounds), pa.py_buffer(postings.tobytes())])],
                    ["block", "pretoken", "postings"])
                ids = batch.column(0).slice(at, len(texts)).to_pylist()
                head = np.array([[i or 0, i is None, len(t.encode())] for i, t in zip(ids, texts)], "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.nulls(1, pa.string()), pa.array([head.tobytes()], pa.binary())], ["block", "pretoken", "postings"])
                at += len(texts)
                block += 1

    return run


def _sum_by_block(blocks: np.ndarray, docs: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch:
    """One row per block: its documents that have pieces here, and how many."""
    keys, at = np.unique(blocks * _OFTEN + docs, return_inverse=True)
    sums = np.bincount(at, weights=pieces, minlength=len(keys)).astype("<i8")
    blocks, docs = np.divmod(keys, _OFTEN)
    first = np.append(np.flatnonzero(np.diff(blocks, prepend=-1)), len(blocks))
    spans = list(zip(first[:-1].tolist(), first[1:].tolist()))
    n, empty = len(spans), pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks[first[:-1]]), pa.array([docs[a:b].astype("<u2").tobytes() for a, b in spans], pa.binary()),
         pa.array([sums[a:b].tobytes() for a, b in spans], pa.binary()), pa.nulls(n, empty), pa.nulls(n, empty)],
        ["block", "docs", "pieces", "doc_ids", "n_bytes"])


def _count_pieces(tokenizer_file: str):
    """Rows of frequencies to pieces by block and document; each pre-token is encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, held, size = _tokenizer(tokenizer_file), [], 0
        table = WordTable(lambda words: ([len(e)] for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)), np.int64)
        for batch in batches:
            head = batch.filter(batch.column(1).is_null())
            if head.num_rows:
                none = pa.nulls(head.num_rows, pa.binary())
                ids, missing, sizes = zip(*(np.frombuffer(x.as_py(), "<i8").reshape(-1, 3).T for x in head.column(2)))
                ids = [[None if m else i for i, m in zip(a.tolist(), b.tolist())] for a, b in zip(ids, missing)]
                yield pa.RecordBatch.from_arrays([head.column(0), none, none, pa.array(ids, pa.list_(pa.int64())),
                                                  pa.array([x.tolist() for x in sizes], pa.list_(pa.int64()))],
                                                 ["block", "docs", "pieces", "doc_ids", "n_bytes"])
            rows = batch.filter(batch.column(1).is_valid())
            if not rows.num_rows:
                continue
            pieces, _ = table.expand([rows.column(1).to_pylist()])
            postings = rows.column(2).to_pylist()
            of = np.repeat(np.arange(len(postings)), [len(p) // 2 for p in postings])
            values = np.frombuffer(b"".join(postings), np.uint16).astype(np.int64)
            often = np.flatnonzero(values >= _OFTEN)
            counts = np.ones(len(values), np.int64)
            counts[often - 1] = values[often] - _OFTEN
            one = np.ones(len(values), bool)
            one[often] = False
            of = of[one]
            held.append((rows.column(0).to_numpy()[of], values[one], counts[one] * pieces[of]))
            size += len(of)
            if size > 2_000_000:
                yield _sum_by_block(*(np.concatenate(x) for x in zip(*held)))
                held, size = [], 0
        if held:
            yield _sum_by_block(*(np.concatenate(x) for x in zip(*held)))

    return run


def _sum_up(group: pa.Table) -> pa.Table:
    """All rows of a block to one row per document."""
    head = next(r for r in group.filter(group["doc_ids"].is_valid()).to_pylist())
    sums = np.zeros(len(head["doc_ids"]), np.int64)
    for docs, pieces in zip(group["docs"], group["pieces"]):
        if docs.is_valid:
            sums[np.frombuffer(docs.as_py(), "<u2")] += np.frombuffer(pieces.as_py(), "<i8")
    return pa.table({"doc_id": pa.array(head["doc_ids"], pa.int64()), "n_bytes": pa.array(head["n_bytes"], pa.int64()),
                     "n_tokens": pa.array(sums)})


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``n_tokens`` is what the byte-level BPE tokenizer in ``tokenizer_file`` gives
    for the whole text, with special strings in it taken as special tokens and
    none added.  A null text counts as empty: no bytes, no tokens.  Null and
    repeated ids stay, one row each.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _frequencies(tokenizer_file),
        "block long, pretoken string, postings binary")
    alone = F.when(F.col("pretoken").isNull() | (F.length("postings") > 2 * COMMON), F.col("block"))
    return (rows.repartition("pretoken", alone)
            .mapInArrow(_count_pieces(tokenizer_file), "block long, docs binary, pieces binary, doc_ids array<long>, n_bytes array<long>")
            .groupBy("block").applyInArrow(_sum_up, "doc_id long, n_bytes long, n_tokens long"))
