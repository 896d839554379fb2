"""SentencePiece encoding by one pass of an Aho-Corasick automaton, and decoding.

The automaton holds all pieces.  At each position of a text it gives, by its
output links, every piece that ends there; a Viterbi step relaxes the best way
to reach the position.  For a unigram model the best way has the highest sum of
scores.  A BPE model allows one way only: that in which no two neighbours would
have been merged otherwise.  So both give the ids of the SentencePiece library.

Pieces never span the start of a word, so each distinct word is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import WordTable, portions

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_LETTER = "[A-Za-z0-9À-ÖØ-öø-ÿ]"
#: A stop that doesn't follow a letter.
_LOOSE_STOP = re.compile(f"[.,](?<!{_LETTER}.)", re.DOTALL)
#: What a unigram model charges for a character it doesn't know, besides its lowest score.
UNKNOWN_PENALTY = 10.0


class PieceCodec:
    """Encoder and decoder for one SentencePiece model.

    The model has to take text as it is, apart from one space put in front, and
    have no piece with a space after another character; others raise ValueError.
    ``unigram`` overrides the kind of model that the file names.
    """

    def __init__(self, model: bytes, unigram: bool | None = None):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model rewrites texts before encoding them")
        self.unigram = spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM if unigram is None else unigram
        kinds = proto.ModelProto.SentencePiece
        self.texts, self.scores, self.octets = [], [], []
        self.ids, self.byte_ids, self.unknown = {}, [None] * 256, 0
        automaton = ahocorasick.Automaton()
        for i, p in enumerate(spec.pieces):
            octets = p.piece.replace(SPACE, " ").encode()
            if p.type == kinds.BYTE:
                octets = bytes([int(p.piece[1:-1], 16)])
                self.byte_ids[octets[0]] = i
            elif p.type == kinds.UNKNOWN:
                self.unknown, octets = i, " ⁇ ".encode()
            elif p.type == kinds.CONTROL:
                octets = b""
            elif p.type != kinds.UNUSED:
                if re.search(f"[^{SPACE}]{SPACE}", p.piece):
                    raise ValueError("a piece spans two words")
                self.ids[p.piece] = i
                automaton.add_word(p.piece, (i, len(p.piece)))
            self.texts.append(p.piece)
            self.scores.append(p.score)
            self.octets.append(octets)
        automaton.make_automaton()
        self.characters = {p for p in self.ids if len(p) == 1}
        # Then a stop after a letter, and a line's end, start a run of their own.
        self.parts_stops = not any(re.search(f"{_LETTER}[.,]|\n.|.\n", p) for p in self.ids)
        self.automaton = automaton
        self.unknown_score = min((self.scores[i] for i in self.ids.values()), default=0.0) - UNKNOWN_PENALTY
        self.agree: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[str]:
        """BPE by definition: merge the neighbours of highest score, leftmost first, while there are any."""
        parts = list(text)
        while True:
            found = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                return parts
            k = min(found)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _fits(self, before: int, piece: int) -> bool:
        """Whether BPE leaves `piece` whole after the piece `before`; at a start, that is -1."""
        if len(self.agree) > 500_000:
            self.agree.clear()
        parts = ([self.texts[before]] if before >= 0 else []) + [self.texts[piece]]
        known = self.agree[before, piece] = self.merge("".join(parts)) == parts
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a run of characters that no piece crosses."""
        if self.unigram:
            return self._best_scored(word)
        if self.characters.issuperset(word):
            return self._only_unmerged(word)
        runs = ("".join(run) for _, run in groupby(word, self.characters.__contains__))
        return [i for run in runs for i in (self._only_unmerged(run) if run[0] in self.characters else self._spell(run))]

    def _only_unmerged(self, word: str) -> list[int]:
        """The one way to cut a word of known characters that BPE would leave as it is."""
        last: list[int | None] = [-1] + [None] * len(word)
        size, agree = [0] * (len(word) + 1), self.agree
        for at, (piece, length) in self.automaton.iter(word):
            end = at + 1
            if last[end] is None and (before := last[end - length]) is not None:
                fits = agree.get((before, piece))
                if self._fits(before, piece) if fits is None else fits:
                    last[end], size[end] = piece, length
        if last[-1] is None:  # merges of equal score can leave no such way
            return [self.ids[p] for p in self.merge(word)]
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= size[end]
        return out[::-1]

    def _best_scored(self, word: str) -> list[int]:
        """The way to cut a word that has the highest sum of scores; of equal ones, that with the longer last piece."""
        n, low = len(word), float("-inf")
        best, last, size = [0.0] + [low] * n, [-1] * (n + 1), [1] * (n + 1)
        ending: list[list] = [[] for _ in range(n + 1)]
        for at, found in self.automaton.iter(word):
            ending[at + 1].append(found)
        for end in range(1, n + 1):
            if word[end - 1] not in self.characters:
                best[end] = best[end - 1] + self.unknown_score
            for piece, length in ending[end]:
                if (score := best[end - length] + self.scores[piece]) > best[end]:
                    best[end], last[end], size[end] = score, piece, length
        out, end = [], n
        while end:
            out.append(self._spell(word[end - 1]) if last[end] < 0 else [last[end]])
            end -= size[end]
        return [i for ids in reversed(out) for i in ids]

    def _spell(self, unknown: str) -> list[int]:
        """Characters that no piece holds, as bytes, or as one unknown piece if the model has none for bytes."""
        return [self.unknown] if None in self.byte_ids else [self.byte_ids[b] for b in unknown.encode()]

    def words(self, text: str) -> list[str]:
        """Runs that no piece crosses, in turn; empty ones stand for nothing."""
        text = SPACE + text.replace(" ", SPACE) if text else ""
        if self.parts_stops and SPACE * 2 not in text and not _LOOSE_STOP.search(text):
            return text.replace(SPACE, " " + SPACE).replace(".", " .").replace(",", " ,").replace("\n", " \n ").split(" ")
        return _WORD.findall(text)

    def table(self) -> WordTable:
        """Ids by word, as ``words`` gives them."""
        return WordTable(lambda words: map(self.encode_word, words), np.int32, max_words=900_000)

    def encode(self, text: str) -> list[int]:
        return [i for w in self.words(text) for i in self.encode_word(w)]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for, without the space in front; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.octets.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _shared(model: bytes) -> tuple[PieceCodec, WordTable]:
    """One codec and table for all tasks of a Python worker."""
    codec = PieceCodec(model)
    return codec, codec.table()


def encode_texts(docs: DataFrame, model_file: str, ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """Add the pieces of every text as ``ids``, and if named, what they decode to.

    A null text has null ids and decodes to null; an empty one has none.  Texts
    come back as they were, but for U+2581, which stands for a space.  Columns
    named like an added one are replaced; all rows stay.
    """
    docs = docs.drop(ids, *[decoded] * bool(decoded))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{ids}` array<int>"]
                       + [f"`{decoded}` string"] * bool(decoded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(model_file, "rb") as file:
            codec, table = _shared(file.read())
        for batch in batches:
            at = 0
            for texts in portions(x.as_py() or "" for x in batch.column("text").cast(pa.string())):
                part = batch.slice(at, len(texts))
                at += len(texts)
                values, sizes = table.expand(map(codec.words, texts))
                bounds = np.append(0, np.cumsum(sizes))
                there = part.column("text").is_valid()
                starts = pa.array(bounds, pa.int32(), mask=np.append(~np.asarray(there), False))
                columns = [*part.columns, pa.ListArray.from_arrays(starts, pa.array(values, pa.int32()))]
                if decoded:
                    back = (codec.decode(values[a:b].tolist()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                    columns.append(pa.array([t if ok else None for t, ok in zip(back, there.to_pylist())], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, ids, *[decoded] * bool(decoded)])

    return docs.mapInArrow(run, schema)
