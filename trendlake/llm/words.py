"""Work done once per distinct word instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np


class WordTable(dict):
    """Numbers words as they are looked up, and keeps an array of values for each.

    ``encode`` turns a list of new words into one sequence of integers each.  It
    is called in bulk, once per distinct word, until the table holds over
    ``max_words`` words or ``max_chars`` characters; then it forgets the less used half,
    which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], dtype, max_words: int = 500_000,
                 max_chars: int = 20_000_000):
        super().__init__()
        self.encode, self.dtype, self.max_words, self.max_chars = encode, np.dtype(dtype), max_words, max_chars
        self.new, self.chars = [], 0
        self.starts, self.sizes, self.uses = (np.empty(0, np.int64) for _ in range(3))
        self.values = np.empty(0, self.dtype)

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code

    def _forget(self) -> None:
        """Keep only words that are used more than half of all others are; rare ones seldom come again."""
        words, kept = list(self), np.flatnonzero(self.uses > np.median(self.uses))
        sizes, ends = self.sizes[kept], np.cumsum(self.sizes[kept])
        self.values = self.values[np.repeat(self.starts[kept] - ends + sizes, sizes) + np.arange(sizes.sum())]
        self.starts, self.sizes, self.uses = ends - sizes, sizes, self.uses[kept] // 2
        self.clear()
        self.update((words[at], code) for code, at in enumerate(kept.tolist()))
        self.chars = sum(map(len, self))

    def _settle(self) -> None:
        """Encode the words that were numbered since the last call."""
        if self.new:
            found = list(self.encode(self.new))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            values = np.fromiter(chain.from_iterable(found), self.dtype, int(sizes.sum()))
            self.starts = np.append(self.starts, len(self.values) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.values = np.append(self.values, values)
            self.chars += sum(map(len, self.new))
            self.new = []

    def expand(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Values of all words of all texts end to end, and how many each text has."""
        if len(self) > self.max_words or self.chars > self.max_chars:
            self._forget()
        codes = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        self._settle()
        bounds = np.cumsum([0, *map(len, codes)])
        codes = np.concatenate([np.empty(0, np.int64), *codes])
        uses = np.bincount(codes, minlength=len(self))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        sizes = self.sizes[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[codes] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.values[at], np.diff(ends[bounds])


def portions(texts: Iterable, limit: int = 400_000, most: int = 30_000) -> Iterable[list]:
    """Texts in turn, in lists of at most ``limit`` characters or bytes and ``most`` texts; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and (size + len(text) > limit or len(held) == most):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held
