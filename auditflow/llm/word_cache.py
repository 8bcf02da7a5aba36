"""Tokenizing whole texts through a memory of their words.

Byte-level and word-level BPE tokenizers never merge across the place where
white space follows another character, so a text's tokens are the tokens of
its white-space-led words, one after another.  Corpora repeat their words, so
a worker encodes each word once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

CHUNK = re.compile(r"\s*\S+|\s+")
# Python counts these as white space, Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
TEXTS_AT_ONCE = 64


class WordCache:
    """``encode(words)`` returns one value per word; ``combine`` joins the
    values of a text.  At most ``limit`` words are remembered."""

    def __init__(self, encode: Callable[[list[str]], list[Any]], combine: Callable[[Iterable[Any]], Any],
                 limit: int = 250_000):
        self.encode, self.combine, self.limit = encode, combine, limit
        self.exact: dict[str, Any] = {}
        # Words after a single space, or after none if they start with a line
        # feed.  None: the word ends in white space, so the next cut is unsafe.
        self.spaced: dict[str, Any] = {}

    def text(self, text: str) -> Any:
        """The combined value of a whole text."""
        return next(self.texts([text]))

    def texts(self, texts: Iterable[str]) -> Iterator[Any]:
        """The combined value of each text.  New words are encoded together
        for runs of texts."""
        for run in batched(texts, TEXTS_AT_ONCE):
            words = [self._words(t) for t in run]
            self._learn(words)
            yield from map(self._combined, run, words)

    @staticmethod
    def _words(text: str) -> list[str]:
        words = text.replace("\n", " \n").split(" ")
        if words[0]:
            words[0] = " " + words[0]  # no other word holds a space
        else:
            del words[0]
        return words

    def _combined(self, text: str, words: list[str]) -> Any:
        try:
            return self.combine(map(self.spaced.__getitem__, words))
        except TypeError:
            return self._by_chunks(text)

    def _learn(self, texts: list[list[str]]) -> None:
        if len(self.spaced) > self.limit:
            self.spaced.clear()
        new = set().union(*texts).difference(self.spaced)
        if not new:
            return
        safe = [w for w in new if w and not w[-1].isspace()]
        self.spaced.update(dict.fromkeys(new))
        plain = [w[1:] if w[0] == " " else w if w[0] == "\n" else " " + w for w in safe]
        self.spaced.update(zip(safe, self.encode(plain)))

    def _by_chunks(self, text: str) -> Any:
        """The general way, for texts with runs of white space."""
        if any(c in text for c in SEPARATORS):
            return self.combine(self.encode([text]))
        chunks = CHUNK.findall(text)
        if len(self.exact) > self.limit // 4:
            self.exact.clear()
        new = [c for c in dict.fromkeys(chunks) if c not in self.exact]
        if new:
            self.exact.update(zip(new, self.encode(new)))
        return self.combine(map(self.exact.__getitem__, chunks))
