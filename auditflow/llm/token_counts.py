"""Counting the tokens of byte-level BPE without the tokenizer library.

The new words of a batch are laid out as one ragged array of byte symbols.
In every step each word applies its own lowest-ranked pair, wherever it
occurs; all words step together.  A word is done when no pair of it can be
merged; what is left of it are its tokens.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.shared import whole_texts
from auditflow.llm.word_cache import WordCache

# How the byte-level vocabulary splits a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    itself if it is a printable Latin-1 character, else the next free one
    from U+0100 on."""
    free = iter(range(256, 512))
    return [chr(b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(free)) for b in range(256)]


class MergeTable:
    """Ranks and results of symbol pairs, looked up for whole arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        results = [vocabulary[a + b] for a, b in merges]
        if len(set(results)) < len(results):
            raise ValueError("two merges make the same token: the order of merging would matter")
        self.byte_symbols = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.results = pairs[order], order.astype(np.int32), np.array(results, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PAIR)

    def count_tokens(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty word."""
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_symbols[np.frombuffer(b"".join(words), np.uint8)]
        active = np.flatnonzero(counts > 1)
        keep = np.repeat(counts > 1, counts)
        symbols, sizes = symbols[keep], counts[active]
        while len(active):
            starts = np.cumsum(sizes) - sizes
            word = np.repeat(np.arange(len(sizes)), sizes)
            rank = np.full(len(symbols), NO_PAIR, np.int32)
            rank[:-1] = self.rank(symbols[:-1], symbols[1:])
            rank[starts + sizes - 1] = NO_PAIR  # no pair spans two words
            lowest = np.minimum.reduceat(rank, starts)
            hit = np.flatnonzero((rank == lowest[word]) & (rank != NO_PAIR))
            # In a run such as "aaa" the pairs overlap: every second one counts.
            run_start = np.append(True, np.diff(hit) != 1)
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0]
            symbols[hit] = self.results[rank[hit]]
            left = np.ones(len(symbols), bool)
            left[hit + 1] = False
            sizes = np.add.reduceat(left, starts, dtype=np.int64)
            counts[active] = sizes
            more = (lowest != NO_PAIR) & (sizes > 1)
            symbols = symbols[left & more[word]]
            active, sizes = active[more], sizes[more]
        return counts


@functools.lru_cache(maxsize=1)
def token_counter(path: str) -> WordCache:
    """Texts to their number of tokens, for a byte-level BPE vocabulary in a
    ``tokenizers`` JSON file.  Its special tokens count as one wherever their
    string stands in a text.  Kept per worker process and file."""
    import regex

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    model = parts["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    table = MergeTable(model["vocab"], merges)
    pre_token = regex.compile(PRE_TOKEN)
    specials = [t["content"] for t in parts["added_tokens"]]
    special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None

    def count(words: list[str]) -> list[int]:
        pieces: list[bytes] = []
        owner: list[int] = []
        totals = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            if special and special.search(word):
                totals[i] += len(special.findall(word))
                found = [p for part in special.split(word) for p in pre_token.findall(part)]
            else:
                found = pre_token.findall(word)
            pieces += [p.encode("utf-8", "surrogatepass") for p in found]
            owner += [i] * len(found)
        if pieces:
            np.add.at(totals, owner, table.count_tokens(pieces))
        return totals.tolist()

    return WordCache(count, sum)


def token_count(text: str | Column, tokenizer: str) -> Column:
    """Column with the number of tokens of the whole text; a null text has 0."""

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        counter = token_counter(tokenizer)
        return pa.array(list(counter.texts(whole_texts(column))), pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``, whether it has more than ``limit`` tokens."""
    counted = docs.select(
        F.col(key).alias("id"), F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"), token_count(text, tokenizer).alias("n")
    )
    return counted.select(F.col("id").alias(key), "n_bytes", F.col("n").alias("n_tokens"), (F.col("n") > limit).alias("over_limit"))
