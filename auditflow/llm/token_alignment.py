"""Which tokens of two tokenizers stand for the same stretches of text.

A is a byte-level vocabulary, B one of pieces.  Every text is encoded by both;
where tokens of both end at the same byte, a group ends.  Two tokens are linked
where their bytes overlap, and a pair of ids counts as often as it is linked in
the whole corpus.

Most groups are one token of each kind with the same bytes.  Which B id has the
bytes of an A id is known beforehand, so such groups are counted in a vector as
long as A's vocabulary.  Only the pairs of the other groups are shuffled, each
once per block of documents.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.shared import saved, text_slices, whole_texts
from auditflow.llm.token_counts import byte_characters
from auditflow.llm.tokenizing import id_encoder
from auditflow.llm.word_cache import WordCache

SPACE = "▁"  # stands for a space in pieces
# Texts aligned at a time: the links of a block take some fifty times its bytes.
BLOCK_BYTES = 2 << 20


class Pieces:
    """The piece vocabulary, and texts to their ids.

    ``encoder`` takes texts with the space that the library puts before them,
    so that any part of a text can be encoded on its own.  Where the tokens do
    not have the bytes of the text, it gives the id ``lost``.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            b"" if self.model.is_control(i) or self.model.is_unknown(i) else bytes([int(name[3:5], 16)]) if self.model.is_byte(i)
            else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.lost = len(names)
        self.leads = np.array([name.startswith(SPACE) for name in names])
        self.space = names.index(SPACE)
        # White space within a piece ties words together; texts with it are
        # encoded whole.
        self.ties = {c for name in names if len(name) > 1 for c in name if c.isspace()}
        self.encoder = WordCache(self._words, b"".join)

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text or part of one, with its leading white space."""
        if text == " ":
            ids = [self.space]
        elif text[0] == " ":
            ids = self.model.encode(text[1:], num_threads=1)
        else:
            ids = self.model.encode(text, num_threads=1)[1:]
        if b"".join(map(self.bytes.__getitem__, ids)) != text.encode():
            ids = [self.lost]
        return np.array(ids, "<u4")

    def _words(self, words: list[str]) -> list[bytes]:
        """New words are encoded as one text, far faster than one by one; each
        starts at its own leading space."""
        plain = [w for w in words if re.fullmatch(r" \S+", w) and SPACE not in w]
        together = {}
        if plain:
            ids = self.whole("".join(plain))
            if ids[0] != self.lost and len(starts := np.flatnonzero(self.leads[ids])) == len(plain):
                together = dict(zip(plain, [part.tobytes() for part in np.split(ids, starts[1:])]))
        return [together[w] if w in together else self.whole(w).tobytes() for w in words]

    def texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        cached = self.encoder.texts(t for t in texts if self.ties.isdisjoint(t))
        for text in texts:
            yield np.frombuffer(next(cached), "<u4") if self.ties.isdisjoint(text) else self.whole(text)


class Aligner:
    """Both vocabularies, and what their tokens share."""

    def __init__(self, byte_file: str, piece_file: str):
        from tokenizers import Tokenizer

        self.byte_file, self.pieces = byte_file, Pieces(piece_file)
        tokenizer = Tokenizer.from_file(byte_file)
        number = {c: i for i, c in enumerate(byte_characters())}
        own = [b""] * tokenizer.get_vocab_size()
        for name, i in tokenizer.get_vocab(with_added_tokens=False).items():
            own[i] = bytes(map(number.get, name)) if all(c in number for c in name) else b""
        # A character's own piece comes before the piece of its byte.
        known = {b: i for i, b in sorted(enumerate(self.pieces.bytes), key=lambda x: not self.pieces.model.is_byte(x[0])) if b}
        self.same = np.array([known.get(b, -1) for b in own], np.int64)
        self.sizes = np.array([len(b) for b in own]), np.array([*map(len, self.pieces.bytes), 0])
        # The text of a token within a group and at its end, for A and then B.
        a, b = range(len(own)), range(len(self.pieces.bytes))
        self.names = pa.array([*(f"{i}," for i in a), *(f"{i}|" for i in a), *(f"{i}," for i in b), *(f"{i};" for i in b)])

    def encoded(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids by both vocabularies; none where either loses a byte."""
        none = np.zeros(0, "<u4")
        full = [" " + t for t in texts]
        for text, a, b in zip(full, id_encoder(self.byte_file, False).texts(full), self.pieces.texts(full)):
            a, size = np.frombuffer(a, "<u4"), len(text.encode())
            if self.sizes[1][b].sum() != size:
                b = self.pieces.whole(text)  # a word alone may differ where the text does not
            good = text != " " and self.sizes[0][a].sum() == size == self.sizes[1][b].sum()
            yield (a, b) if good else (none, none)

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Groups and links of a block of texts, laid end to end."""
        found = list(self.encoded(texts))
        a, b = (np.concatenate(ids).astype(np.int64) for ids in zip(*found))
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*found))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        total = int(end_a[-1]) if len(a) else 0
        ends = np.zeros(total + 1, np.uint8)
        ends[end_a] = 1
        ends[end_b] |= 2
        # Between two ends lies one token of each kind: a link.
        at = np.flatnonzero(ends)
        closes = ends[at] == 3
        link_a, link_b = (np.cumsum(ends[at] & side > 0) - (ends[at] & side > 0) for side in (1, 2))
        text_end = np.append(0, end_a)[np.cumsum(n_a)]
        upto = np.searchsorted(at, text_end, side="right")
        n_links = np.diff(upto, prepend=0)
        owner = np.repeat(np.arange(len(texts)), n_links)
        groups = np.append(0, np.cumsum(closes))[upto]
        alone = closes & np.append(True, closes[:-1])[: len(at)]
        regular = alone & (self.same[a[link_a]] == b[link_b])
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups, prepend=0), "n_links": n_links, "owner": owner,
            "regular": regular, "a": a[link_a], "b": b[link_b],
            "groups": self._written(a, b, ends[end_a] == 3, ends[end_b] == 3, np.cumsum(n_a + n_b)),
        }

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, upto: np.ndarray) -> list[str]:
        """The groups of each text, as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        before_a = np.append(0, np.flatnonzero(last_a) + 1)  # A tokens up to the end of a group
        before_b = np.append(0, np.flatnonzero(last_b) + 1)
        code = np.zeros(len(a) + len(b), np.int64)
        code[np.arange(len(a)) + before_b[group_a]] = a + len(self.same) * last_a
        code[np.arange(len(b)) + before_a[group_b + 1]] = b + 2 * len(self.same) + len(self.pieces.bytes) * last_b
        text = self.names.take(pa.array(code))
        offsets = np.frombuffer(text.buffers()[1], np.int32, len(code) + 1)
        whole = text.buffers()[2].to_pybytes().decode() if len(code) else ""
        cuts = [0, *offsets[upto].tolist()]
        return [whole[i : max(i, j - 1)] for i, j in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """Kept per worker process."""
    return Aligner(byte_file, piece_file)


def histograms(owner: np.ndarray, value: np.ndarray, texts: int) -> tuple[pa.Array, pa.Array]:
    """For each text its distinct values, and how often it has each."""
    width = int(value.max(initial=0)) + 1
    key, times = np.unique(owner * width + value, return_counts=True)
    offsets = pa.array(np.searchsorted(key, np.arange(texts + 1) * width), pa.int32())
    return tuple(pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (key % width, times))


PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))


def aligned_blocks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align ``docs(id, text)`` block by block.

    A row with an ``owner`` is a document: its figures, ``groups``, the A ids of
    its regular links (``same``) and the places of its other pairs in the
    block's list (``odd``), each with how often.  The other rows hold a block's
    ``pairs`` or a task's vector of regular links by A id (``regular``).
    """
    ints = pa.list_(pa.int32())
    kinds = [docs.schema["id"].dataType.simpleString(), "long", "boolean", *["long"] * 4, "string", *["array<int>"] * 4,
             "array<struct<a:int,b:int,n:long>>", "array<long>"]
    names = ["id", "block", "is_text", "n_a", "n_b", "n_groups", "n_links", "groups", "same", "same_n", "odd", "odd_n", "pairs", "regular"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        regular, block, id_type = np.zeros(len(both.same), np.int64), TaskContext.get().partitionId() << 32, None

        def rows(n: int, **columns) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.bool_(), *[pa.int64()] * 4, pa.string(), *[ints] * 4, PAIRS, pa.list_(pa.int64())]
            values = [columns.get(name) for name in names]
            return pa.RecordBatch.from_arrays(
                [pa.nulls(n, t) if v is None else v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)], names
            )

        for batch in batches:
            id_type = batch.column(0).type
            for part in text_slices(batch, 1, BLOCK_BYTES):
                n = len(part)
                found = both.align(list(whole_texts(part.column(1))))
                plain, owner = found["regular"], found["owner"]
                regular += np.bincount(found["a"][plain], minlength=len(regular))
                width = both.pieces.lost
                pair, place, times = np.unique(found["a"][~plain] * width + found["b"][~plain], return_inverse=True, return_counts=True)
                same, same_n = histograms(owner[plain], found["a"][plain], n)
                odd, odd_n = histograms(owner[~plain], place, n)
                figures = {c: found[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups")}
                yield rows(n, id=part.column(0), block=np.full(n, block), is_text=np.ones(n, bool), same=same, same_n=same_n, odd=odd, odd_n=odd_n, **figures)
                fields = [pa.array(pair // width, pa.int32()), pa.array(pair % width, pa.int32()), pa.array(times, pa.int64())]
                listed = pa.ListArray.from_arrays(pa.array([0, len(pair)], pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))
                yield rows(1, block=[block], pairs=listed)
                block += 1
        if id_type is not None:
            yield rows(1, regular=[regular])

    return docs.mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds)))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
                 groups: Column | None = None) -> DataFrame:
    """Align the tokens of every text by a byte-level vocabulary (A, in a
    ``tokenizers`` file) with those by a piece vocabulary (B, ``sentencepiece``).

    One row per document: ``key``; ``n_a`` and ``n_b`` tokens; ``n_groups``;
    ``n_links``; ``n_best``, the links whose pair is the most frequent of its B
    id, ties included; ``count_sum``, the corpus-wide counts of its links' pairs
    added up; and ``groups``, as ``a1,a2|b1;a3|b2,b3``, or what the column
    expression ``groups`` makes of that column.

    Both read the text after a space; strings of special tokens are plain text.
    Null and empty texts, and those of which a vocabulary loses a byte, have no
    tokens: all figures are 0 and ``groups`` is empty.
    """
    spark = docs.sparkSession
    found = aligned_blocks(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), byte_file, piece_file)
    found = saved(found.withColumn("groups", groups if groups is not None else F.col("groups")), "alignment")

    # At most one row per A id: bounded by the vocabulary, as is all that is
    # collected and broadcast below.
    same = aligner(byte_file, piece_file).same
    twins = spark.createDataFrame([(i, b) for i, b in enumerate(same.tolist()) if b >= 0], "a int, b int")
    regular = found.where("regular is not null").select(F.posexplode("regular").alias("a", "n")).groupBy("a").agg(F.sum("n").alias("n"))
    regular = regular.where("n > 0").join(F.broadcast(twins), "a").select("a", "b", "n")
    pairs = found.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.select("a", "b", "n").union(regular).groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = saved(counts, "pair-counts")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(best), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    of_same, best_same = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    for a, n, is_best in counts.join(F.broadcast(twins), ["a", "b"]).select("a", "n", "best").collect():
        of_same[a], best_same[a] = n, is_best

    columns = ["n_a", "n_b", "n_groups", "n_links", "groups"]

    def score(own: pa.Table, known: pa.Table) -> pa.Table:
        of_odd, best_odd = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        place = known["place"].to_numpy()
        of_odd[place], best_odd[place] = known["n"].to_numpy(), known["best"].to_numpy().astype(np.int64)

        def per_text(values: np.ndarray, which: str) -> np.ndarray:
            lists = own[which].combine_chunks()
            products = values[lists.flatten().to_numpy()] * own[which + "_n"].combine_chunks().flatten().to_numpy()
            upto = np.append(0, np.cumsum(products))
            return np.diff(upto[lists.offsets.to_numpy() - lists.offsets[0].as_py()])

        scored = own.select(["id", *columns])
        scored = scored.append_column("n_best", pa.array(per_text(best_same, "same") + per_text(best_odd, "odd")))
        return scored.append_column("count_sum", pa.array(per_text(of_same, "same") + per_text(of_odd, "odd")))

    texts = found.where("is_text").select("id", "block", *columns, "same", "same_n", "odd", "odd_n")
    known = pairs.join(counts.withColumnRenamed("n", "count"), ["a", "b"]).select(F.col("block").alias("in_block"), "place", F.col("count").alias("n"), "best")
    types = {f.name: f.dataType.simpleString() for f in texts.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in ["id", *columns]) + ", n_best long, count_sum long"
    scored = texts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(score, schema)
    return scored.select(F.col("id").alias(key), *columns[:4], "n_best", "count_sum", "groups")
