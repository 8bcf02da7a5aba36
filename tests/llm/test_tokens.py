"""Tokenizing, coding and packing against the tokenizer library."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditflow.llm import tokenizing
from auditflow.llm.cutting_stock import cutting_plan
from auditflow.llm.packing import pack_documents
from auditflow.llm.range_coder import decode_block, encode_block
from auditflow.llm.token_counts import count_tokens, token_counter
from auditflow.llm.token_files import read_token_files, write_token_files
from auditflow.llm.tokenizing import id_encoder, tokenizer_path
from auditflow.session import scratch_path
from tests.llm.corpus import documents, prose

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
SIGNS = [*"aZé ß\n\t  \r\x1c\x85 　,.'sIt'|#12٣²İΣ́<>ñ中", "<|endoftext|>", "<|startoftext|>", "'re", "\n\n"]


def made_up_texts():
    """Prose, and random strings of signs that tokenizers treat specially."""
    rng = random.Random(1)
    return [prose(rng) for _ in range(50)] + ["".join(rng.choices(SIGNS, k=rng.randint(0, 25))) for _ in range(5000)]


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_cached_words_give_the_library_ids(name):
    library, texts = Tokenizer.from_file(tokenizer_path(name)), made_up_texts()
    for text, ids in zip(texts, id_encoder(tokenizer_path(name)).texts(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_columns_give_the_library_ids(name):
    library, encoder = Tokenizer.from_file(tokenizer_path(name)), id_encoder(tokenizer_path(name))
    letters = " ".join(f"a{c} {c}b." for c in map(chr, range(0x30000)) if c.isalpha())
    texts = [None, "", " ", "one", *made_up_texts(), letters]
    column = pa.array(["left out", *texts])[1:]
    for text, ids in zip(texts, encoder.column(column), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, ascii(text)[:99]
    assert list(encoder.column(column[:0])) == []


def test_columns_encode_each_run_of_letters_once(monkeypatch):
    encoder, runs = id_encoder.__wrapped__(tokenizer_path(BYTE)), []
    monkeypatch.setattr(encoder, "of_runs", lambda new, of_runs=encoder.of_runs: runs.extend(new) or of_runs(new))
    list(encoder.column(pa.array(["The river, the bridge", "A river! the river. bridge"])))
    assert sorted(runs) == ["bridge", "river", "the"]


def test_letters_that_normalization_splits():
    # Made-up lines: each first word holds a letter that becomes letter and mark.
    lines = [f" a{letter}b{end} hello world" for letter in "\u0958\u095f\u09dc\u0a33\u0f43\ufb1d\ufb4e" for end in ("", ",")]
    library, encoder = Tokenizer.from_file(tokenizer_path(WORD)), id_encoder.__wrapped__(tokenizer_path(WORD))
    for text, ids in zip(lines, encoder.texts(lines), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_words_of_letters_go_straight_to_the_model(name, monkeypatch):
    library, encoded, whole = Tokenizer.from_file(tokenizer_path(name)), [], tokenizing._ids
    monkeypatch.setattr(tokenizing, "_ids", lambda tokenizer, text: encoded.append(text) or whole(tokenizer, text))
    encoder = id_encoder.__wrapped__(tokenizer_path(name))
    text = prose(random.Random(3), "fr") + "\nDer Fluss, die Br\u00fccke!! the END?"
    assert np.frombuffer(encoder.text(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert not any(" " in t.strip() for t in encoded)
    # Every letter there is, within made-up words.
    letters = " ".join(f"a{c} {c}b." for c in map(chr, range(0x30000)) if c.isalpha())
    assert np.frombuffer(encoder.text(letters), "<u4").tolist() == library.encode(letters, add_special_tokens=False).ids


def test_merging_counts_like_the_library(spark):
    library, texts = Tokenizer.from_file(tokenizer_path(BYTE)), made_up_texts() + ["a" * 700, "x" * 30_001]
    for text, n in zip(texts, token_counter(tokenizer_path(BYTE)).texts(texts)):
        assert n == len(library.encode(text, add_special_tokens=False).ids), ascii(text[:99])
    found = count_tokens(documents(spark, [(1, None), (2, "é " * 600)]), tokenizer_path(BYTE)).collect()
    assert found[0][1:] == (0, 0, False) and found[1]["n_bytes"] == 1800 and found[1]["over_limit"]


@pytest.mark.parametrize("n", [0, 1, 63, 65, 1000, 70_001])
def test_coding_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50257, n), np.minimum(rng.zipf(1.3, n), 50256), np.full(n, 50256), np.arange(n) % 7):
        assert (decode_block(encode_block(ids, 50257)) == ids).all()


def test_damage_is_noticed():
    block = bytearray(encode_block(np.arange(5000) % 100, 200))
    block[-1 - len(block) // 2] ^= 64
    with pytest.raises((ValueError, IndexError)):
        decode_block(bytes(block))


def test_repetitive_ids_shrink():
    assert len(encode_block(np.arange(200_000) % 1000, 50257)) < 200_000 * 0.5


def expected_ids(name, rows):
    library = Tokenizer.from_file(tokenizer_path(name))
    return {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}


def test_token_files(spark):
    texts = made_up_texts()[:400]
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(1, None)]
    path = scratch_path(spark, "tokens")
    write_token_files(documents(spark, rows).repartition(5), path, tokenizer_path(BYTE), 2, 50257, block_ids=500)
    assert spark.read.parquet(path).count() > 5
    start, expected = 0, []
    for key, ids in sorted(expected_ids(BYTE, rows).items()):
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == expected


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    demand = defaultdict(int)
    for _ in range(4000):  # full sequences, cut at random: 4000 is the least
        cuts = sorted({0, 64, *rng.choices(range(64), k=rng.randint(0, 4))})
        for a, b in zip(cuts, cuts[1:]):
            demand[b - a] += 1
    used = defaultdict(int)
    plan = cutting_plan(demand, 64)
    for times, pattern in plan:
        assert sum(s * n for s, n in pattern.items()) <= 64
        for s, n in pattern.items():
            used[s] += times * n
    assert {s: n for s, n in demand.items() if n} == dict(used)
    assert 4000 <= sum(times for times, _ in plan) <= 4010


def test_packed_sequences(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, words=int(rng.lognormvariate(5, 1.4)))) for i in range(600)] + [(900, None), (901, prose(rng, words=9000))]
    ids = expected_ids(WORD, rows)
    found = pack_documents(documents(spark, rows), tokenizer_path(WORD), 2).collect()
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in found:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        pieces[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces == {i: len(own) for i, own in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(map(len, ids.values())) / 4096 * 1.03 + 1


@pytest.mark.parametrize("words", [3, 16, 32, 100])
def test_short_documents_leave_little_padding(spark, words):
    # With the end id, each made-up document has ``words + 1`` tokens.
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(" ".join(["the"] * words)).alias("text"))
    found = pack_documents(docs, tokenizer_path(WORD), 2).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    rows = found.collect()
    tokens = 20_000 * (words + 1)
    assert sum(r["n"] for r in rows) == tokens and all(r["n"] == r["end"] <= 4096 for r in rows)
    assert len(rows) * 4096 <= tokens * 1.03 + 4096
