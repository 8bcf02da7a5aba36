"""Aligned tokens against a plain walk over both libraries' tokens."""

import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditflow.llm.token_alignment import align_tokens, aligned_blocks
from auditflow.llm.token_counts import byte_characters
from auditflow.llm.tokenizing import tokenizer_path
from tests.llm.corpus import documents, odd_documents, prose

BYTES, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def spans(ids, parts):
    at, found = 0, []
    for i, part in zip(ids, parts):
        found.append((i, at, at + len(part)))
        at += len(part)
    return found


def plain_alignment(rows):
    a_model, b_model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    number, names = {c: i for i, c in enumerate(byte_characters())}, {i: n for n, i in a_model.get_vocab().items()}

    def b_bytes(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()

    aligned, counts = [], Counter()
    for key, text in rows:
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids if text else [], b_model.encode(text or "")
        in_a, in_b = [bytes(number[c] for c in names[i]) for i in a], list(map(b_bytes, b))
        if not text or not b"".join(in_a) == b"".join(in_b) == (" " + text).encode():
            a = b = []
        a, b = spans(a, in_a), spans(b, in_b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)) for start, end in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        aligned.append((key, len(a), len(b), len(groups), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*r[:4], len(r[4]), sum(counts[p] == most[p[1]] for p in r[4]), sum(counts[p] for p in r[4]), r[5]) for r in aligned]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple(map(str, r)))


def test_alignment(spark):
    rng = random.Random(1)
    signs = [*"aZé ß\n\t  \r\x1c\x85　,.'sIt'|#12İ<>中▁ﬁ", "<|endoftext|>", "<s>", "<0x41>", "aaa", "   "]
    texts = [prose(rng, rng.choice(["en", "de", "fr"])) for _ in range(60)]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(1500)] + ["a;\r\nb", "aaaa aaaaa", " ", "\x00", None]
    rows = list(enumerate(texts))
    found = align_tokens(documents(spark, rows).repartition(5), BYTES, PIECES).collect()
    assert in_order(found) == in_order(plain_alignment(rows))


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark).where("length(text) < 10000 or text is null")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert in_order(align_tokens(docs, BYTES, PIECES).collect()) == in_order(plain_alignment(rows))
    assert align_tokens(docs.where("false"), BYTES, PIECES).collect() == []
    assert align_tokens(odd_documents(spark).where("length(text) > 10000"), BYTES, PIECES).where("n_links > 30000").count() == 2


def test_blocks_hold_few_bytes(spark):
    docs = spark.createDataFrame([(i, "river stone " * 150_000) for i in range(3)], "id long, text string").coalesce(1)
    assert aligned_blocks(docs, BYTES, PIECES).where("is_text").groupBy("block").count().count() == 3
