"""Duplicate groups against brute force."""

import hashlib
import random
import re

import xxhash

from auditflow.llm.components import connected_components
from auditflow.llm.exact_dedup import exact_duplicates
from auditflow.llm.simhash import fingerprint, near_links, simhash_groups
from tests.llm.corpus import documents, odd_documents, prose


def groups(nodes, linked):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_exact_groups(spark):
    rng = random.Random(1)
    texts = [prose(rng, words=5) for _ in range(20)]
    rows = [(i, rng.choice(texts).replace(" ", rng.choice([" ", "\n", " \t"]))) for i in range(300)] + [(400, None), (401, "\r\n"), (402, " ")]
    docs = documents(spark, rows).repartition(23)
    same = {}
    for i, text in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in same.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == expected


def test_exact_keeps_the_python_workers_out(spark):
    plan = exact_duplicates(odd_documents(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    rng = random.Random(2)
    for text in [None, "", " ", "A", "a b c d", "Ä É b c d e f", "x " * 50, *[prose(rng, words=rng.randint(1, 40)) for _ in range(50)]]:
        assert fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_links_reach_exactly_the_near_fingerprints(spark):
    rng = random.Random(3)
    prints = {0, 1, -1}
    while len(prints) < 400:
        value = rng.choice([rng.getrandbits(64), rng.choice(sorted(prints)) % 2**64])
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << bit
        prints.add(value - 2**64 if value >= 2**63 else value)
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = near_links(frame, 4)
    roots = dict(map(tuple, connected_components(found).collect()))
    assert {p: roots.get(p, p) for p in prints} == groups(prints, near)


def test_near_groups_of_documents(spark):
    rng = random.Random(4)
    base = [prose(rng, words=400) for _ in range(4)]
    rows = [(i, base[i % 4] + " end" * (i % 3)) for i in range(3, 40)] + [(50, None), (51, " "), (52, "x")]
    prints = {i: slow_fingerprint(t) for i, t in rows}
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    root = groups(prints, near)
    expected = {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert {r[0]: tuple(r[1:]) for r in simhash_groups(documents(spark, rows)).collect()} == expected
