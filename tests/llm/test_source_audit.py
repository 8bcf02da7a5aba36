"""Divergences of sources against whole-number arithmetic in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from auditflow.llm.source_audit import audit_sources, shares
from tests.llm.corpus import documents, odd_documents


def plain_audit(rows, min_docs=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    found = []
    for lang, holders in docs.items():
        kept = [t for t, n in holders.items() if n >= min_docs]

        def share(of):
            total = sum(of[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (of[t] + 1) // total for t in kept}

        sources = {s: share(c) for (l, s), c in counts.items() if l == lang}
        whole = share(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        for s, p in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in sources.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(found)


def test_audit(spark):
    rng = random.Random(1)
    words = ["The", "the", "Ähre", "ähre", "don't", "x1y", "中文", "river_bank"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "", None, "c"])) for i in range(300)]
    rows += [(900, None, "fr", "a"), (901, "once", "fr", "b"), (902, "", "it", "a")]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    for top in (200, 3):
        found = audit_sources(documents(spark, rows).repartition(5), top=top).select(columns)
        assert sorted(map(tuple, found.collect())) == plain_audit([r[1:] for r in rows], top=top)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, audit_sources(docs).collect())) == plain_audit(rows)
    assert audit_sources(docs.where("false")).collect() == []


def test_shares_of_very_large_counts_are_exact():
    rng = random.Random(2)
    totals = [rng.randrange(1, 1 << 53) for _ in range(300)] + [1]
    counts = [rng.randrange(t) for t in totals]
    found = shares(np.array(counts), np.array(totals)).tolist()
    assert found == [1 + 10**9 * (c + 1) // t for c, t in zip(counts, totals)]
