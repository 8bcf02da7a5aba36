"""The queries over a small folder of tables: their splits, weights, rules and
limits, against plain versions.  All rows are made up."""

import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from auditflow.llm import queries
from auditflow.llm.simhash import fingerprint
from auditflow.llm.tokenizing import tokenizer_path
from tests.llm.corpus import WORDS, documents, prose

URLS = ["http://a.net/x", "http://www.example.net/en/1", "https://example.com/de/2", "http://b.org/fr/", "http://c.org/en/", "no address", None]
RULES = ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    found = [(i, prose(rng, lang, rng.choice([8, 80, 700])), lang, rng.choice(["a", "a", "b", None])) for i, lang in enumerate(list(WORDS) * 40)]
    return [*found, (500, found[3][1].replace(" ", "\n"), found[3][2], "b"), (501, None, "en", "a"), (502, " ", None, "c")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(len(r[1] or "") > 100)) for r in rows], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    rng = random.Random(2)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(120)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_key(df):
    return {r[0]: r for r in df.collect()}


def is_held_out(key):
    return zlib.crc32(str(key).encode()) % 4 == 2


def test_learned_predictions(spark, folder, rows):
    langs, quality = by_key(queries.languages(spark, folder)), by_key(queries.quality_scores(spark, folder))
    assert langs.keys() == quality.keys() == {r[0] for r in rows}
    assert all(found[k].held_out == is_held_out(k) for found in (langs, quality) for k in found)
    assert all(langs[k].lang_pred == (lang if k < 501 else "und") for k, _, lang, _ in rows)
    assert all(r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in quality.values())


def test_duplicates(spark, folder, rows):
    exact, near = by_key(queries.exact_duplicate_documents(spark, folder)), by_key(queries.near_duplicate_documents(spark, folder))
    assert (exact[500].keep_id, exact[500].group_size, exact[500].kept) == (3, 2, False)
    assert exact[501].keep_id == exact[502].keep_id == 502 and near[502].component_id <= 501
    assert all(near[k].fingerprint == f"{fingerprint(text, 4) % 2**64:016x}" for k, text, *_ in rows)
    assert near[500].component_id == near[3].component_id


def test_mixture_weights(spark, folder, rows):
    found = by_key(queries.source_mixture(spark, folder))
    sizes = {}
    for k, text, _, source in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert found[k].size == words and found[k].taken <= 2 * words
        sizes[source] = sizes.get(source, 0) + words
    # Weights 3, 1, 2, 3 for a, b, c and null; what a source cannot take is shared again.
    weights, left, targets = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in targets]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not full:
            targets |= share
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    assert all(found[k].target == pytest.approx(targets[source]) and found[k].source_size == sizes[source] for k, _, _, source in rows)


def test_url_rules(spark, folder):
    found = by_key(queries.url_verdicts(spark, folder))
    assert [found[i].rule for i in range(len(URLS))] == RULES
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "block", "allow"]


def test_tokens(spark, folder, rows):
    library, start = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), 0
    counts, files = by_key(queries.document_token_counts(spark, folder)), by_key(queries.token_file_index(spark, folder))
    for k, text, *_ in sorted(rows, key=lambda r: r[0]):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(counts[k][1:]) == (len((text or "").encode()), n, n > 512)
        assert tuple(files[k][1:3]) == (start, n + 1)
        start += n + 1
    packed = queries.packed_sequences(spark, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in rows}


def test_every_fiftieth_vector_is_a_query(spark, folder):
    found = queries.nearest_vectors(spark, folder).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, n) for q in (0, 50, 100) for n in range(1, 6)]


def test_digests(spark, folder, rows):
    lines, tokens = by_key(queries.first_lines(spark, folder)), by_key(queries.aligned_tokens(spark, folder))
    assert lines.keys() == tokens.keys() == {r[0] for r in rows}
    assert all(len(r.kept_sha256) == 64 for r in lines.values())
    assert tuple(tokens[501][1:]) == (0, 0, 0, 0, 0, 0, "") and all(len(r.groups_sha256) == 64 for k, r in tokens.items() if k != 501)
    assert {r.lang for r in queries.source_divergences(spark, folder).collect()} == {"en", "de", "fr"}
