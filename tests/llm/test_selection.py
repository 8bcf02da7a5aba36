"""Mixing and vector search against brute force."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditflow.llm import vector_search
from auditflow.llm.mixture import mix_sources, mixed_documents, water_level
from auditflow.llm.shared import with_running_total
from auditflow.llm.vector_search import top_in_block, top_products
from tests.llm.corpus import documents


def test_water_level_clamps_full_sources(spark):
    sources = spark.createDataFrame([(100, 3.0), (1000, 1.0), (1000, 2.0)], "total long, weight double")
    # All together 3150: the first source stops at 200, the others share 2950
    # 1 to 2, and the last of them would take 1967.
    assert water_level(sources, 1.5, 2.0) == pytest.approx(2950 / 3)
    assert water_level(sources, 9.0, 2.0) == float("inf")
    assert water_level(sources.where("false"), 1.5, 2.0) == 0


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.lognormvariate(3, 1.5)), None, rng.choice(["a", "a", "a", "b", None])) for i in range(2000)]
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 1.0)], "source string, weight double")
    docs = documents(spark, rows)
    first = mix_sources(docs, weights).collect()
    assert sorted(first) == sorted(mix_sources(docs.repartition(7), weights).collect())
    source, sums = {r[0]: r[3] for r in rows}, defaultdict(lambda: [0, 0, 0.0])
    for r in first:
        assert r["taken"] == r["repeats"] * r["size"] <= 2 * r["size"]
        s = sums[source[r["doc_id"]]]
        s[0], s[1], s[2] = s[0] + r["taken"], r["source_size"], r["target"]
    total = sum(s[1] for s in sums.values())
    assert sum(s[2] for s in sums.values()) == pytest.approx(1.5 * total)
    for taken, size, target in sums.values():
        assert target <= 2 * size and abs(taken - target) <= 0.01 * target + 30
    copies = mixed_documents(docs, weights)
    assert copies.columns == docs.columns
    assert {r[0]: r[1] for r in copies.groupBy("doc_id").count().collect()} == {r["doc_id"]: r["repeats"] for r in first if r["repeats"]}


def test_running_total_is_the_rank_in_hash_order(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") % 3 > 0, "g").alias("g"))
    found = with_running_total(rows, ["g"], F.xxhash64("id"), F.lit(1), "rank").toPandas()
    for _, part in found.groupby("g", dropna=False):
        assert sorted(part["rank"]) == list(range(len(part)))


def brute(queries, query_ids, vectors, ids, k):
    out = {}
    for q, own in zip(queries, query_ids):
        scores = sorted((-int(q @ v), int(i)) for v, i in zip(vectors, ids) if i != own)[:k]
        out[int(own)] = [(-s, i) for s, i in scores]
    return out


@pytest.mark.parametrize("spread", [1, 3, 200])
def test_top_in_block(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (700, 6)).astype(float)
    vectors[::7] *= 5
    ids = rng.permutation(700)
    q, c, score = top_in_block(vectors[:90], ids[:90], vectors, ids, 5)
    found = {int(i): [] for i in ids[:90]}
    for a, b, s in zip(q, c, score):
        found[int(ids[a])].append((int(s), int(ids[b])))
    assert found == brute(vectors[:90], ids[:90], vectors, ids, 5)


def test_top_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(320, 4)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(320, None), (350, [1.0, None, 0.0, 0.0])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(vectors.astype(float) * 256)
    expected = brute(whole[::50], range(0, 320, 50), whole, range(320), 5)
    assert {(r[0], r[1]): (r[3], r[2]) for r in found.collect()} == {(q, n + 1): x for q, xs in expected.items() for n, x in enumerate(xs)}


def test_top_products_in_rounds_with_repeated_ids(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (300, 4)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # A query and a candidate come twice, and one id has a second, greater vector.
    repeated = [*rows, rows[0], rows[8], (9, [9.0, 9.0, 9.0, 9.0])]
    table = spark.createDataFrame(repeated, "vec_id long, embedding array<double>").repartition(5)
    found = top_products(table, F.col("vec_id") % 50 == 0, scale=1, round_bytes=64).collect()
    expected = brute(vectors[::50], range(0, 300, 50), vectors, range(300), 5)
    assert len(found) == 30
    assert {(r[0], r[1]): (r[3], r[2]) for r in found} == {(q, n + 1): x for q, xs in expected.items() for n, x in enumerate(xs)}


def test_best_in_part_joins_blocks(monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    vectors = np.random.default_rng(6).integers(-2, 3, (230, 5)).astype(float)
    batch = pa.record_batch({"id": np.arange(230), "v": pa.array(vectors.tolist())})
    found = vector_search.best_in_part(iter([batch.slice(0, 120), batch.slice(120)]), vectors[:20], np.arange(20), 5).to_pylist()
    lists = {q: [(r["score"], r["id"]) for r in found if r["query_id"] == q] for q in range(20)}
    assert lists == brute(vectors[:20], range(20), vectors, range(230), 5)
