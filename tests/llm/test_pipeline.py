"""The stages together, on a small made-up corpus."""

import random

import corpus_pipeline
from tests.llm.corpus import documents, prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    rng = random.Random(6)
    clean = [(i, prose(rng, words=80), "en", "ab"[i % 2]) for i in range(100)]
    junk = [(i, " ".join(w.upper() + "!!" for w in prose(rng).split()), "en", "a") for i in range(100, 130)]
    copies = [(200 + i, clean[i][1].replace(" ", "\n"), "en", "b") for i in range(10)]
    docs = documents(spark, [*clean, *junk, *copies, clean[50]])
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 100)) for i in range(130)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents(spark, []).columns, name
    assert sorted(r[0] for r in docs.select("doc_id").collect()) == list(range(100))

    packed = corpus_pipeline.run(spark, scratch).groupBy("doc_id").count().collect()
    assert {r[0] for r in packed} <= set(range(100)) and max(r[1] for r in packed) == 2


def test_only_the_copies_of_a_repeated_id_go(spark, scratch):
    rng = random.Random(8)
    a, b, c = (prose(rng, words=80) for _ in range(3))
    docs = documents(spark, [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c)])
    for stage, left in ((corpus_pipeline.drop_exact_copies, [a, b, c]), (corpus_pipeline.drop_near_copies, [a, b, c, c])):
        assert sorted(r["text"] for r in stage(spark, docs, scratch).collect()) == sorted(left), stage.__name__
