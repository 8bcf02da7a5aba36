"""Held-out accuracy of the trained models."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditflow.llm.language_id import fit_language_model, predict_language
from auditflow.llm.quality import ACCEPT, fit_quality_model, quality_score
from auditflow.llm.url_filter import filter_urls, fitting_rule, url_host, url_path
from tests.llm.corpus import WORDS, documents, prose


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, 15), lang) for i, lang in enumerate(list(WORDS) * 40)]
    docs = documents(spark, rows)
    model = fit_language_model(docs.where("doc_id < 60"))
    found = docs.where("doc_id >= 60").select("lang", predict_language(docs, model).alias("p")).select("lang", "p.*").toPandas()
    assert (found.iloc[:, 0] == found.iloc[:, 1]).all()
    assert found["score"].between(0, 1).all()
    unlettered = documents(spark, [(1, None), (2, "12 !?")])
    assert {r[0] for r in unlettered.select(predict_language(unlettered, model)["lang"]).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, "en", rng.randint(20, 90))) for i in range(0, 200, 2)]
    poor = [(i, " ".join(w.upper() + "!!" for w in prose(rng).split())) for i in range(1, 60, 2)]
    docs = documents(spark, good + poor).withColumn("quality", (F.col("doc_id") % 2 == 0).cast("int"))
    model = fit_quality_model(docs, docs.where("doc_id % 3 > 0"))
    found = docs.where("doc_id % 3 = 0").select("quality", quality_score(docs, model).alias("p")).toPandas()
    assert ((found["p"] >= ACCEPT) == (found["quality"] == 1)).all()


def test_quality_is_learned_from_every_labelled_document(spark):
    rng = np.random.default_rng(4)
    # Made-up texts whose label only partly follows from their signs.
    texts = ["".join(rng.choice(list("abcDEF12 ,!\n"), rng.integers(50, 300))) for _ in range(16_000)]
    rows = [(i, t, int(len(t) + rng.normal(0, 60) > 130)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = docs.select(quality_score(docs, fit_quality_model(docs, docs)).alias("p")).where(F.col("p") >= ACCEPT).count()
    assert found == sum(r[2] for r in rows)


@pytest.mark.parametrize("good", [3, 9_997])
def test_quality_with_a_rare_label(spark, good):
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), (F.col("id") < good).cast("int").alias("quality"))
    docs = docs.withColumn("text", F.when(F.col("quality") == 1, F.concat(F.lit("the river "), "doc_id")).otherwise(F.concat(F.lit("BUY!! "), "doc_id")))
    found = docs.select("quality", (quality_score(docs, fit_quality_model(docs, docs)) >= ACCEPT).cast("int").alias("p"))
    assert found.where("p != quality").count() == 0


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "org", "/")]


def test_url_parts_and_rules(spark):
    cases = {
        "http://A.Net/x?y": ("a.net", "/x", "net/"),
        "https://w.example.net/en/1#a": ("w.example.net", "/en/1", "example.net/en/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://a.net?x=http://b.org/": ("a.net", "", None),
        "a.net/x": ("", "", None),
        "x\ny://net/\n": ("net", "/\n", "net/"),
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    parts = rows.select("url", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    found = parts.select("url", "h", "p", fitting_rule(F.col("h"), F.col("p"), RULES)["rule"]).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == cases


def test_url_models_extend_the_rules(spark):
    rng = np.random.default_rng(3)
    hosts = [("spam-casino", "net"), ("city-library", "org")]
    rows = [(i, f"http://{name}{rng.integers(99)}.{end}/p{i}") for i in range(100) for name, end in [hosts[i % 2]]]
    rows += [(1000, "http://spam-casino7.info/p"), (1001, "http://city-library7.info/p"), (1002, None), (1003, "file:///spam-casino7/p")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in filter_urls(pages, RULES).where("page_id >= 1000").collect()}
    assert found == {1000: "block", 1001: "allow", 1002: "allow", 1003: "block"}


def exact_score(address, examples):
    """The models' difference, from counts of the strings themselves."""
    text, logs = "\x01" * 4 + address + "\x02", []
    for grams, contexts in examples:
        total = 0.0
        for i in range(4, len(text)):
            p = 1 / 128
            for order in range(5):
                p = (grams[text[i - order : i + 1]] + 2 * p) / (contexts[text[i - order : i], order] + 2)
            total += np.log(p)
        logs.append(total / (len(address) + 1))
    return logs[0] - logs[1]


def test_url_scores_keep_all_contexts_apart(spark):
    rng = random.Random(7)
    ends = ["org", "net", "info"]
    addresses = [f"x.{ends[i % 3]}/" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéж", k=60)) for i in range(3000)]
    pages = spark.createDataFrame([(i, "http://" + a) for i, a in enumerate(addresses)], "page_id long, url string")
    found = filter_urls(pages, [("allow", "org", "/"), ("block", "net", "/")]).where("rule is null").collect()
    assert len(found) == 1000
    examples = []
    for own in (addresses[::3], addresses[1::3]):
        grams, contexts = Counter(), Counter()
        for text in ("\x01" * 4 + a + "\x02" for a in own):
            for i in range(4, len(text)):
                grams.update(text[i - order : i + 1] for order in range(5))
                contexts.update((text[i - order : i], order) for order in range(5))
        examples.append((grams, contexts))
    for r in found[::20]:
        assert r["score"] == pytest.approx(exact_score(addresses[r["page_id"]], examples), abs=1e-9)
