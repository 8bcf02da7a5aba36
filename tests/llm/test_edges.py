"""Every operator on odd and on empty tables."""

import pytest
from pyspark.sql import functions as F

from auditflow.llm.exact_dedup import exact_duplicates
from auditflow.llm.language_id import fit_language_model, predict_language
from auditflow.llm.mixture import mix_sources
from auditflow.llm.packing import pack_documents
from auditflow.llm.quality import fit_quality_model, quality_score
from auditflow.llm.simhash import simhash_groups
from auditflow.llm.token_counts import count_tokens
from auditflow.llm.token_files import read_token_files, write_token_files
from auditflow.llm.tokenizing import tokenizer_path
from auditflow.llm.url_filter import filter_urls
from auditflow.llm.vector_search import top_products
from auditflow.session import scratch_path
from tests.llm.corpus import odd_documents


def languages(docs):
    return docs.select("doc_id", predict_language(docs, fit_language_model(docs)))


def qualities(docs):
    labelled = docs.withColumn("quality", F.pmod("doc_id", F.lit(2)).cast("int"))
    return docs.select("doc_id", quality_score(docs, fit_quality_model(docs, labelled)))


def mixed(docs):
    return mix_sources(docs, docs.select("source").distinct().withColumn("weight", F.lit(1.0)))


def token_files(docs):
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), 2, 50257)
    return read_token_files(docs.sparkSession, path)


def packed(docs):
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 2).where("start = 0")


def counted(docs):
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("operator", [languages, qualities, exact_duplicates, simhash_groups, mixed, token_files, packed, counted])
def test_one_result_per_document(spark, operator):
    docs = odd_documents(spark)
    keys = sorted(str(r[0]) for r in docs.select("doc_id").collect())
    assert sorted(str(r[0]) for r in operator(docs).select("doc_id").collect()) == keys
    assert operator(docs.where("false")).collect() == []


def test_urls_and_vectors(spark):
    pages = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (3, "http://a.net", "x")], "page_id long, url string, host string")
    assert filter_urls(pages, [("block", "net", "/")]).count() == 3
    assert filter_urls(pages.where("false"), [("block", "net", "/")]).collect() == []
    vectors = spark.createDataFrame([(0, None), (50, [1.0, None]), (100, [float("nan")]), (150, []), (None, [1.0])], "vec_id long, embedding array<float>")
    assert top_products(vectors, F.col("vec_id") % 50 == 0).collect() == []
    assert top_products(vectors.where("false"), F.col("vec_id") % 50 == 0).collect() == []
