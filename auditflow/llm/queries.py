"""The operators applied to a folder of corpus tables.

Each function takes ``(spark, folder)``, where the folder holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``, and works on
every row and the whole text.  Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.llm.exact_dedup import exact_duplicates
from auditflow.llm.language_id import fit_language_model, predict_language
from auditflow.llm.line_dedup import drop_repeated_lines
from auditflow.llm.mixture import mix_sources
from auditflow.llm.packing import pack_documents
from auditflow.llm.quality import ACCEPT, fit_quality_model, quality_score
from auditflow.llm.simhash import simhash_groups
from auditflow.llm.source_audit import audit_sources
from auditflow.llm.token_alignment import align_tokens
from auditflow.llm.token_counts import count_tokens
from auditflow.llm.token_files import read_token_files, write_token_files
from auditflow.llm.tokenizing import tokenizer_path
from auditflow.llm.url_filter import filter_urls
from auditflow.llm.vector_search import top_products
from auditflow.session import scratch_path

BYTE_TOKENIZER, BYTE_VOCABULARY = "byte_bpe_50k.json", 50257
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, never learned from: those whose key, as
    text, has a CRC-32 of remainder 2 modulo 4."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~F.coalesce(is_held_out(), F.lit(False))))
    found = docs.select("doc_id", predict_language(docs, model).alias("found"))
    return found.select("doc_id", is_held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def learned_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Quality score column for ``docs``, learned from the labelled documents
    that are not held out."""
    known = labels.where(F.col("quality").isNotNull() & ~is_held_out()).select("doc_id", "quality")
    return quality_score(docs, fit_quality_model(docs, known))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from ``ACCEPT`` on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", learned_quality(docs, table(spark, folder, "labels")).alias("score"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents equal another up to white space, and which one stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked."""
    return simhash_groups(table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources in the order of their names, null last."""
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the corpus at set weights per source."""
    docs = table(spark, folder, "documents")
    return mix_sources(docs, cycled_weights(docs)).drop("repeats")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs the rules or the learned models let through."""
    return filter_urls(table(spark, folder, "pages"), URL_RULES)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each
    document lies."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_path(BYTE_TOKENIZER), END_ID, BYTE_VOCABULARY)
    return read_token_files(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), END_ID)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed 512."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the language's others."""
    return audit_sources(table(spark, folder, "documents"))


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds, as a digest."""
    kept = drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document; the groups
    as a digest, empty where there are no tokens."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = table(spark, folder, "documents")
    found = align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER), groups=digest)
    return found.withColumnRenamed("groups", "groups_sha256")
