"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of
``docs``, with the columns of ``documents``; the last returns the packed
pieces.  Stages are written as Parquet and read again, so each starts from
stored rows.  ``folder`` holds the corpus tables, of which the first stage
reads ``labels``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.llm.exact_dedup import exact_duplicates, normalized
from auditflow.llm.mixture import mixed_documents
from auditflow.llm.packing import pack_documents
from auditflow.llm.quality import ACCEPT
from auditflow.llm.queries import END_ID, WORD_TOKENIZER, cycled_weights, learned_quality, table
from auditflow.llm.shared import saved, whole_texts
from auditflow.llm.simhash import BITS, fingerprint, simhash_groups
from auditflow.llm.tokenizing import tokenizer_path


def without(docs: DataFrame, dropped: DataFrame, mark: Column) -> DataFrame:
    """``docs`` but for the rows whose ``doc_id`` and ``mark``, a value made
    from the text, are in ``dropped(id, mark)``; null ids equal each other.
    The texts are sorted to meet the list however short it is, so that a corpus
    that outgrows a broadcast does not behave differently."""
    rows, gone = docs.withColumn("_mark", mark), saved(dropped, "dropped")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("_mark") == F.col("mark"))
    return rows.join(gone.toDF("id", "mark").hint("merge"), same, "left_anti").select(docs.columns)


def fingerprint_digits(text: Column) -> Column:
    """Fingerprints as ``simhash_groups`` writes them."""

    @F.arrow_udf("string")
    def digits(texts: pa.Array) -> pa.Array:
        return pa.array([f"{fingerprint(t) % (1 << BITS):016x}" for t in whole_texts(texts)], pa.string())

    return digits(text)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose learned quality score reaches the cut."""
    return docs.where(learned_quality(docs, table(spark, folder, "labels")) >= ACCEPT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal up to white space.  Rows that
    repeat a document's id and text are reduced to the longest as well."""
    found = saved(exact_duplicates(docs), "copies")
    digest = F.sha2(normalized(F.col("text")), 256)
    kept = without(docs, found.where("not kept").select("doc_id", "text_sha256"), digest)
    if found.where("kept").groupBy("text_sha256").count().where("count > 1").isEmpty():
        return kept
    longest = Window.partitionBy("_digest").orderBy(F.char_length("text").desc_nulls_last(), "text")
    return kept.withColumn("_digest", digest).withColumn("_n", F.row_number().over(longest)).where("_n = 1").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates;
    of a group without any id, all."""
    found = saved(simhash_groups(docs), "groups")
    copies = found.where("not doc_id <=> component_id").select("doc_id", "fingerprint")
    ids = copies.select(F.col("doc_id").alias("id")).distinct()
    # The id tells copies apart unless another text with that id stays.
    if found.where("doc_id <=> component_id").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").isEmpty():
        return without(docs, ids.withColumn("mark", F.lit("")), F.lit(""))
    return without(docs, copies, fingerprint_digits(F.col("text")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    return mixed_documents(docs, cycled_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All tokens of the mix in sequences of 4096."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
