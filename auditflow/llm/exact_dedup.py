"""Exact duplicates: digest runs merged in a tree.

Texts are equal when they agree after all ASCII white space is deleted.  Each
input partition reduces its texts to a sorted run of digests that holds one
entry per distinct text: its best document and the number of copies.  Runs
are merged eight at a time in binomial rounds, each keeping one entry per
digest, until one run is left, spread over all tasks by digest.  Copies
collapse before the first exchange, so thousands of them cost as much as one.

A match is verified at every level: besides the SHA-256 digest, an
independent 64-bit hash and the length of the normalised text must agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.shared import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
MERGE_BITS = 3  # 2**3 runs are merged at a time
TEXT_KEY = ["digest", "check", "length"]


def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def merge_runs(runs: DataFrame, n_runs: int) -> DataFrame:
    """Merge ``n_runs`` digest runs, numbered from 0 in ``run``, into one
    entry per text: ``keep`` (its best document) and ``copies``."""
    left = n_runs
    while True:
        runs = (
            runs.withColumn("run", F.shiftright("run", MERGE_BITS))
            .groupBy("run", *TEXT_KEY)
            .agg(F.min("keep").alias("keep"), F.sum("copies").alias("copies"))
        )
        left = -(-left // (1 << MERGE_BITS))
        if left <= 1:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``keep_id`` (the document of its group
    that stays: the longest original text, then the smallest key),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null, empty and blank texts are equal to each other.  A null key yields
    to any other.  Rows that repeat a key and its text are copies of each
    other; all of them carry ``kept`` if that key stays.
    """
    plain = normalized(F.col(text))
    digests = saved(
        docs.select(
            F.col(key).alias("id"),
            F.unhex(F.sha2(plain, 256)).alias("digest"),
            F.xxhash64(plain).alias("check"),
            F.octet_length(plain).alias("length"),
            F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("points"),
            F.spark_partition_id().alias("run"),
        ),
        "digests",
    )
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    best = F.struct((-F.col("points")).alias("longest"), F.col("id").isNull().alias("unnamed"), "id")
    texts = merge_runs(digests.select("run", *TEXT_KEY, best.alias("keep"), F.lit(1).alias("copies")), n_runs)
    return digests.join(texts, TEXT_KEY).select(
        F.col("id").alias(key),
        F.col("keep.id").alias("keep_id"),
        F.col("copies").cast("long").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
