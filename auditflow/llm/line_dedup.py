"""Removing lines that an earlier document already holds.

Documents are taken in batches, in the order of their keys.  The hashes of all
lines seen so far lie in runs sorted by hash.  A batch is reduced to one entry
per line and merge-joined against every run; the lines that no run holds
become a run of their own.  When a level has collected ``FAN`` runs, they are
merged into one run of the next level, so a hash is rewritten once per level
and a batch meets few runs, however many came before it.

Runs are bucketed by hash: only the batch moves to meet them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.llm.shared import saved
from auditflow.session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FAN = 4
BATCHES = 8
LINE = ["hash", "check"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and the case of A-Z
    do not count."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """First holder of every line added so far, in levels of sorted runs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = scratch_path(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _store(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self.buckets, *LINE).sortBy(*LINE)
        writer.option("path", os.path.join(self.folder, name)).saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Add the lines ``(id, hash, check)`` of documents that come after
        all earlier ones."""
        new = lines.groupBy(*LINE).agg(F.min("id").alias("first"))
        for name in self._names():
            new = new.join(self.spark.table(name).hint("merge"), LINE, "left_anti")
        self._store(new, 0)
        level = 0
        while len(self.levels[level]) == FAN:
            merged, self.levels[level] = self.levels[level], []
            self._store(self._read(merged), level + 1)
            self._forget(merged)
            level += 1

    def first_holders(self) -> DataFrame:
        """``hash``, ``check`` and ``first``, the smallest id, of every line."""
        return self._read(self._names())

    def _read(self, names: list[str]) -> DataFrame:
        schema = self.spark.table(names[0]).schema
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.folder, name) for name in names])

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")  # the files stay

    def close(self) -> None:
        """Take the runs out of the session's catalog."""
        self._forget(self._names())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 10) -> DataFrame:
    """One row per document: ``key``, ``text`` without the lines that a
    document with a smaller key holds, ``n_lines`` (before) and ``n_dropped``.

    Lines shorter than ``min_length`` code points, white space at the ends not
    counted, always stay.  A line repeated within the first document that
    holds it stays as often as it stands there.  Rows that share a key are one
    document in this; those without a key come last and keep what only they hold.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("mark", F.xxhash64("text"))
    lines = rows.select("id", "mark", F.posexplode(text_lines(F.col("text"))).alias("place", "line")).withColumn("line", line_key(F.col("line")))
    lines = lines.where(F.char_length("line") >= min_length).select(
        "id", "mark", "place", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit("check"), "line").alias("check")
    )
    per_batch = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // BATCHES)
    in_order = saved(lines, "lines").repartitionByRange(per_batch * BATCHES, F.col("id").asc_nulls_last())
    lines = saved(in_order.withColumn("batch", F.floor(F.spark_partition_id() / per_batch).cast("int")), "line-batches")

    runs = LineRuns(spark)
    for (batch,) in sorted(lines.select("batch").distinct().collect()):
        runs.add(lines.where(F.col("batch") == batch))
    if not runs.levels:  # no line is long enough
        runs.add(lines)
    # Read without their buckets, so that a line of very many documents can be
    # split over tasks.
    first = runs.first_holders()
    runs.close()
    dropped = lines.join(first.hint("merge"), LINE).where(~F.col("id").eqNullSafe(F.col("first")))
    gone = dropped.groupBy(F.col("id").alias("i"), F.col("mark").alias("m")).agg(F.collect_set("place").alias("gone"))

    # Texts always move by key, whatever the number of repeated lines.
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("mark") == F.col("m"))
    found = rows.join(gone.hint("merge"), same, "left").withColumn("lines", text_lines(F.col("text")))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(places, lambda place: F.get("lines", place)), "\n")
    return found.select(
        F.col("id").alias(key),
        F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
