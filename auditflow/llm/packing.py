"""Packing documents into token sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  A
histogram of the piece lengths, a few hundred classes at any corpus size,
goes to the cutting-stock program; its patterns come back as ranges of ranks:
the n-th piece of a class has its sequence by arithmetic, so pieces are
placed without ever being gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.llm.cutting_stock import cutting_plan
from auditflow.llm.shared import saved, whole_texts, with_running_total
from auditflow.llm.tokenizing import ID_BYTES, id_encoder

# The program counts in units of so many tokens: the largest that waste no more
# than MAX_WASTE of all tokens when every piece is rounded up to whole units.
UNITS = (16, 8, 4, 2, 1)
MAX_WASTE = 0.01
# Classes of longer pieces are wider than a unit: pieces below so many tokens
# have at least this width, all others 16.
CLASS_WIDTHS = {128: 1, 256: 2, 512: 4, 1024: 8}


def packing_unit(lengths: dict[int, int]) -> int:
    """The unit for a histogram of piece lengths."""
    allowed = MAX_WASTE * sum(length * n for length, n in lengths.items())
    return next((u for u in UNITS if sum(-length % u * n for length, n in lengths.items()) <= allowed), 1)


def class_size(length: Column, unit: int) -> Column:
    """The greatest length in a piece's class."""
    width = F.lit(16)
    for edge in sorted(CLASS_WIDTHS, reverse=True):
        width = F.when(length < edge, max(unit, CLASS_WIDTHS[edge])).otherwise(width)
    return (F.ceil(length / width) * width).cast("int")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence: int, key: str, text: str) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut at every ``sequence``
    ids: ``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = id_encoder(tokenizer).texts(whole_texts(batch.column(1)))
            owner, start, length, crc, total = [], [], [], [], []
            for i, ids in enumerate(found):
                ids = memoryview(ids + end)
                for at in range(0, len(ids), sequence * ID_BYTES):
                    piece = ids[at : at + sequence * ID_BYTES]
                    owner.append(i)
                    start.append(at // ID_BYTES)
                    length.append(len(piece) // ID_BYTES)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // ID_BYTES)
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, length, crc, total))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence: int = 4096, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Place every token of every document in a sequence.

    One row per piece: ``key``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence.  Null texts count as empty and hold only ``end_id``;
    rows that repeat a document are packed each on its own.  ``sequence``
    must be a multiple of 16.
    """
    if sequence % UNITS[0]:
        raise ValueError(f"sequence must be a multiple of {UNITS[0]}")
    pieces = saved(token_pieces(docs, tokenizer, end_id, sequence, key, text), "pieces")
    # At most one row per possible length of a piece.
    unit = packing_unit({r[0]: r[1] for r in pieces.groupBy("length").count().collect()})
    pieces = pieces.withColumn("size", (class_size(F.col("length"), unit) / unit).cast("int"))
    demand = {r[0]: r[1] for r in pieces.groupBy("size").count().collect()}

    # For each class, the ranks a pattern takes: from ``first`` on, ``each``
    # per sequence, the sequences counted from ``sequence_from``.
    ranges, next_rank, next_sequence = [], dict.fromkeys(demand, 0), 0
    for times, pattern in cutting_plan(demand, sequence // unit):
        for size, each in pattern.items():
            ranges.append((size, next_rank[size], next_rank[size] + times * each, each, next_sequence))
            next_rank[size] += times * each
        next_sequence += times
    slots = docs.sparkSession.createDataFrame(ranges, "size int, first long, last long, each long, sequence_from long")

    order = F.xxhash64("id", "start", "ids_crc32")
    ranked = with_running_total(pieces, ["size"], order, F.lit(1), "rank")
    # At most a few rows per size class, whatever the corpus: safe to broadcast.
    placed = ranked.join(
        F.broadcast(slots.withColumnRenamed("size", "s")), (F.col("size") == F.col("s")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    ).withColumn("sequence_id", F.col("sequence_from") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("id").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"),
    )
