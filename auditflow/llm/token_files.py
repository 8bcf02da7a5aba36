"""Token-id files: range-coded blocks of whole documents.

A file set is a Parquet folder with one row per block.  Blocks hold the ids
of about ``block_ids`` tokens of consecutive documents, with the documents'
keys and lengths; each is coded, checksummed and read on its own, so a
damaged or lost block costs nothing but itself.  Documents are stored in
ascending order of their key, part after part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.llm.range_coder import decode_block, encode_block
from auditflow.llm.shared import text_slices
from auditflow.llm.tokenizing import ID_BYTES, id_encoder

BLOCK_IDS = 1 << 20
# Texts encoded together: the more, the fewer words are met again.
TEXT_BYTES = 16 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int,
                      key: str = "doc_id", text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text with the tokenizer file ``tokenizer``, append
    ``end_id`` to each document and write the blocks to ``path``.  Null texts
    count as empty; documents that repeat a key follow each other."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    end = np.array([end_id], "<u4").tobytes()
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = id_encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(t) // ID_BYTES for t in texts]
            payload = encode_block(np.frombuffer(b"".join(texts), "<u4"), vocabulary)
            columns = [[part], [before], [size], [keys], [lengths], [payload]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema(
                [("part", pa.int32()), ("before", pa.int64()), ("ids", pa.int64()), ("keys", pa.list_(batch.schema[0].type)),
                 ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]
            )
            for piece in text_slices(batch, 1, TEXT_BYTES):
                for one, ids in zip(piece.column(0).to_pylist(), encoder.column(piece.column(1))):
                    keys.append(one)
                    texts.append(ids + end)
                    size += len(texts[-1]) // ID_BYTES
                    if size >= block_ids:
                        yield block()
                        keys, texts, before, size = [], [], before + size, 0
        if texts:
            yield block()

    out = f"part int, before long, ids long, keys array<{kind}>, lengths array<long>, payload binary"
    rows.mapInArrow(encode, out).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Decode a file set to one row per document: ``key``, ``start`` (ids of
    all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers).  A damaged block is an error."""
    blocks = spark.read.parquet(path)
    # One row per part, that is per task that wrote the files.
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("part").alias("p"), F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, before, _, keys, lengths, payload = (batch.column(c)[i] for c in range(6))
                raw = memoryview(decode_block(payload.as_py()).astype("<u4").tobytes())
                sizes = np.asarray(lengths.as_py(), np.int64)
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(raw[(e - n) * ID_BYTES : e * ID_BYTES]) for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = [np.full(len(sizes), part.as_py(), np.int32), keys.values, before.as_py() + ends - sizes, sizes, np.array(crc, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "id", "at", "n_tokens", "ids_crc32"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    found = blocks.select("part", "before", "ids", "keys", "lengths", "payload").mapInArrow(
        decode, f"part int, id {kind}, at long, n_tokens long, ids_crc32 long"
    )
    return found.join(offsets, F.col("part") == F.col("p")).select(
        F.col("id").alias(key), (F.col("at") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
