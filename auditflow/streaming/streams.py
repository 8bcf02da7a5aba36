"""Streaming jobs over the event store.

Each key is emitted once over the whole stream: ``dropDuplicates`` keeps the
keys seen so far in the state store (RocksDB for large key sets), and the
checkpoint makes a restart continue where the last run stopped.  There is no
watermark: keys never expire and late rows are still counted, so state grows
with the number of distinct keys.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditflow.functions.text import action_key, first_sentence
from auditflow.operators.dedup import first_rows
from auditflow.operators.filters import account_actions, account_is, require_fields
from auditflow.sinks.reports import write_report
from auditflow.sources.events import DOCUMENT_KEY, flatten_log
from auditflow.sources.schemas import EVENT_SCHEMA

ACTION = ["host", "short_message"]
WHOLE_EVERY = 20  # micro-batches from one whole report to the next


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event files as a stream, read with the explicit nested schema.

    ``path`` is a folder that receives new event files, or a single file (its
    folder is then watched for that file name only).
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_host_inventory(raw: DataFrame, account: str = "sa") -> DataFrame:
    rows = flatten_log(raw).where(account_is(account) & F.col("host").isNotNull())
    return rows.select("host", "index_name", "seq").dropDuplicates(["host"])


def stream_hits_per_index(raw: DataFrame, account: str = "sa") -> DataFrame:
    """Running count of distinct documents per index (complete mode)."""
    docs = flatten_log(raw).where(account_is(account)).select(*DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    return docs.groupBy("index_name").agg(F.count("*").alias("events"))


def action_stream(raw: DataFrame, account: str = "sa") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) account rows; rejected lack a host name or message."""
    rows = flatten_log(raw).where(account_is(account))
    return require_fields(rows, ("host", "message"))


def stream_action_catalog(valid: DataFrame) -> DataFrame:
    keyed = valid.withColumn("short_message", first_sentence("message")).withColumn(
        "action_key", action_key("short_message")
    )
    return keyed.select("action_key", "short_message", "host", "index_name", "seq").dropDuplicates(["action_key"])


def stream_new_actions(raw: DataFrame, account: str = "sa") -> DataFrame:
    actions = account_actions(flatten_log(raw), account)
    return actions.select(
        "host", "short_message", F.lit(account).alias("user_name"), "index_name", "seq", "message"
    ).dropDuplicates(["host", "short_message"])


def stream_activity_report(raw: DataFrame, account: str = "sa") -> DataFrame:
    """Per host and action: first and last time, number of documents, and the
    document with the lowest ``(index_name, seq)``.  Repeated deliveries change
    nothing, however late, and an earlier document that comes late takes over."""
    columns = [*DOCUMENT_KEY, "host", "short_message", "message", "ts"]
    docs = account_actions(flatten_log(raw), account).select(*columns).dropDuplicates(DOCUMENT_KEY)
    report = docs.groupBy(*ACTION).agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count("*").alias("events"),
        F.min(F.struct(*DOCUMENT_KEY, "message")).alias("first"),
    )
    return report.select(*ACTION, "first_seen", "last_seen", "events", "first.*")


def append_to_table(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Append emitted rows to a Parquet table; returns the started query."""
    writer = stream.writeStream.format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def keep_latest(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Keep the latest complete aggregate in a Parquet table (one overwrite per
    micro-batch; the aggregate has one row per index, a bounded size)."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def keep_updated(stream: DataFrame, output: str, checkpoint: str, keys: Sequence[str], available_now: bool = True):
    """Keep a report of any size up to date with every micro-batch.

    Each micro-batch writes a folder with only the rows that it changed; every
    ``WHOLE_EVERY``-th writes the whole report, so that readers never need more
    folders than that.  A micro-batch that is repeated after a stop replaces its
    own folder.  Read the report with ``read_updated``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id and batch_id % WHOLE_EVERY == 0:
            earlier = read_updated(batch.sparkSession, output, batch.schema, keys, before=batch_id)
            known = reduce(and_, [earlier[k].eqNullSafe(batch[k]) for k in keys])
            rows = batch.unionByName(earlier.join(batch, known, "left_anti"))
        write_report(rows.withColumn("batch", F.lit(batch_id)), output, ["batch"])

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_updated(spark: SparkSession, output: str, schema: T.StructType, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The report, with columns ``schema``, that ``keep_updated`` wrote, as of its last micro-batch or the
    last one ``before`` a number: the newest row of each key."""
    written = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(output)
    if before is not None:
        written = written.where(F.col("batch") < before)
    last = written.agg(F.max("batch")).first()[0] or 0
    recent = written.where(F.col("batch") >= last - last % WHOLE_EVERY)
    return first_rows(recent, keys, [F.desc("batch")]).drop("batch")
