"""Stored event documents.

The store is one table of nested documents, normally laid out in
``index_name=`` folders.  Reading goes through an explicit nested schema, and
index selection is a literal ``isin`` predicate so that it becomes a
partition filter (or a Parquet row-group filter) and skipped indices are
never read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.sources.schemas import EVENT_SCHEMA

DOCUMENT_KEY = ["index_name", "seq"]


def read_events(
    spark: SparkSession,
    path: str,
    indices: Iterable[str] | None = None,
    exclude: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Scan stored events, optionally only the chosen indices or all but the
    excluded ones.  ``fmt`` is ``parquet`` or ``json`` (exported documents)."""
    df = spark.read.schema(EVENT_SCHEMA).format(fmt).load(path)
    return select_indices(df, indices, exclude)


def select_indices(
    df: DataFrame, indices: Iterable[str] | None = None, exclude: Iterable[str] | None = None
) -> DataFrame:
    """Keep chosen indices / drop excluded ones with literal predicates that
    Catalyst pushes into the scan."""
    if indices is not None:
        df = df.where(F.col("index_name").isin(sorted(set(indices))))
    if exclude:
        df = df.where(~F.col("index_name").isin(sorted(set(exclude))))
    return df


def flatten_log(raw: DataFrame) -> DataFrame:
    """Flat audit log: the fields the jobs read, nothing trimmed or defaulted.

    ``host`` is null when the host object or its name is null.  Catalyst
    prunes the nested read to the leaves a query actually uses.
    """
    return raw.select(
        "index_name",
        "seq",
        "doc_id",
        F.col("host.name").alias("host"),
        F.col("winlog.event_data.SubjectUserName").alias("user_name"),
        "message",
        "ts",
        "ingested_at",
        F.col("winlog.event_id").alias("event_id"),
    )


def documents(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per stored document, projected to ``columns`` (plus the key).

    Re-delivered copies share ``(index_name, seq)`` and are identical in every
    column, so a ``distinct`` of the projection keeps exactly one row per
    document.  It plans as a hash aggregate, and because its key is every
    projected column, a hash partitioning left by an earlier shuffle on any
    of those columns already satisfies it: no extra exchange is added.
    Project first: every column kept is part of the grouping key.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    cols = [c for c in DOCUMENT_KEY if c not in cols] + cols
    return df.select(*cols).distinct()
