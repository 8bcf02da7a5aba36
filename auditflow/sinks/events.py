"""The event store in ``index_name=`` folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_events(events: DataFrame, path: str) -> None:
    """Store events in one folder per index, replacing the indices present in
    ``events``.

    A reader that names or excludes indices, however many, opens only the
    folders it needs.  Rows are gathered by index in partitions of even size,
    so a large index is written by several tasks.
    """
    (
        events.hint("rebalance", "index_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("index_name")
        .parquet(path)
    )
