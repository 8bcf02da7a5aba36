"""Compare what a report says with what the log holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION = ["host", "short_message"]


def reconcile(actions: DataFrame, reported: DataFrame) -> DataFrame:
    """One row per action found in the log or in a report.

    ``actions`` are logged events with ``host`` and ``short_message``;
    ``reported`` holds the same two columns of report rows, none null.
    ``status`` is ``confirmed`` (in both), ``unreported`` (only logged) or
    ``unlogged`` (only reported).  Both sides are reduced to one row per
    action before they meet, so an action with many events is no hot key.
    """
    logged = (
        actions.groupBy(*ACTION, "index_name")
        .agg(F.count_distinct("seq").alias("n"))
        .groupBy(*ACTION)
        .agg(F.sum("n").alias("events"), F.min("index_name").alias("first_index"))
    )
    rows = reported.groupBy(*ACTION).agg(F.count("*").alias("report_rows"))
    status = (
        F.when(F.col("report_rows").isNull(), "unreported").when(F.col("events").isNull(), "unlogged").otherwise("confirmed")
    )
    return logged.join(rows, ACTION, "full").select(
        *ACTION,
        status.alias("status"),
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("report_rows", F.lit(0)).alias("report_rows"),
        "first_index",
    )
