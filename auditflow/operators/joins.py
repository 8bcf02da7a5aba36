"""Set-membership joins: drop what is known or finished."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_known(df: DataFrame, known: DataFrame, keys: Sequence[str] = ("host", "short_message")) -> DataFrame:
    """Rows whose key is not in ``known``; the input's own repeats stay.

    Keys are compared exactly; callers coalesce nulls to '' on both sides so
    the join stays a plain hash/sort-merge equi join.
    """
    keys = list(keys)
    return df.join(known.select(*keys), keys, "left_anti")


def skip_processed(df: DataFrame, finished: DataFrame) -> DataFrame:
    """Drop every row of finished indices (a broadcast anti join: a ledger
    holds at most one name per index).  Prefer inlining the names with
    ``select_indices`` where the scan should skip those indices."""
    return df.join(F.broadcast(finished.select("index_name")), "index_name", "left_anti")
