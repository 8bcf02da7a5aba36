"""First-row de-duplication.

"First" is the lowest ``(index_name, seq)``, index names compared in binary
order.  ``row_number() = 1`` lets Spark insert a map-side group limit before
the shuffle, so a hot key sends one row per map task across the network,
never all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.sources.events import DOCUMENT_KEY, documents

ORDER = ("index_name", "seq")


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ORDER) -> DataFrame:
    """The whole first row of each key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_host(df: DataFrame) -> DataFrame:
    return first_rows(df, ["host"])


def first_per_action(df: DataFrame) -> DataFrame:
    return first_rows(df, ["host", "short_message"])


def first_per_action_per_index(df: DataFrame) -> DataFrame:
    return first_rows(df, ["index_name", "host", "short_message"], ["seq"])


def first_per_normalized_action(df: DataFrame) -> DataFrame:
    return first_rows(df, ["action_key"])


def first_index_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Smallest index holding each key: a partial (map-side) aggregation."""
    return df.groupBy(*keys).agg(F.min("index_name").alias("index_name"))


def first_index_rows(
    df: DataFrame,
    keys: Sequence[str] = ("host", "short_message"),
    first: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of each key from the earliest index containing it; ties
    inside that index all stay, repeated documents once.

    Rows are chosen on their keys alone, and only then are the wide columns
    fetched, by document: messages move once at most, and only those that stay
    if adaptive execution finds few documents chosen.  Unlike a rank window, no
    step puts a key's rows into one task.  ``first`` gives the index of each key
    to report (default: all keys).  The result is projected to ``columns``
    (default: all) plus the keys.
    """
    keys = list(keys)
    cols = list(columns) if columns is not None else list(df.columns)
    narrow = documents(df, keys)
    first = first if first is not None else first_index_of(narrow, keys)
    chosen = narrow.join(first, [*keys, "index_name"], "left_semi")
    rows = df.select(*dict.fromkeys([*DOCUMENT_KEY, *keys, *cols])).join(chosen, [*DOCUMENT_KEY, *keys], "left_semi")
    return rows.distinct()
