"""Frequent items in bounded memory (Misra-Gries, mergeable form).

Each task folds its Arrow batches into at most ``k`` counters; Spark then
sums the per-task summaries by key and one more reduction keeps ``k``.  Every
estimate undercounts by at most N / (k + 1), N the number of rows, so with
k = 2000 the error stays below 0.05% of N whatever the key skew.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.session import checkpoint_root

# Ship this module's task functions with the job, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: dict, k: int) -> dict:
    """Subtract the (k+1)-th largest counter from all and drop the non-positive."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summarise(keys: Sequence[str], k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for batch in batches:
            if batch.empty:
                continue
            rows += len(batch)
            for key, c in batch.groupby(list(keys), dropna=False, sort=False).size().items():
                key = key if isinstance(key, tuple) else (key,)
                counts[key] = counts.get(key, 0) + int(c)
            counts = _reduce(counts, k)
        out = [(*key, c, False) for key, c in counts.items()]
        # One extra row carries the number of rows this task read.
        out.append((*([None] * len(keys)), rows, True))
        frame = pd.DataFrame(out, columns=[*keys, "count", "total"])
        yield frame.astype({"count": "int64", "total": "bool"})

    return fold


def frequent_items(df: DataFrame, keys: Sequence[str], support: float = 0.01, k: int = 2000) -> DataFrame:
    """Keys whose count may reach ``support`` * N, with estimated counts,
    from one pass over ``df``.

    All keys with true count >= support*N appear; none below
    (support - 1/(k+1))*N does.  ``events_estimate`` undercounts by at most
    N/(k+1).  The per-task summaries (at most k+1 rows each) are
    checkpointed so the merge steps do not read the data again.
    """
    if support - 1 / (k + 1) <= 0:
        raise ValueError("k too small for the requested support")
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    schema = ", ".join(f"`{c}` string" for c in keys) + ", count long, total boolean"
    partial = df.select(*keys).mapInPandas(_summarise(keys, k), schema).checkpoint()
    n = partial.where("total").agg(F.sum("count")).first()[0] or 0
    merged = partial.where(~F.col("total")).groupBy(*keys).agg(F.sum("count").alias("count"))
    # The (k+1)-th largest merged counter; a distributed top-k, one value out.
    cut_row = merged.orderBy(F.desc("count")).offset(k).limit(1).collect()
    cut = cut_row[0]["count"] if cut_row else 0
    threshold = support * n - n / (k + 1)
    return merged.select(
        *keys, (F.col("count") - F.lit(cut)).cast("double").alias("events_estimate")
    ).where((F.col("events_estimate") > 0) & (F.col("events_estimate") >= F.lit(threshold)))
