"""Helpers that several operators use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so
    that later stages neither recompute it nor depend on its executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_texts(column: pa.Array) -> Iterator[str]:
    """The texts of a batch, null as empty; only a few are copied at a time."""
    for at in range(0, len(column), 64):
        for text in column.slice(at, 64).to_pylist():
            yield text or ""


def text_slices(batch: pa.RecordBatch, text: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about ``size`` bytes of the column ``text``; no
    text is cut."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths, dtype=np.int64) // size
    ends = (np.flatnonzero(np.diff(piece, append=-1)) + 1).tolist()
    for start, end in zip([0, *ends], ends):
        yield batch.slice(start, end - start)


def hash_fraction(*keys: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) per row."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / float(1 << 30)


def with_running_total(df: DataFrame, groups: list[str], key: Column, value: Column, name: str,
                       cell_bits: int = 10) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same group.

    Rows of a group are ordered by the hash ``key``.  No task ever holds a
    whole group: a group is cut into ``2**cell_bits`` cells by the leading
    bits of the key, the cells' totals are accumulated, and rows are ordered
    only inside their cell.  Null group values form a group of their own.
    """
    rows = df.withColumn("_key", key).withColumn("_value", value.cast("long"))
    rows = rows.withColumn("_cell", F.shiftright("_key", 64 - cell_bits))
    per_group = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        rows.groupBy(*groups, "_cell")
        .agg(F.sum("_value").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(per_group), F.lit(0)))
        .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_cell").alias("_c"), "_before")
    )
    same = F.col("_cell") == F.col("_c")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    per_cell = (
        Window.partitionBy(*groups, "_cell")
        .orderBy("_key", *[c for c in df.columns if c not in groups])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(per_cell), F.lit(0)))
    return inside.join(cells, same).select(*df.columns, (F.col("_before") + F.col("_inside")).alias(name))
