"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["audit_events", "scroll_pages", "index_catalog", "ledger_lines", "report_history"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the difference."""
    cols, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns {spark_df.columns} != {cols}"
    got = rows_of_spark(spark_df)
    if got == expected:
        return None
    gs, es = set(got), set(expected)
    return (
        f"{len(got)} rows vs {len(expected)}; only spark: {sorted(gs - es, key=_key)[:limit]}; "
        f"only duckdb: {sorted(es - gs, key=_key)[:limit]}"
    )
