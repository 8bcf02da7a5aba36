"""A hand-written 15-row log whose rows give the five jobs five different
answers (all values made up for the tests), and helpers to store a folder of
tables around it."""

from __future__ import annotations

import os

from auditflow.sources.schemas import (
    EVENT_SCHEMA,
    INDEX_CATALOG_SCHEMA,
    LEDGER_LINES_SCHEMA,
    PAGE_TABLE_SCHEMA,
    REPORT_HISTORY_SCHEMA,
)
import datetime as dt

# seq, index, host name (None: absent), account, message
GOLDEN = [
    (1, "a", "h1", "sa", "Logon ok. id=1"),
    (2, "a", "h1", "sa", "Logon ok. id=2"),
    (3, "a", "h2", "sa", "Logon ok. id=3"),
    (4, "a", "h1", "sa", "LOGON OK. id=4"),
    (5, "a", "h3", "bob", "Logoff. id=5"),
    (6, "b", "h1", "sa", "\tLogon ok .\nid=6"),
    (7, "b", "h1", "sa", " no dot "),
    (8, "b", "h1", "sa", "no dot"),
    (9, "b", None, "sa", "Key read. id=9"),
    (10, "b", "h2", "sa", None),
    (11, "b", "h4", "SA", "Logon ok. id=11"),
    (12, "c", "h2", "sa", ".hidden"),
    (13, "c", "h5", "sa", 'Said "hi", left. id=13'),
    (14, "c", "h5", "sa-backup", "Copy from 192.0.2.7"),
    (15, "c", "h6", "usa", "Logon ok."),
]

T0 = dt.datetime(2026, 11, 1, 8, 0, 0)


def event_row(seq, index, host, user, message, ts=None, event_id=4624, ingested=None):
    ts = ts or T0 + dt.timedelta(minutes=seq)
    return (
        seq,
        index,
        f"doc{seq:08d}",
        ts,
        ingested or ts + dt.timedelta(seconds=5),
        "information",
        None if host is None else (host, ["192.0.2.1"]),
        (event_id, "Security", "Microsoft-Windows-Security-Auditing", host, (user, "CORP", None, "3", None)),
        message,
    )


def golden_events(spark, rows=GOLDEN):
    return spark.createDataFrame([event_row(*r) for r in rows], EVENT_SCHEMA)


def store_tables(spark, folder, events, pages=None, catalog=None, ledger=None, history=None):
    """Write a folder of tables in the ``<name>.parquet`` layout."""
    os.makedirs(folder, exist_ok=True)
    events.write.mode("overwrite").parquet(os.path.join(folder, "audit_events.parquet"))
    empty = {
        "scroll_pages": (pages, PAGE_TABLE_SCHEMA),
        "index_catalog": (catalog, INDEX_CATALOG_SCHEMA),
        "ledger_lines": (ledger, LEDGER_LINES_SCHEMA),
        "report_history": (history, REPORT_HISTORY_SCHEMA),
    }
    for name, (rows, schema) in empty.items():
        df = spark.createDataFrame(rows or [], schema)
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
