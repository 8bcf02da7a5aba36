"""Explicit schemas.  Inputs are never inferred: an inferred schema drifts
between files, turns '' into null on CSV and hides a mistyped field."""

from __future__ import annotations

from pyspark.sql import types as T

# One stored event document, as the log shipper writes it.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField(
            "host",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("ip", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "winlog",
            T.StructType(
                [
                    T.StructField("event_id", T.IntegerType()),
                    T.StructField("channel", T.StringType()),
                    T.StructField("provider_name", T.StringType()),
                    T.StructField("computer_name", T.StringType()),
                    T.StructField(
                        "event_data",
                        T.StructType(
                            [
                                T.StructField("SubjectUserName", T.StringType()),
                                T.StructField("SubjectDomainName", T.StringType()),
                                T.StructField("TargetUserName", T.StringType()),
                                T.StructField("LogonType", T.StringType()),
                                T.StructField("IpAddress", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("message", T.StringType()),
    ]
)

# One exported search response page per row.
PAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("scroll_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

INDEX_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("health", T.StringType()),
        T.StructField("pri", T.IntegerType()),
        T.StructField("rep", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LEDGER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("ledger", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

REPORT_FIELDS = ["host", "user_name", "index_name", "short_message", "message"]

# Header of the CSV action report, in column order of REPORT_FIELDS.
REPORT_HEADER = ["Хост", "Пользователь", "Индекс", "Короткое сообщение", "Сообщение"]

REPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_FIELDS])

CSV_REPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_HEADER])

REPORT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("row_no", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in REPORT_FIELDS],
    ]
)
