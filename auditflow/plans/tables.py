"""Access to a folder of tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from auditflow.sources.events import flatten_log, read_events
from auditflow.sources.pages import parse_pages, read_pages
from auditflow.sources.state import read_index_catalog, read_ledger_lines, read_report_history


class Tables:
    """The audit tables of one folder: events, exported pages, the index
    listing, ledger lines and earlier report rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def raw_events(self, indices: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> DataFrame:
        return read_events(self.spark, self.path("audit_events"), indices, exclude)

    def log(self, indices: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> DataFrame:
        return flatten_log(self.raw_events(indices, exclude))

    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.path("scroll_pages"))

    def parsed_pages(self) -> DataFrame:
        return parse_pages(self.pages())

    def catalog(self) -> DataFrame:
        return read_index_catalog(self.spark, self.path("index_catalog"))

    def ledger_lines(self) -> DataFrame:
        return read_ledger_lines(self.spark, self.path("ledger_lines"))

    def report_history(self) -> DataFrame:
        return read_report_history(self.spark, self.path("report_history"))
