"""Incremental runs that commit report and ledger together.

State of one job lives in one folder:

* ``report/``  - Parquet report, partitioned by ``index_name``
* ``csv/``     - the CSV export of the report (jobs that keep one)
* ``ledger/``  - text lines, one finished index per line

Plain files give no transaction across report and ledger, so the ledger is
the commit record:

1. history is the report restricted to indices recorded in the ledger;
2. the run overwrites exactly the partitions of the indices it processes
   (dynamic partition overwrite; every processed index gets a placeholder
   row, so an index whose rows disappeared is still replaced);
3. the processed names are appended to the ledger as one file.

A stop before (3) leaves the indices pending; the rerun rewrites the same
partitions and gives the same report as a clean run.  One writer per job
folder is assumed.  Finished indices are never read: their names are
inlined into the scan predicate.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.plans import jobs
from auditflow.sinks.reports import append_ledger, replace_csv_report, replace_report, write_host_report, write_report
from auditflow.sources.events import flatten_log, select_indices
from auditflow.sources.state import (
    history_action_keys,
    inline_names,
    key_columns,
    path_exists,
    read_ledger_text,
)

REPORT_SCHEMA = (
    "host string, user_name string, short_message string, message string, seq bigint, ts timestamp_ntz, doc_id string, "
    "action_key string, placeholder boolean, label string, index_name string"
)
QUARANTINE_SCHEMA = (
    "seq bigint, doc_id string, scroll_id string, page_no int, reason string, body string, placeholder boolean, index_name string"
)
CSV_JOBS = {"unique_actions", "unique_actions_per_index"}


@dataclass(frozen=True)
class JobState:
    root: str

    @property
    def report(self) -> str:
        return os.path.join(self.root, "report")

    @property
    def csv(self) -> str:
        return os.path.join(self.root, "csv")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")


def _read(spark: SparkSession, path: str, schema: str, indices: Sequence[str] | None) -> DataFrame | None:
    """Stored rows without their placeholders.  The schema is explicit, so a
    name such as ``2024.10`` stays text and an empty folder can be read."""
    if not path_exists(spark, path):
        return None
    df = spark.read.schema(schema).parquet(path)
    if indices is not None:
        df = df.where(F.col("index_name").isin(list(indices)))
    return df.where(~F.col("placeholder")).drop("placeholder")


def read_report(spark: SparkSession, state: JobState, indices: Sequence[str] | None = None) -> DataFrame | None:
    """Report rows, optionally of chosen indices only."""
    return _read(spark, state.report, REPORT_SCHEMA, indices)


def read_report_keys(spark: SparkSession, state: JobState, indices: Sequence[str] | None = None,
                     known: DataFrame | None = None) -> DataFrame | None:
    """Distinct (host, short message) of a job's report, null read as '',
    together with the keys ``known`` from elsewhere."""
    rows = read_report(spark, state, indices)
    found = [keys for keys in (known, None if rows is None else key_columns(rows)) if keys is not None]
    return reduce(DataFrame.unionByName, found).distinct() if found else None


def committed_report(spark: SparkSession, state: JobState) -> DataFrame | None:
    """The report as later runs see it: rows of indices in the ledger."""
    return read_report(spark, state, inline_names(read_ledger_text(spark, state.ledger, distinct=False)))


def read_quarantine(spark: SparkSession, state: JobState) -> DataFrame | None:
    """Rejected rows and pages of each index, as its latest run left them."""
    return _read(spark, state.quarantine, QUARANTINE_SCHEMA, None)


def _with_placeholders(spark: SparkSession, rows: DataFrame, indices: Sequence[str]) -> DataFrame:
    """Add a row for every processed index, so that the folder of one that
    has no rows (any more) is replaced too."""
    marks = spark.createDataFrame([(n, True) for n in indices], "index_name string, placeholder boolean")
    return rows.withColumn("placeholder", F.lit(False)).unionByName(marks, allowMissingColumns=True)


def write_quarantine(rejected: DataFrame, indices: Sequence[str], state: JobState) -> None:
    """Replace what the quarantine holds of ``indices``."""
    write_report(_with_placeholders(rejected.sparkSession, rejected, indices), state.quarantine)


def commit_report(spark: SparkSession, job: str, rows: DataFrame, state: JobState, pending: Sequence[str], label: str) -> None:
    """Write the report of the ``pending`` indices, then record them.

    In the CSV export the folders of the ``pending`` indices are replaced, also
    where a stopped run left rows that are gone now; no other index is written.
    """
    rows = _with_placeholders(spark, rows, pending)
    if job == "action_catalog":
        write_report(rows.withColumn("label", F.lit(label)), state.report, ["label", "index_name"])
    else:
        write_report(rows, state.report)
    if job in CSV_JOBS:
        replace_csv_report(read_report(spark, state, pending), pending, state.csv)
    append_ledger(spark, pending, state.ledger)


def replace_host_inventory(hosts: DataFrame, rejected: DataFrame, state: JobState, account: str, order: Sequence[str]) -> None:
    """Write a complete host inventory in place of the last one: its rows, the
    rejected ones and the text report, whose lines follow ``order``."""
    spark = hosts.sparkSession
    replace_report(rejected.withColumn("placeholder", F.lit(False)), state.quarantine)
    replace_report(hosts.withColumn("placeholder", F.lit(False)), state.report)
    written = spark.read.schema(hosts.schema).parquet(state.report)
    write_host_report(jobs.host_report_lines(written, account, order), os.path.join(state.root, "hosts"))


def pending_indices(spark: SparkSession, listing: DataFrame, state: JobState) -> list[str]:
    """Listed indices not yet in the ledger, in processing order."""
    finished = read_ledger_text(spark, state.ledger, distinct=False)
    pending = listing.select("index_name").distinct().join(finished, "index_name", "left_anti")
    return inline_names(pending)


def run_job(
    spark: SparkSession,
    job: str,
    raw_events: DataFrame,
    state: JobState,
    listing: DataFrame | None = None,
    batch: Sequence[str] | None = None,
    account: str = "sa",
    label: str = "collector-01",
    known: DataFrame | None = None,
) -> list[str]:
    """Run one job over its pending indices and commit.  Returns the names
    recorded in the ledger by this run ([] when there was nothing to do).

    ``raw_events`` is the (unfiltered) stored event table; ``listing`` the
    cluster's index list, by default the indices present in the events;
    ``batch`` restricts the run to some of the pending indices; ``known`` holds
    (host, short message) keys reported elsewhere, which are not repeated.
    """
    finished = inline_names(read_ledger_text(spark, state.ledger, distinct=False))
    if batch is not None:
        # The caller names the indices; only the ledger is consulted.
        pending = sorted(set(batch) - set(finished))
    else:
        if listing is None:
            listing = raw_events.select("index_name")
        pending = pending_indices(spark, listing, state)
    if not pending:
        return []
    log = flatten_log(select_indices(raw_events, indices=pending))
    reported = read_report_keys(spark, state, finished, known)

    if job == "action_catalog":
        result, rejected = jobs.action_catalog(log, None if reported is None else history_action_keys(reported), account, label)
        write_quarantine(rejected, pending, state)
    else:
        result = jobs.JOBS[job](log, reported, account)
    commit_report(spark, job, result, state, pending, label)
    return pending


def import_state(
    spark: SparkSession, history: DataFrame, ledger_lines: DataFrame, job: str, state: JobState, label: str = "collector-01"
) -> None:
    """Adopt an earlier report and ledger (for example rows read back from a
    CSV report) into a job folder.  Only committed rows are taken: rows of an
    index missing from the ledger were left by a stopped run."""
    from auditflow.sources.state import committed_rows, finished_indices

    names = inline_names(finished_indices(ledger_lines, job))
    rows = committed_rows(history, ledger_lines, job).select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ["host", "user_name", "index_name", "short_message", "message"]],
    ).withColumn("seq", F.lit(None).cast("bigint")).withColumn("placeholder", F.lit(False))
    if job == "action_catalog":
        rows = rows.withColumn("label", F.lit(label)).withColumn("action_key", F.lit(None).cast("string"))
        part = ["label", "index_name"]
    else:
        part = ["index_name"]
    write_report(rows, state.report, part)
    if job in CSV_JOBS:
        replace_csv_report(rows, names, state.csv)
    append_ledger(spark, names, state.ledger)
