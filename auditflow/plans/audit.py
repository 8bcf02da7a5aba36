"""One audit run over all five jobs, sharing nothing but the stored events.

Every job has its own folder below ``root`` with its report, quarantine and
ledger, so no job's rows depend on what another has reported.  The host
inventory keeps no ledger: each run takes all indices and replaces its report,
its quarantine and the text host report.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.operators.filters import term_filter
from auditflow.operators.stats import documents_per_index
from auditflow.plans import jobs
from auditflow.plans.incremental import JobState, read_quarantine, read_report, replace_host_inventory, run_job
from auditflow.sources.events import flatten_log, select_indices

LEDGER_JOBS = ("new_action_events", "unique_actions", "unique_actions_per_index", "action_catalog")
INVENTORY = "host_inventory"


def job_state(root: str, job: str) -> JobState:
    return JobState(os.path.join(root, job))


def write_host_inventory(raw_events: DataFrame, state: JobState, indices: Sequence[str], account: str = "sa") -> None:
    """Replace the host report, as rows and as text, and the quarantine of
    events without a host name."""
    hosts, rejected = jobs.host_inventory(flatten_log(select_indices(raw_events, indices)), account)
    replace_host_inventory(hosts, rejected, state, account, ("index_name", "seq"))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """(job, index_name, seq, reason) of every quarantined event."""
    columns = "job string, index_name string, seq bigint, reason string"
    found = spark.createDataFrame([], columns)
    for job in (*LEDGER_JOBS, INVENTORY):
        rows = read_quarantine(spark, job_state(root, job))
        if rows is not None:
            found = found.unionByName(rows.select(F.lit(job).alias("job"), "index_name", "seq", "reason"))
    return found


def run_audit(spark: SparkSession, raw_events: DataFrame, indices: Sequence[str], root: str, account: str = "sa",
              label: str = "collector-01") -> DataFrame:
    """Run every job over those of ``indices`` that it has not finished.

    Returns one row per job and index processed: ``hits`` (the account's
    events in the index), ``rejected`` (those quarantined) and ``written``
    (the job's report rows).
    """
    processed = []
    for job in LEDGER_JOBS:
        done = run_job(spark, job, raw_events, job_state(root, job), batch=indices, account=account, label=label)
        processed += [(job, name) for name in done]
    if indices:
        write_host_inventory(raw_events, job_state(root, INVENTORY), indices, account)
        processed += [(INVENTORY, name) for name in indices]

    runs = spark.createDataFrame(processed, "job string, index_name string")
    names = sorted({name for _, name in processed})
    hits = documents_per_index(term_filter(flatten_log(select_indices(raw_events, names)), account)).toDF("index_name", "hits")
    rejected = rejected_rows(spark, root).groupBy("job", "index_name").agg(F.count_distinct("seq").alias("rejected"))
    counts = [
        read_report(spark, job_state(root, job)).groupBy("index_name").agg(F.count("*").alias("written"))
        .withColumn("job", F.lit(job))
        for job in dict.fromkeys(job for job, _ in processed)
    ]
    summary = runs.join(hits, "index_name", "left").join(rejected, ["job", "index_name"], "left")
    if counts:
        summary = summary.join(reduce(DataFrame.unionByName, counts), ["job", "index_name"], "left")
    else:
        summary = summary.withColumn("written", F.lit(0))
    return summary.select(
        "job", "index_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("hits", "rejected", "written")]
    )
