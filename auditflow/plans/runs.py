"""Queries that execute jobs end to end: incremental runs with their commit
protocol, sink round trips and streams.  They write under the session's
shared checkpoint folder (``spark.checkpoint.dir``), each into a new folder,
and return what they read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.operators import stats, summaries
from auditflow.plans import arrivals
from auditflow.plans.audit import LEDGER_JOBS, job_state, run_audit
from auditflow.plans.incremental import JobState, import_state, read_report, run_job
from auditflow.plans.tables import Tables
from auditflow.session import scratch_path
from auditflow.sinks.events import write_events
from auditflow.sinks.reports import read_csv, write_csv
from auditflow.sources.events import read_events
from auditflow.sources.schemas import REPORT_HISTORY_SCHEMA
from auditflow.sources.state import inline_names, read_ledger_text
from auditflow.streaming import streams

REPORT_KEY = ["host", "user_name", "index_name", "short_message", "message"]


def _listing(t: Tables) -> DataFrame:
    """Indices a run processes: open indices of the listing and every index
    holding stored events."""
    open_ = t.catalog().where(F.col("status") == "open").select("index_name")
    return open_.unionByName(t.raw_events().select("index_name")).distinct()


def _adopted_run(spark: SparkSession, folder: str, job: str, name: str) -> tuple[Tables, JobState, list[str]]:
    t = Tables(spark, folder)
    state = JobState(scratch_path(spark, name))
    import_state(spark, t.report_history(), t.ledger_lines(), job, state)
    processed = run_job(spark, job, t.raw_events(), state, listing=_listing(t))
    return t, state, processed


def report_after_run(spark: SparkSession, folder: str, job: str = "unique_actions") -> DataFrame:
    """The committed report after one run over the pending indices."""
    _t, state, processed = _adopted_run(spark, folder, job, "report_after_run")
    report = read_report(spark, state)
    origin = F.when(F.col("index_name").isin(processed), F.lit("run")).otherwise(F.lit("history"))
    return report.select(*REPORT_KEY, origin.alias("origin")).dropDuplicates(REPORT_KEY)


def ledger_after_run(spark: SparkSession, folder: str, ledger: str = "unique_actions") -> DataFrame:
    """The job ledger after one complete run, read back from its text lines."""
    _t, state, processed = _adopted_run(spark, folder, ledger, "ledger_after_run")
    names = read_ledger_text(spark, state.ledger)
    return names.select("index_name", F.col("index_name").isin(processed).alias("new"))


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """All five jobs over their pending indices, going on from the earlier
    reports and ledgers: per job and index, what was read, rejected, written."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "audit_run")
    for job in LEDGER_JOBS:
        import_state(spark, t.report_history(), t.ledger_lines(), job, job_state(root, job))
    return run_audit(spark, t.raw_events(), inline_names(_listing(t)), root)


def csv_report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows written as a CSV directory and read back as text."""
    rows = Tables(spark, folder).report_history()
    path = scratch_path(spark, "csv_report_roundtrip")
    write_csv(rows, path, mode="overwrite")
    back = read_csv(spark, path, REPORT_HISTORY_SCHEMA.fieldNames())
    return back.withColumn("row_no", F.col("row_no").cast("bigint"))


def _replay(spark: SparkSession, folder: str, job: str, batch_size: int, name: str) -> DataFrame:
    """Run a job over consecutive batches of indices in processing order,
    from an empty ledger; rows carry the number of the run that wrote them.
    The events are first laid out by index, so a run reads only its batch."""
    store = scratch_path(spark, f"{name}-events")
    write_events(Tables(spark, folder).raw_events(), store)
    raw = read_events(spark, store)
    state = JobState(scratch_path(spark, name))
    order = inline_names(raw)
    runs = []
    for r, start in enumerate(range(0, len(order), batch_size), start=1):
        batch = order[start : start + batch_size]
        run_job(spark, job, raw, state, batch=batch)
        runs.extend((n, r) for n in batch)
    report = read_report(spark, state)
    if report is None:
        return spark.createDataFrame([], "run int, index_name string, host string, short_message string, seq bigint")
    run_of = spark.createDataFrame(runs, "index_name string, run int")
    # One row per index: a bounded side.
    return report.join(F.broadcast(run_of), "index_name")


def daily_incremental_runs(spark: SparkSession, folder: str) -> DataFrame:
    rows = _replay(spark, folder, "unique_actions", 1, "daily_incremental_runs")
    return rows.select("run", "host", "short_message", "index_name", "seq")


def weekly_runs_per_index(spark: SparkSession, folder: str) -> DataFrame:
    rows = _replay(spark, folder, "unique_actions_per_index", 7, "weekly_runs_per_index")
    return rows.select("run", "index_name", "host", "short_message", "seq")


# ------------------------------------------------------ arrivals, summaries


def event_store_loads(spark: SparkSession, folder: str) -> DataFrame:
    """One load per arrival day into a store kept by index: what each load
    delivered to an index, added to it, and how much it then held."""
    raw = Tables(spark, folder).raw_events()
    store = scratch_path(spark, "event_store_loads")
    for day in arrivals.arrival_days(raw):
        arrivals.load_events(raw, day, store)
    keys = ["load_date", "index_name"]
    delivered = raw.groupBy(F.to_date("ingested_at").alias("load_date"), "index_name").agg(F.count("*").alias("delivered"))
    added = arrivals.read_store(spark, store).groupBy(*keys).agg(F.count("*").alias("added"))
    counts = delivered.join(added, keys, "left").withColumn("added", F.coalesce("added", F.lit(0)).cast("bigint"))
    # One row per index and load.
    so_far = Window.partitionBy("index_name").orderBy("load_date")
    return counts.withColumn("total", F.sum("added").over(so_far)).select(*keys, "delivered", "added", "total")


def report_corrections(spark: SparkSession, folder: str, account: str = "sa") -> DataFrame:
    """What each arrival day adds to the action report, and which of its rows
    it corrects because an earlier event came late."""
    raw = Tables(spark, folder).raw_events()
    report = scratch_path(spark, "report_corrections")
    for day in arrivals.arrival_days(raw):
        arrivals.correct_report(raw, day, report, account)
    changed = arrivals.read_corrections(spark, report).where(F.col("change").isNotNull())
    return changed.select("run_date", "host", "short_message", "change", "index_name", "seq", "message")


def _trailing_summaries(spark: SparkSession, folder: str, account: str, width: int) -> DataFrame:
    path = scratch_path(spark, "summaries")
    summaries.store_summaries(summaries.summarize_indices(Tables(spark, folder).log(), account), path)
    return summaries.trailing_windows(summaries.read_summaries(spark, path), width)


def trailing_distinct_estimates(spark: SparkSession, folder: str, account: str = "sa", width: int = 7) -> DataFrame:
    """Distinct hosts and accounts over each index and the six before it, from
    stored summaries."""
    found = summaries.distinct_estimates(_trailing_summaries(spark, folder, account, width), "window")
    return found.withColumnsRenamed({"window": "index_name", "account_hosts_estimate": "sa_hosts_estimate"})


def trailing_frequent_actions(spark: SparkSession, folder: str, account: str = "sa", width: int = 7) -> DataFrame:
    """The account's most frequent actions over each index and the six before
    it, from stored summaries."""
    return summaries.frequent_actions(_trailing_summaries(spark, folder, account, width), "window").withColumnRenamed("window", "index_name")


def domain_user_actions(spark: SparkSession, folder: str, domain: str | None = None) -> DataFrame:
    """All users of each domain (or of one), what each did, and when.  Writes
    the rows as a CSV report and the list of users beside it."""
    path = scratch_path(spark, "domain_user_actions")
    stats.domain_user_actions(Tables(spark, folder).raw_events(), domain).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    write_csv(rows, f"{path}/csv")
    write_csv(rows.select("domain", "user_name").distinct(), f"{path}/users")
    return rows


# ---------------------------------------------------------------- streams


def _run_stream(spark: SparkSession, folder: str, name: str, build, mode: str = "append") -> DataFrame:
    root = scratch_path(spark, name)
    raw = streams.read_event_stream(spark, Tables(spark, folder).path("audit_events"))
    out = os.path.join(root, "output")
    ckpt = os.path.join(root, "checkpoint")
    stream = build(raw, root)
    query = (streams.keep_latest if mode == "complete" else streams.append_to_table)(stream, out, ckpt)
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_host_inventory(spark: SparkSession, folder: str, account: str = "sa") -> DataFrame:
    return _run_stream(spark, folder, "stream_host_inventory", lambda raw, _root: streams.stream_host_inventory(raw, account))


def stream_new_actions(spark: SparkSession, folder: str, account: str = "sa") -> DataFrame:
    return _run_stream(spark, folder, "stream_new_actions", lambda raw, _root: streams.stream_new_actions(raw, account))


def stream_hits_per_index(spark: SparkSession, folder: str, account: str = "sa") -> DataFrame:
    return _run_stream(
        spark, folder, "stream_hits_per_index", lambda raw, _root: streams.stream_hits_per_index(raw, account), "complete"
    )


def stream_action_catalog(spark: SparkSession, folder: str, account: str = "sa") -> DataFrame:
    def build(raw: DataFrame, root: str) -> DataFrame:
        valid, rejected = streams.action_stream(raw, account)
        streams.append_to_table(
            rejected.select("index_name", "seq", "reason"),
            os.path.join(root, "quarantine"),
            os.path.join(root, "quarantine-checkpoint"),
        ).awaitTermination()
        return streams.stream_action_catalog(valid)

    return _run_stream(spark, folder, "stream_action_catalog", build)


def stream_activity_report(spark: SparkSession, folder: str, account: str = "sa") -> DataFrame:
    """What the account did on each host, when first and last and how often,
    kept right while late and repeated documents stream in."""
    root = scratch_path(spark, "stream_activity_report")
    raw = streams.read_event_stream(spark, Tables(spark, folder).path("audit_events"))
    report = streams.stream_activity_report(raw, account)
    streams.keep_updated(report, f"{root}/report", f"{root}/checkpoint", streams.ACTION).awaitTermination()
    return streams.read_updated(spark, f"{root}/report", report.schema, streams.ACTION)
