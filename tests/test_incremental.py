"""Commit protocol of the incremental runner and lossless CSV reports."""

import os

from pyspark.sql import functions as F

from auditflow.plans import incremental
from auditflow.plans.incremental import JobState, read_report, run_job
from auditflow.sources.state import read_ledger_text
from tests.golden import GOLDEN, golden_events


def report_rows(spark, state):
    return sorted(tuple(r) for r in read_report(spark, state).select("index_name", "host", "short_message", "seq").collect())


def test_index_without_matches_is_recorded(spark, scratch):
    raw = golden_events(spark, GOLDEN + [(16, "d", "h9", "bob", "Other. x")])
    state = JobState(os.path.join(scratch, "s"))
    assert run_job(spark, "unique_actions", raw, state) == ["a", "b", "c", "d"]
    assert "d" in {r.index_name for r in read_ledger_text(spark, state.ledger).collect()}
    assert read_report(spark, state, ["d"]).count() == 0


def test_ledger_lines_are_cleaned(spark, scratch):
    path = os.path.join(scratch, "ledger")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("a\n  b \r\n\n\t\na\nc\r\n")
    assert sorted(r.index_name for r in read_ledger_text(spark, path).collect()) == ["a", "b", "c"]
    assert read_ledger_text(spark, os.path.join(scratch, "missing")).count() == 0


def test_processing_order_is_binary(spark, scratch):
    raw = golden_events(spark, [(1, "x-2", "h", "sa", "A. 1"), (2, "x-10", "h", "sa", "A. 2")])
    state = JobState(os.path.join(scratch, "s"))
    run_job(spark, "unique_actions", raw, state)
    assert [r.index_name for r in read_report(spark, state).collect()] == ["x-10"]


# Made-up report values for the round trip.
TRICKY = ["", "NA", "123", "  padded  ", 'say "hi"', "a,b", "line1\nline2", "crlf\r\nnext", "back\\", "Привет", None]


def test_history_counts_only_committed_rows(spark, scratch):
    raw = golden_events(spark)
    state = JobState(os.path.join(scratch, "s"))
    run_job(spark, "unique_actions", raw, state, batch=["a"])
    # Rows left in the report for an index the ledger does not record do not
    # count as history.
    stray = spark.createDataFrame(
        [("h1", "sa", "zz", "Logon ok", "Logon ok. x", 99, False)],
        "host string, user_name string, index_name string, short_message string, message string, seq long, placeholder boolean",
    )
    stray.write.mode("append").partitionBy("index_name").parquet(state.report)
    committed = incremental.committed_report(spark, state)
    assert "zz" not in {r.index_name for r in committed.select("index_name").distinct().collect()}
    assert committed.where(F.col("index_name") == "a").count() == 3


def csv_files(state):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(state.csv) for f in names if "part_index" in folder}


def test_report_keys_hold_no_placeholder(spark, scratch):
    state = JobState(os.path.join(scratch, "s"))
    assert incremental.read_report_keys(spark, state) is None
    run_job(spark, "unique_actions", golden_events(spark), state)
    keys = sorted(map(tuple, incremental.read_report_keys(spark, state).collect()))
    assert keys == sorted({(r.host, r.short_message) for r in read_report(spark, state).collect()}) and ("", "") not in keys
