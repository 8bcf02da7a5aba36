"""A run of all jobs, and the event store laid out by index."""

import os

import pytest
from pyspark.sql import functions as F

from auditflow.plans import queries, runs
from auditflow.plans.audit import INVENTORY, job_state, rejected_rows, run_audit
from auditflow.plans.incremental import read_report
from auditflow.sinks.events import write_events
from auditflow.sources.events import read_events
from tests.conftest import data_dir
from tests.golden import GOLDEN, golden_events

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), f))]
JOBS = ["new_action_events", "unique_actions", "unique_actions_per_index", "action_catalog", INVENTORY]


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_job_writes_what_it_returns_alone(spark, folder):
    path = os.path.join(data_dir(), folder)
    rows = runs.audit_run(spark, path).collect()
    assert len(rows) == len({(r.job, r.index_name) for r in rows})
    for job in JOBS:
        alone = getattr(queries, job)(spark, path).groupBy("index_name").count().collect()
        assert {r.index_name: r.written for r in rows if r.job == job and r.written} == {r[0]: r[1] for r in alone}
    hits = {r.index_name: r.events for r in queries.term_filter(spark, path).groupBy("index_name").agg(F.count("*").alias("events")).collect()}
    assert all(r.hits == hits.get(r.index_name, 0) for r in rows)


def test_second_run_repeats_only_the_host_inventory(spark, scratch):
    raw = golden_events(spark)
    first = run_audit(spark, raw, ["a", "b", "c", "empty"], scratch).collect()
    assert len(first) == 20
    counted = {(r.job, r.index_name): (r.hits, r.rejected, r.written) for r in first}
    assert counted[INVENTORY, "b"] == (5, 1, 0)
    assert counted["action_catalog", "b"][1] == 2
    assert counted["unique_actions", "empty"] == (0, 0, 0)
    rejected = sorted(map(tuple, rejected_rows(spark, scratch).collect()))
    assert (INVENTORY, "b", 9, "host") in rejected and ("action_catalog", "b", 10, "message") in rejected

    second = run_audit(spark, raw, ["a", "b", "c", "empty"], scratch).collect()
    assert {r.job for r in second} == {INVENTORY}
    assert sorted(map(tuple, rejected_rows(spark, scratch).collect())) == rejected
    assert sorted(r.host for r in read_report(spark, job_state(scratch, INVENTORY)).collect()) == ["h1", "h2", "h5"]
    lines = spark.read.text(os.path.join(scratch, INVENTORY, "hosts")).collect()
    assert len(lines) == 3 + 3 + 3


def test_excluded_indices_are_not_opened(spark, scratch):
    names = [f"winlog-{n:02d}" for n in range(15)] + ["2024.10"]
    write_events(golden_events(spark, [(i, n, "h", "sa", "Logon. x") for i, n in enumerate(names)]), scratch)
    left = read_events(spark, scratch, exclude=names[:14])
    assert sorted(r.index_name for r in left.collect()) == ["2024.10", "winlog-14"]
    scan = left._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numFiles").value() == 2


def test_store_replaces_only_the_indices_written(spark, scratch):
    write_events(golden_events(spark), scratch)
    write_events(golden_events(spark, GOLDEN[:2]), scratch)
    counts = {r[0]: r[1] for r in read_events(spark, scratch).groupBy("index_name").count().collect()}
    assert counts == {"a": 2, "b": 6, "c": 4}


def test_registered_streams_emit_the_keys_of_the_batch_jobs(spark):
    path = os.path.join(data_dir(), "sf0.001")

    def keys(df, *columns):
        return sorted(map(tuple, df.select(*columns).collect()))

    assert keys(runs.stream_host_inventory(spark, path), "host") == keys(queries.host_inventory(spark, path), "host")
    action = ["host", "short_message"]
    assert keys(runs.stream_new_actions(spark, path), *action) == keys(queries.first_per_action(spark, path), *action)
    catalog = queries.first_per_normalized_action(spark, path)
    streamed = keys(runs.stream_action_catalog(spark, path), "action_key")
    assert len(streamed) == len(set(streamed)) and set(streamed) <= set(keys(catalog, "action_key"))
