"""The five jobs on the hand-written log, one run and split runs."""

import os

import pytest
from pyspark.sql import functions as F

from auditflow.plans import jobs, queries
from auditflow.plans.incremental import JobState, read_report, run_job
from auditflow.sources.events import flatten_log
from tests.golden import golden_events, store_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return store_tables(spark, folder, golden_events(spark))


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_exact_and_token_filters(spark, golden):
    assert seqs(queries.term_filter(spark, golden)) == [1, 2, 3, 4, 6, 7, 8, 9, 10, 12, 13]
    assert seqs(queries.match_filter(spark, golden)) == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13, 14]


def test_jobs_in_one_run(spark, golden):
    assert seqs(queries.host_inventory(spark, golden)) == [1, 3, 13]
    assert seqs(queries.new_action_events(spark, golden)) == [1, 2, 3, 4, 7, 8, 9, 10, 13]
    assert seqs(queries.unique_actions(spark, golden)) == [1, 3, 4, 7, 8, 9, 10, 13]
    assert seqs(queries.unique_actions_per_index(spark, golden)) == [1, 3, 4, 6, 7, 8, 9, 10, 12, 13]
    assert seqs(queries.action_catalog(spark, golden)) == [1, 7, 12, 13]


def test_rejections(spark, golden):
    log = flatten_log(golden_events(spark))
    _hosts, rejected = jobs.host_inventory(log)
    assert seqs(rejected) == [9]
    _catalog, rejected = jobs.action_catalog(log)
    assert sorted((r.seq, r.reason) for r in rejected.collect()) == [(9, "host"), (10, "message")]


EXPECTED_SPLIT = {
    "new_action_events": ([1, 2, 3, 4, 7, 8, 9, 10], [13]),
    "unique_actions": ([1, 3, 4, 7, 8, 9, 10], [13]),
    "unique_actions_per_index": ([1, 3, 4, 6, 7, 8, 9, 10], [13]),
    "action_catalog": ([1, 7], [12, 13]),
}


@pytest.mark.parametrize("job", sorted(EXPECTED_SPLIT))
def test_two_runs_then_an_idle_third(spark, scratch, job):
    raw = golden_events(spark)
    state = JobState(os.path.join(scratch, job))
    first, second = EXPECTED_SPLIT[job]
    assert run_job(spark, job, raw, state, batch=["a", "b"]) == ["a", "b"]
    assert seqs(read_report(spark, state)) == first
    assert run_job(spark, job, raw, state) == ["c"]
    assert seqs(read_report(spark, state, ["c"])) == second
    before = seqs(read_report(spark, state))
    assert run_job(spark, job, raw, state) == []
    assert seqs(read_report(spark, state)) == before


def test_no_match_gives_zero_hosts(spark, scratch):
    folder = store_tables(spark, scratch, golden_events(spark, [(1, "a", "h1", "bob", "x")]))
    assert queries.count_hosts(spark, folder).collect()[0]["hosts"] == 0
    lines = [r.value for r in queries.host_inventory_report(spark, folder).orderBy("line_no").collect()]
    assert lines[-1] == "Всего найдено уникальных хостов: 0" and len(lines) == 6


def test_first_per_action_law_batches(spark, golden):
    """Running over ascending batches and dropping earlier keys gives the same rows."""
    raw = golden_events(spark)
    whole = {(r.host, r.short_message, r.seq) for r in jobs.unique_actions(flatten_log(raw)).collect()}
    seen, batched = set(), set()
    for idx in ["a", "b", "c"]:
        rows = jobs.unique_actions(flatten_log(raw.where(F.col("index_name") == idx))).collect()
        for r in rows:
            if (r.host, r.short_message) not in seen:
                batched.add((r.host, r.short_message, r.seq))
                seen.add((r.host, r.short_message))
    assert whole == batched


def test_host_name_variants_keep_addresses_apart(spark, scratch):
    rows = [
        (1, "a", "SQL-PROD-01", "sa", "x"),
        (2, "a", "sql-prod-01.corp.example", "sa", "x"),
        (3, "b", "sql-prod-01", "sa", "x"),
        (4, "b", "10.0.0.1", "sa", "x"),
        (5, "b", "10.0.0.2", "sa", "x"),
        (6, "b", "web-01", "sa", "x"),
    ]
    folder = store_tables(spark, scratch, golden_events(spark, rows))
    got = sorted((r.machine, r.host, r.events, r.variants) for r in queries.host_name_variants(spark, folder).collect())
    assert got == [
        ("sql-prod-01", "SQL-PROD-01", 1, 3),
        ("sql-prod-01", "sql-prod-01", 1, 3),
        ("sql-prod-01", "sql-prod-01.corp.example", 1, 3),
    ]
