"""The bounded-memory frequent-items pass against exact counts."""

import random

from pyspark.sql import functions as F

from auditflow.operators.sketches import frequent_items
from auditflow.operators.stats import approx_distinct_actions_per_host, approx_distinct_hosts_per_index


def test_frequent_items_meet_the_error_bounds(spark):
    rng = random.Random(7)
    rows = []
    # A hot key holding a third of the rows, some mid-frequency keys, a long tail.
    rows += [("hot", "a")] * 30000
    for i in range(20):
        rows += [(f"mid{i}", "b")] * rng.randint(500, 3000)
    rows += [(f"tail{rng.randint(0, 50000)}", "c") for _ in range(40000)]
    df = spark.createDataFrame(rows, "host string, short_message string").repartition(8)
    n = len(rows)
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    got = {(r.host, r.short_message): r.events_estimate for r in frequent_items(df, ["host", "short_message"], 0.01).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_approx_action_counts_on_stored_events(spark):
    import os

    import duckdb

    from auditflow.plans import queries
    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), "sf0.01")
    rows = duckdb.connect().execute(
        f"""SELECT coalesce(host.name, 'Неизвестно'), coalesce(message, '')
            FROM read_parquet('{folder}/audit_events.parquet')
            WHERE winlog.event_data.SubjectUserName = 'sa'"""
    ).fetchall()
    n = len(rows)
    exact = {}
    for host, m in rows:
        key = (host, m.split(".", 1)[0].strip() if "." in m else m)
        exact[key] = exact.get(key, 0) + 1
    got = {(r.host, r.short_message): r.events_estimate for r in queries.approx_action_counts(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {k for k, c in exact.items() if c < 0.009 * n} & set(got)
    assert all(abs(est - exact[k]) <= 0.001 * n for k, est in got.items())


def test_distinct_estimates_are_near_the_exact_counts(spark):
    rows = spark.range(30_000).selectExpr("concat('i', id % 3) AS index_name", "concat('h', id % 7000) AS host", "concat('a', id % 9000) AS short_message")
    for estimate, group, value in ((approx_distinct_hosts_per_index, "index_name", "host"), (approx_distinct_actions_per_host, "host", "short_message")):
        exact = {r[0]: r[1] for r in rows.groupBy(group).agg(F.count_distinct(value)).collect()}
        found = {r[0]: r[1] for r in estimate(rows).collect()}
        assert found.keys() == exact.keys()
        # In small groups a rare hash collision costs one value.
        assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
